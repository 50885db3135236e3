"""Small batches scan only a fraction of a large database, and stream disk usage stays bounded."""

import os
from datetime import timedelta
from hashlib import sha256
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from hireloom.jobs.booking.requests import BOOKING_OUTCOMES
from hireloom.jobs.sync.feeds import APPLICATION_FEED
from hireloom.model.tables import APPLICATIONS, CHANGES
from hireloom.operators.admission import _find_conflicts
from hireloom.operators.joins import prefilter_for_batch
from hireloom.session import PARTITION_BYTES_SETTING
from hireloom.sources.database import Database
from hireloom.sources.partitions import LookupKey, build_partition_filters, write_layer
from hireloom.sources.release import run_step
from hireloom.sources.scratch import materialize
from hireloom.streaming import batches
from hireloom.streaming.bookings import BOOKINGS
from hireloom.streaming.retention import RetentionPolicy, find_obsolete_folders
from hireloom.streaming.upserts import build_upsert_stream
from tests.support import (
    at,
    collect_by_key,
    measure_bytes_read,
    make_keyed_row,
    settings,
)
from tests.test_query_plans import get_executed_plan
from tests.test_streaming import StreamHarness, make_status_change

STORED_ROWS = 40_000
IMMEDIATE_EXPIRY = RetentionPolicy(batches=2, age=timedelta(0))


def name(prefix, index):
    return sha256(f"{prefix}{index}".encode()).hexdigest()


def measure_disk_usage(folder):
    return sum(
        path.stat().st_size
        for path in Path(folder).rglob("*.parquet")
        if path.is_file()
    )


def booking(index):
    return {
        "candidate_id": name("p", index),
        "application_id": name("a", index),
        "vendor_id": "v",
        "room_id": "r",
        "scheduled_at": at("2020-01-01") + timedelta(minutes=index),
        "slot_key": name("k", index),
    }


@pytest.fixture
def large(build):
    indices = range(STORED_ROWS)
    return build(
        profiles_database=[
            make_keyed_row(name("p", n), candidate_id=f"CD{n}") for n in indices
        ],
        applications_id=[
            make_keyed_row(name("a", n), transcript=name("t", n)) for n in indices
        ],
        screenings=[make_keyed_row(name("s", n), **booking(n)) for n in indices],
        rooms=[make_keyed_row("r")],
        master_records=[make_keyed_row("v", kind="vendor")],
    )


def test_high_volume_days_get_dedicated_partitions_and_others_are_pooled(
    spark, tmp_path
):
    day_expr = "CASE WHEN id < 3000 THEN 1 WHEN id < 4000 THEN 2 WHEN id < 5000 THEN id END AS day"
    df = spark.range(6000).selectExpr("id", day_expr)
    lookup_key = LookupKey("id", "day")
    with settings(spark, {PARTITION_BYTES_SETTING: "1000"}):
        layer = write_layer(df, f"{tmp_path}/layer", lookup_key, size=6000)
    assert (layer.periods, layer.pool) == ([(1, [2]), (4, [1])], 2)

    id_filter = F.col("id").isin(7, 4500)
    (partition_filter,) = build_partition_filters(
        [layer], lookup_key, df.filter(id_filter)
    )
    pruned_df = spark.read.parquet(layer.path).filter(partition_filter)
    assert pruned_df.filter(id_filter).count() == 2 and pruned_df.count() < 2000


def test_small_booking_batch_reads_only_relevant_claims_regardless_of_age(
    spark, large, tmp_path
):
    def make_request(request_id, booking_index, **overrides):
        header = {"request_id": request_id, "requested_at": at("2026-01-01")}
        return header | booking(booking_index) | overrides

    free_slot = {"scheduled_at": at("2026-02-02"), "slot_key": "free"}
    harness = StreamHarness(spark, BOOKINGS, large, tmp_path)
    requests = [
        make_request(1, 1, **free_slot),
        make_request(2, 1, **free_slot),
        make_request(3, 5),
        make_request(4, 6, scheduled_at=at("2026-03-03")),
    ]
    with settings(spark, {PARTITION_BYTES_SETTING: "100000"}):
        harness.deliver(requests[:1])
        bytes_read = measure_bytes_read(spark, lambda: harness.deliver(requests))
    assert collect_by_key(
        harness.current()[BOOKING_OUTCOMES], "request_id", "outcome", "created_by"
    ) == {
        1: ("CREATED", 1),
        2: ("DEDUPED", 1),
        3: ("DEDUPED", None),
        4: ("SLOT_TAKEN", None),
    }
    assert 100_000 < bytes_read < measure_disk_usage(tmp_path / "indexes") / 6


def test_small_upsert_batch_avoids_full_scans_of_table_parents_and_versions(
    spark, large, tmp_path
):
    def make_change(change_id, index, status):
        payload = f'{{"status":"{status}","profile_link":"L{name("p", index)}"}}'
        return make_status_change(change_id, f"L{name('a', index)}", "") | {
            "payload": payload
        }

    harness = StreamHarness(
        spark, build_upsert_stream(APPLICATION_FEED), large, tmp_path
    )
    late_change = make_change(0, 5, "late")
    new_change = make_change(99_999, 39_999, "fresh")
    with settings(spark, {PARTITION_BYTES_SETTING: "100000"}):
        harness.deliver([make_change(n, n, "bulk") for n in range(1, STORED_ROWS // 2)])
        bytes_read = measure_bytes_read(
            spark, lambda: harness.deliver([late_change, new_change])
        )
    applications_df = harness.current()[APPLICATIONS]
    rows = collect_by_key(
        applications_df, "id", "status", "profiles_database_id", "transcript"
    )
    assert len(rows) == STORED_ROWS
    for index, status in ((5, "bulk"), (39_999, "fresh")):
        assert rows[name("a", index)] == (status, name("p", index), name("t", index))
    assert 100_000 < bytes_read < measure_disk_usage(tmp_path / "indexes") / 6


@pytest.mark.parametrize(("keys", "broadcast"), [(50, True), (5000, False)])
def test_batch_keys_are_broadcast_only_below_size_threshold(spark, keys, broadcast):
    key_expr = "lpad(id, 400, 'k') AS id"
    table_df = spark.range(100_000).selectExpr(key_expr)
    batch_df = materialize(spark.range(keys).selectExpr(key_expr))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "500k"}):
        filtered_df = prefilter_for_batch(table_df, "id", batch_df, "id")
        assert ("BroadcastExchange" in get_executed_plan(filtered_df)) == broadcast
        assert filtered_df.count() == keys


def test_batch_claims_are_not_broadcast(spark):
    conflicts_df = _find_conflicts(
        spark.range(4).selectExpr("id", "array(string(id div 2)) AS claims")
    )
    assert "BroadcastExchange" not in get_executed_plan(conflicts_df)
    assert collect_by_key(conflicts_df, "id", "rival") == {1: 0, 3: 2}


def keep_latest(batch):
    changes_df = batch.rows.select("airtable_id", "change_id", "payload")
    batch.add("latest", changes_df, key="airtable_id")


def feed(harness, record_batches, **options):
    """Run one micro-batch per list of record IDs, with one change for each record."""
    for record_ids in record_batches:
        batch_id = harness.deliveries
        harness.put(
            [
                make_status_change(batch_id, f"L{n}", name(batch_id, n))
                for n in record_ids
            ]
        )
        os.utime(
            harness.folder / "inbox" / f"{batch_id}.parquet",
            (batch_id + 1, batch_id + 1),
        )
    harness.start(batch_bytes=1, **options).awaitTermination()


@pytest.fixture
def latest(spark, build, tmp_path):
    return StreamHarness(
        spark, batches.Stream(CHANGES, "change_id", keep_latest), build(), tmp_path
    )


def test_disk_usage_scales_with_live_rows_not_batch_count(latest, tmp_path):
    feed(latest, [range(4000)], retention=IMMEDIATE_EXPIRY)
    live_bytes = measure_disk_usage(tmp_path / "batches")
    for _ in range(3):
        feed(
            latest,
            [range(n, n + 500) for n in range(0, 4000, 500)],
            retention=IMMEDIATE_EXPIRY,
        )
        assert measure_disk_usage(tmp_path / "batches") < 3 * live_bytes
        assert len(list((tmp_path / "batches").iterdir())) <= 5
    versions = collect_by_key(latest.current()["latest"], "airtable_id", "change_id")
    assert versions == {f"L{n}": 17 + n // 500 for n in range(4000)}


@pytest.mark.parametrize(
    "retention", [RetentionPolicy(batches=1), RetentionPolicy(4, timedelta(0))]
)
def test_open_snapshot_stays_readable_within_retention(latest, retention):
    feed(latest, [[1]], retention=retention)
    snapshot_df = latest.current()["latest"]
    feed(latest, [[1]] * 3, retention=retention)
    assert collect_by_key(snapshot_df, "airtable_id", "change_id") == {"L1": 0}


def test_downstream_outputs_stay_readable_after_source_batch_expires(
    spark, latest, tmp_path_factory
):
    feed(latest, [[1]], retention=IMMEDIATE_EXPIRY)
    snapshot = latest.current()
    target = tmp_path_factory.mktemp("job")
    run_step(
        spark,
        latest.folder,
        target,
        lambda tables, out: out.write("one", spark.range(1)),
    )
    copy_stream = batches.Stream(
        CHANGES, "change_id", lambda b: b.add("copy", b.stored["latest"])
    )
    downstream = StreamHarness(
        spark, copy_stream, latest.folder, tmp_path_factory.mktemp("follower")
    )
    feed(downstream, [[1]])

    feed(latest, [[1]] * 3, retention=IMMEDIATE_EXPIRY)
    assert not Path(urlparse(snapshot.folder).path).exists()
    assert collect_by_key(
        Database(spark, target)["latest"], "airtable_id", "change_id"
    ) == {"L1": 0}
    feed(downstream, [[1]])
    assert downstream.current()["copy"].filter("change_id = 0").count() == 2


def test_new_application_resumes_and_lists_inherited_batches_without_deleting(
    spark, latest, monkeypatch
):
    feed(latest, [[1], [2]], retention=IMMEDIATE_EXPIRY)
    inherited_dirs = sorted((latest.folder / "batches").iterdir())
    monkeypatch.delitem(batches._retention_managers, f"file:{latest.folder}")
    feed(latest, [[2], [3], [4]], retention=IMMEDIATE_EXPIRY)
    versions = collect_by_key(latest.current()["latest"], "airtable_id", "change_id")
    assert versions == {"L1": 0, "L2": 2, "L3": 3, "L4": 4}
    assert find_obsolete_folders(spark, latest.folder, IMMEDIATE_EXPIRY) == [
        f"file:{p}" for p in inherited_dirs
    ]
    assert find_obsolete_folders(spark, latest.folder) == []
    assert len(list((latest.folder / "batches").iterdir())) == 4
