"""Streams match the batch result regardless of micro-batch boundaries, duplicates or restarts."""

import os
from dataclasses import replace
from datetime import timedelta
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from hireloom.jobs.booking.requests import BOOKING_OUTCOMES, admit_bookings
from hireloom.jobs.reports.candidates import application_list
from hireloom.jobs.sync.feeds import APPLICATION_FEED
from hireloom.jobs.sync.upserts import quarantine_table_name, sync_upsert_applications
from hireloom.model.tables import (
    APPLICATIONS,
    BOOKING_REQUESTS,
    CHANGES,
    SCHEMAS,
    SCREENINGS,
    STATUSES,
)
from hireloom.session import PARTITION_BYTES_SETTING
from hireloom.sources import files
from hireloom.sources.database import Database
from hireloom.streaming.batches import Stream, start
from hireloom.streaming.bookings import BOOKINGS, stream_bookings
from hireloom.streaming.counts import (
    SCREENING_COUNTS,
    SCREENING_STATS,
    stream_screening_stats,
)
from hireloom.streaming.replay import replay
from hireloom.streaming.statuses import STATUS_RULE, STATUS_WRITES, stream_statuses
from hireloom.streaming.upserts import stream_application_upserts, build_upsert_stream
from tests import one_by_one
from tests.support import (
    assert_matches_sql_spec,
    assert_same_rows,
    at,
    collect_by_key,
    make_keyed_row,
    records,
    settings,
    stored,
    write_rows,
)


class StreamHarness:
    """Test harness that writes input files for a stream and restarts it for each delivery."""

    def __init__(self, spark, stream, source, folder):
        self.stream, self.folder = stream, folder
        self.tables = Database(spark, source)
        self.deliveries = 0

    def put(self, rows):
        write_rows(
            self.folder / "inbox" / f"{self.deliveries}.parquet", self.stream.log, rows
        )
        self.deliveries += 1

    def start(self, interval=None, **options):
        folders = f"{self.folder}/inbox", str(self.folder)
        return start(self.stream, self.tables, *folders, interval, **options)

    def deliver(self, rows):
        self.put(rows)
        self.start().awaitTermination()

    def forget_last_commit(self):
        """Delete the last checkpoint commit to simulate a crash right after publishing a batch."""
        last_batch_id = self.deliveries - 1
        for filename in (str(last_batch_id), f".{last_batch_id}.crc"):
            (self.folder / "checkpoint" / "commits" / filename).unlink()

    def current(self):
        return Database(self.tables.spark, self.folder)


def overlapping_halves(folder, table, sort_column):
    """Split a sorted log into two batches, where the second repeats half of the first."""
    rows = sorted(stored(folder, table), key=lambda row: row[sort_column])
    return rows[: len(rows) // 2], rows[len(rows) // 4 :]


def shuffled_thirds(folder):
    changes = stored(folder, CHANGES)
    Random(1).shuffle(changes)
    return changes[0::3], changes[1::3], changes[2::3]


def test_streamed_bookings_match_sequential_reference(run, sample):
    expected = [
        {
            name: row[name]
            for name in ("request_id", "outcome", "scheduled_at", "created_by")
        }
        | {"stored_screening_id": row["screening_id"]}
        for row in one_by_one.simulate_bookings(sample)
    ]
    assert_same_rows(run(stream_bookings, sample).result, expected)


def test_booking_requests_are_processed_exactly_once(spark, run, messy, tmp_path):
    harness = StreamHarness(spark, BOOKINGS, messy, tmp_path)
    first_batch, second_batch = overlapping_halves(
        messy, BOOKING_REQUESTS, "request_id"
    )
    harness.deliver(first_batch)
    harness.forget_last_commit()
    harness.deliver(second_batch)
    expected_tables = run(admit_bookings, messy).after
    for table in (BOOKING_OUTCOMES, SCREENINGS):
        assert_same_rows(harness.current()[table], expected_tables[table])


def test_streamed_statuses_match_sequential_reference(run, sample):
    expected = one_by_one.StatusDictionary(sample).follow_feed()
    assert_same_rows(run(stream_statuses, sample).result, expected)


def test_status_entries_are_inserted_exactly_once(spark, messy, tmp_path):
    harness = StreamHarness(spark, STATUS_RULE, messy, tmp_path)
    first_batch, second_batch = overlapping_halves(messy, CHANGES, "change_id")
    harness.deliver(first_batch)
    harness.forget_last_commit()
    harness.deliver(second_batch)

    reference = one_by_one.StatusDictionary(messy)
    snapshot = harness.current()
    writes_df = snapshot[STATUS_WRITES]
    actual_df = writes_df.select("change_id", "domain", "status", "status_code")
    assert_same_rows(actual_df, reference.follow_feed())
    codes = collect_by_key(snapshot[STATUSES], "id", "code")
    assert sorted(codes.values()) == sorted(
        entry["code"] for entry in reference.entries
    )
    assert all(
        codes.get(row["status_config_id"]) == row["status_code"]
        for row in records(writes_df)
    )


def test_streamed_upserts_match_full_sync_after_every_batch(
    spark, run, messy, build, tmp_path
):
    harness = StreamHarness(
        spark, build_upsert_stream(APPLICATION_FEED), messy, tmp_path
    )
    cumulative_input = {table: stored(messy, table) for table in SCHEMAS} | {
        CHANGES: []
    }
    assert APPLICATIONS not in harness.current()
    for changes in shuffled_thirds(messy):
        harness.deliver(changes)
        cumulative_input[CHANGES] += changes
        expected_tables = run(sync_upsert_applications, build(**cumulative_input)).after
        for table in (APPLICATIONS, quarantine_table_name(APPLICATION_FEED)):
            assert_same_rows(harness.current()[table], expected_tables[table])


def test_counts_match_sql_spec_after_every_batch(spark, messy, build, tmp_path):
    harness = StreamHarness(spark, SCREENING_STATS, messy, tmp_path)
    cumulative_changes = []
    for changes in shuffled_thirds(messy):
        harness.deliver(changes)
        cumulative_changes += changes
        source = build(
            screenings=stored(messy, SCREENINGS), sync_changes=cumulative_changes
        )
        counts_df = harness.current()[SCREENING_COUNTS]
        assert_matches_sql_spec(counts_df, "stream_screening_stats", source)


def test_stream_with_trigger_interval_stays_active(spark, messy, tmp_path):
    harness = StreamHarness(spark, SCREENING_STATS, messy, tmp_path)
    harness.put(stored(messy, CHANGES))
    query = harness.start("1 second")
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert_matches_sql_spec(
        harness.current()[SCREENING_COUNTS], "stream_screening_stats", messy
    )


def test_replay_resumes_after_mid_batch_failure(spark, messy, tmp_path):
    calls = []

    def fail_once(*args):
        calls.append(SCREENING_STATS.step(*args))
        if len(calls) == 2:
            raise RuntimeError("stopped")

    flaky_stream = replace(SCREENING_STATS, step=fail_once)
    with pytest.raises(StreamingQueryException, match="stopped"):
        replay(flaky_stream, spark, messy, tmp_path, batches=3)
    counts_df = replay(flaky_stream, spark, messy, tmp_path, batches=3)[
        SCREENING_COUNTS
    ]
    assert len(calls) == 4
    assert_matches_sql_spec(counts_df, "stream_screening_stats", messy)


@pytest.mark.parametrize(
    "job", [stream_bookings, stream_application_upserts, stream_screening_stats]
)
def test_partition_pruned_lookups_do_not_change_results(
    spark, run, messy, tmp_path, job
):
    with settings(spark, {PARTITION_BYTES_SETTING: "1500"}):
        partitioned_df = job(spark, messy, tmp_path)
    assert list(tmp_path.glob("batches/**/_bucket=1"))
    assert_same_rows(partitioned_df, run(job, messy).result)


def test_replay_completes_interrupted_move_before_reading_chunk(
    spark, build, tmp_path, monkeypatch
):
    source = build(
        sync_changes=[make_status_change(change_id, "La", "") for change_id in range(9)]
    )
    batch_sizes, original_move = [], files.move_file

    def interrupt_during_second_chunk(spark, path, destination):
        original_move(spark, path, destination)
        if "inbox/stretch-000001" in destination:
            raise KeyboardInterrupt

    stream = Stream(
        CHANGES, "change_id", lambda batch: batch_sizes.append(batch.rows.count())
    )
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(files, "move_file", interrupt_during_second_chunk)
        replay(stream, spark, source, tmp_path, batches=3)
    replay(stream, spark, source, tmp_path, batches=3)
    assert batch_sizes == [3, 3, 3]


def make_status_change(change_id, airtable_id, status):
    timestamp = at("2026-01-01") + timedelta(minutes=change_id)
    header = {
        "change_id": change_id,
        "source_table": APPLICATIONS,
        "airtable_id": airtable_id,
    }
    payload = f'{{"status":"{status}"}}'
    return header | {
        "modified_at": timestamp,
        "received_at": timestamp,
        "payload": payload,
    }


def test_each_batch_publishes_snapshot_readable_by_downstream_jobs(
    spark, run, build, tmp_path
):
    source = build(
        applications_id=[
            make_keyed_row("a", status="v0"),
            make_keyed_row("b", status="v0"),
        ]
    )
    harness = StreamHarness(
        spark, build_upsert_stream(APPLICATION_FEED), source, tmp_path
    )
    harness.deliver([make_status_change(1, "La", "v1")])
    first_snapshot = harness.current()
    harness.deliver([make_status_change(2, "La", "v2")])
    assert collect_by_key(first_snapshot[APPLICATIONS], "id", "status") == {
        "a": "v1",
        "b": "v0",
    }
    report_df = run(application_list, str(tmp_path)).result
    assert collect_by_key(report_df, "application_id", "status") == {
        "a": "v2",
        "b": "v0",
    }
    with pytest.raises(FileExistsError):
        sync_upsert_applications(spark, source, str(tmp_path))


def test_files_read_grow_at_most_logarithmically_with_batch_count(
    spark, build, tmp_path
):
    files_read = []

    def step(batch):
        previous_df = batch.earlier("latest")
        files_read.append(0 if previous_df is None else len(previous_df.inputFiles()))
        batch.add(
            "latest", batch.rows.select("airtable_id", "change_id"), key="airtable_id"
        )

    harness = StreamHarness(
        spark, Stream(CHANGES, "change_id", step), build(), tmp_path
    )
    for batch_id in range(33):
        harness.put(
            [make_status_change(batch_id, f"L{min(batch_id, batch_id % 5 + 1)}", "")]
        )
        os.utime(
            tmp_path / "inbox" / f"{batch_id}.parquet", (batch_id + 1, batch_id + 1)
        )
    harness.start(batch_bytes=1).awaitTermination()
    assert len(files_read) == 33
    assert all(
        count <= batch_id.bit_count() for batch_id, count in enumerate(files_read)
    )
    versions = collect_by_key(harness.current()["latest"], "airtable_id", "change_id")
    assert versions == {"L0": 0, "L1": 30, "L2": 31, "L3": 32, "L4": 28, "L5": 29}


def test_stream_refuses_to_resume_when_source_has_changed(spark, build, tmp_path):
    changes = [make_status_change(1, "La", "v1"), make_status_change(2, "La", "v2")]
    source = build(sync_changes=changes[:1])
    stream = Stream(CHANGES, "change_id", lambda batch: batch.add("seen", batch.rows))
    replay(stream, spark, source, tmp_path, batches=1)
    write_rows(Path(source) / f"{CHANGES}.parquet", CHANGES, changes)
    with pytest.raises(FileExistsError, match="has changed"):
        replay(stream, spark, source, tmp_path, batches=1)
    with pytest.raises(FileExistsError, match="has changed"):
        StreamHarness(spark, stream, source, tmp_path).start()
