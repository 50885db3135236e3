"""Tests for the physical plan properties that jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from hireloom.jobs.booking.slots import booking_grid
from hireloom.jobs.migration.backfills import MOVED_COLUMN_BACKFILLS
from hireloom.jobs.reports.screenings import screening_list
from hireloom.jobs.skills.matching import shortlist_applicants
from hireloom.jobs.sync.monitoring import sync_backlog
from hireloom.jobs.validation.rules import check_violations
from hireloom.model.tables import CHANGES
from hireloom.operators.backfill import apply_backfill, plan_backfill
from hireloom.operators.comparison import diff_list_entries, reconcile_list
from hireloom.operators.joins import lookup, without
from hireloom.operators.survivors import find_losers
from hireloom.session import BLOOM_FILTER_KEYS_SETTING
from hireloom.sources.database import Database
from hireloom.sources.feed import latest_versions, decode_valid_changes
from hireloom.sources.scratch import materialize
from tests.support import (
    assert_rows,
    make_keyed_row,
    settings,
    measure_shuffle_bytes,
    sorted_values,
)

LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
}


def get_executed_plan(df) -> str:
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "5000"}):
        return df._jdf.queryExecution().executedPlan().toString()


def max_id_per_key(df):
    return df.groupBy("key").agg(F.max("id").alias("highest"))


@pytest.mark.parametrize(
    "join",
    [
        lambda df: lookup(df, "key", max_id_per_key(df), "highest", by="key"),
        lambda df: without(
            df, "key", max_id_per_key(df).filter("highest > 9"), by="key"
        ),
        lambda df: find_losers(df, ["key"], F.col("id")),
    ],
    ids=["lookup", "without", "find_losers"],
)
def test_hot_key_triggers_skew_join_optimization(spark, join):
    df = spark.range(90_000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    with settings(spark, LARGE_TABLE_SETTINGS):
        summary = join(df).selectExpr("max(hash(*))")
        summary.collect()
        assert "skew=true" in get_executed_plan(summary)


def test_filters_are_pushed_down_to_the_scan(spark, sample):
    assert "Not(EqualTo(sync_status,SYNCED))" in get_executed_plan(
        sync_backlog(spark, sample)
    )


def test_check_violations_does_not_shuffle(spark, sample):
    assert "Exchange" not in get_executed_plan(check_violations(spark, sample))


def test_screening_list_prunes_large_text_columns(spark, sample):
    assert not re.search(
        "transcript|job_description", get_executed_plan(screening_list(spark, sample))
    )


def test_payloads_are_parsed_once(spark, sample):
    changes = decode_valid_changes(
        Database(spark, sample)[CHANGES], ["candidate_id"], ["opening_links"]
    )
    assert (
        get_executed_plan(latest_versions(changes).select("record.*")).count(
            "from_json"
        )
        == 1
    )


def test_large_list_is_compared_without_collect_aggregates(spark):
    size = 200_000
    source_lists = spark.range(1).select(
        "id", F.sequence(F.lit(3), F.lit(size)).alias("links")
    )
    target_entries = spark.range(size).selectExpr("0L AS id", "int(id) AS entry")
    diff = diff_list_entries(source_lists, "links", target_entries, "id")
    assert "collect_" not in get_executed_plan(diff) and diff.count() == 4
    reconciled = reconcile_list(source_lists, "links", target_entries, "id")
    assert_rows(reconciled, (0, "links", "elements", "200000", "0,1,2"))


def test_shortlist_applies_window_group_limit_before_shuffle(spark, sample):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_executed_plan(shortlist_applicants(spark, sample)),
    )


def test_slots_are_exploded_after_the_last_shuffle(spark, sample):
    with settings(spark, LARGE_TABLE_SETTINGS):
        plan = get_executed_plan(booking_grid(spark, sample))
    assert plan.index("explode(sequence(1, daily_slots") < plan.index("Exchange")


@pytest.mark.parametrize("sieve_keys", ["1", "1000"])
def test_backfill_shuffles_only_copied_text_values(spark, build, sieve_keys):
    text = "x" * 100_000
    text_values = {"transcript": text, "post_screening_report": text}
    report_columns = (
        "pre_screening_report",
        "post_screening_report",
        "screening_report_link",
    )
    existing_reports = dict.fromkeys(report_columns, "own")
    source = build(
        applications_id=[make_keyed_row(f"a{n}", **text_values) for n in range(50)],
        screenings=[
            make_keyed_row(f"s{n}", application_id=f"a{n}", **existing_reports)
            | {"transcript": text if n >= 2 else None}
            for n in range(40)
        ],
    )
    tables = Database(spark, source)
    backfill = MOVED_COLUMN_BACKFILLS[-1]
    with settings(
        spark, LARGE_TABLE_SETTINGS | {BLOOM_FILTER_KEYS_SETTING: sieve_keys}
    ):
        patch = plan_backfill(tables, backfill)
        backfilled = apply_backfill(tables, backfill, materialize(patch))
        assert 2 * len(text) < measure_shuffle_bytes(patch) < 3 * len(text)
        assert 2 * len(text) < measure_shuffle_bytes(backfilled) < 3 * len(text)
    assert sorted_values(backfilled, "transcript") == [text] * 40
