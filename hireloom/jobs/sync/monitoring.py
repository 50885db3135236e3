"""Sync monitoring: backlog, upstream reconciliation, feed health and status history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.functions.columns import named, coalesce_zero
from hireloom.functions.json_text import is_json_object
from hireloom.functions.text import normalize_label
from hireloom.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    seconds_between,
    utc_date,
)
from hireloom.model.tables import APPLICATIONS, CHANGES, OPENINGS, PROFILES
from hireloom.operators.comparison import reconcile, reconcile_list
from hireloom.operators.frames import select_columns, union_with_label
from hireloom.operators.joins import lookup, semi_join
from hireloom.operators.running import RunningAggregate, with_running_aggregates
from hireloom.sources.database import DeclaredTables
from hireloom.sources.feed import filter_changes, latest_versions, decode_valid_changes
from hireloom.sources.scratch import materialize


def sync_backlog(spark: SparkSession, source: str) -> DataFrame:
    """List the openings and profiles whose sync status is non-null and not ``SYNCED``."""
    tables = DeclaredTables(spark, source)
    columns = ("id", "airtable_id", "sync_status", "updated_at")
    rows_by_table = {
        table: tables[table].select(*columns) for table in (OPENINGS, PROFILES)
    }
    return union_with_label("table_name", rows_by_table).filter(
        F.col("sync_status") != "SYNCED"
    )


def reconcile_profiles(spark: SparkSession, source: str) -> DataFrame:
    """Compare each profile's latest upstream version with the stored one, field by field.

    The upstream list of openings is compared with the openings that the profile has applied to.
    """
    tables = DeclaredTables(spark, source)
    fields = ["candidate_id", "candidate_name", "candidate_email", "notice_period"]
    key = "airtable_id"
    links_field = "opening_links"
    profiles = tables[PROFILES]
    versions = latest_versions(
        decode_valid_changes(
            filter_changes(tables[CHANGES], PROFILES), fields, [links_field]
        )
    )
    upstream = materialize(versions.select(key, "record.*"))
    applied_openings = (
        tables[APPLICATIONS]
        .select("profiles_database_id", "openings_id")
        .transform(lookup, "openings_id", tables[OPENINGS], entry=key)
        .transform(lookup, "profiles_database_id", profiles, key)
    )
    matched_upstream = semi_join(upstream, key, profiles, by=key)
    link_diffs = reconcile_list(matched_upstream, links_field, applied_openings, key)
    return reconcile(upstream, profiles, key, fields).unionByName(link_diffs)


def sync_feed_health(
    spark: SparkSession, source: str, *, late_after_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Count duplicate, malformed, late and out-of-order changes per source table and day.

    A change is out of order if a later version of its record arrived before it.
    """
    deliveries = DeclaredTables(spark, source)[CHANGES]
    metadata_columns = (
        "change_id",
        "source_table",
        "airtable_id",
        "modified_at",
        "received_at",
    )
    changes = deliveries.groupBy(
        *metadata_columns, (~is_json_object("payload")).alias("broken")
    ).count()
    with_running_max = with_running_aggregates(
        changes,
        ["source_table", "airtable_id"],
        "change_id",
        {"newest_so_far": RunningAggregate("max", "modified_at", "before")},
        sized_by=deliveries,
    )
    lag_micros = F.unix_micros("received_at") - F.unix_micros("modified_at")
    return with_running_max.groupBy(
        "source_table", utc_date("received_at").alias("received_date")
    ).agg(
        *named(
            deliveries=F.sum("count"),
            changes=F.count("*"),
            unreadable=F.count_if("broken"),
            late=F.count_if(lag_micros > late_after_seconds * MICROS_PER_SECOND),
            out_of_order=F.count_if(F.col("newest_so_far") > F.col("modified_at")),
            max_lag_seconds=F.max(seconds_between("modified_at", "received_at")),
        )
    )


def application_status_history(spark: SparkSession, source: str) -> DataFrame:
    """Rebuild each application's status history (SCD Type 2) from the change feed.

    Consecutive versions with the same status form one period, which ends when the next begins.
    """
    changes = filter_changes(DeclaredTables(spark, source)[CHANGES], APPLICATIONS)
    one = F.lit(1)

    def with_version_aggregates(
        df: DataFrame, **aggregates: RunningAggregate
    ) -> DataFrame:
        return with_running_aggregates(
            df, ["airtable_id"], "modified_at", aggregates, sized_by=changes
        )

    versions = (
        decode_valid_changes(changes, ["status"])
        .groupBy("airtable_id", "modified_at")
        .agg(F.max_by(normalize_label("record.status"), "change_id").alias("status"))
    )
    period_starts = with_version_aggregates(
        versions,
        previous=RunningAggregate("max", F.struct("modified_at", "status"), "before"),
        versions_before=RunningAggregate("sum", one, "before"),
        all_versions=RunningAggregate("sum", one, "all"),
    ).filter("previous IS NULL OR NOT previous.status <=> status")
    periods = with_version_aggregates(
        period_starts,
        periods_before=RunningAggregate("sum", one, "before"),
        following=RunningAggregate(
            "min", F.struct("modified_at", "versions_before"), "after"
        ),
    )
    cumulative_versions = F.coalesce("following.versions_before", "all_versions")
    return select_columns(
        periods,
        "airtable_id",
        period_no=coalesce_zero("periods_before") + 1,
        status="status",
        valid_from="modified_at",
        valid_to="following.modified_at",
        versions=cumulative_versions - coalesce_zero("versions_before"),
    )
