"""Sync stored tables with the upstream change feed, keeping the latest version of each record."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.functions.times import DEFAULT_RUN_TIME
from hireloom.jobs.booking.slots import slot_overrides
from hireloom.jobs.sync.feeds import (
    APPLICATION_FEED,
    OPENING_FEED,
    OVERRIDE_FEED,
    PROFILE_FEED,
    SCREENING_FEED,
    Feed,
    get_latest_versions,
    get_rejected_changes,
)
from hireloom.model.tables import CHANGES, SLOT_OVERRIDES, Tables, override_tables
from hireloom.operators.sieves import transform_matching_rows
from hireloom.operators.upsert import apply_upsert, plan_upsert, with_upsert_actions
from hireloom.sources.release import StepOutput, run_step


def upserts_table_name(feed: Feed) -> str:
    """Return the name of the table that stores the inserts and updates from a feed sync."""
    return f"{feed.table}_sync_writes"


def quarantine_table_name(feed: Feed) -> str:
    """Return the name of the table that stores the feed's rejected changes."""
    return f"{feed.table}_sync_quarantine"


def write_sync_changes(
    tables: Tables, out: StepOutput, feed: Feed, stamp: Column | None = None
) -> None:
    """Write the feed's planned upserts and quarantine its rejected changes."""
    latest_versions = get_latest_versions(tables, tables[CHANGES], feed).drop("record")
    upserts = plan_upsert(
        tables[feed.table], latest_versions, feed.table, stamp, feed.lasting
    )
    out.write(upserts_table_name(feed), upserts)
    out.write(
        quarantine_table_name(feed), get_rejected_changes(tables, tables[CHANGES], feed)
    )


def apply_upserts(tables: Tables, sync_output: Tables, feed: Feed) -> DataFrame:
    """Apply the upserts that `write_sync_changes` wrote to ``sync_output`` to the feed's table."""
    upserts = sync_output[upserts_table_name(feed)]
    upsert_fn = partial(apply_upsert, writes=upserts, columns=feed.columns)
    return transform_matching_rows(tables[feed.table], "id", upserts, upsert_fn)


def _sync_step(
    tables: Tables, out: StepOutput, feed: Feed, stamp: Column | None = None
) -> None:
    write_sync_changes(tables, out, feed, stamp)
    out.write(feed.table, apply_upserts(tables, out, feed))


def _run_sync(
    spark: SparkSession, source: str, target: str | None, feed: Feed
) -> DataFrame:
    published = run_step(spark, source, target, partial(_sync_step, feed=feed))
    stored_id = F.when(F.col("action") != "inserted", F.col("id")).alias("stored_id")
    return with_upsert_actions(
        published[feed.table], published[upserts_table_name(feed)]
    ).select(
        "airtable_id", "action", stored_id, *feed.columns, "created_at", "updated_at"
    )


def sync_upsert_profiles(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert the feed's profiles by upstream id.

    An existing profile keeps its id, creation time and unsynced columns, and is updated only if the
    incoming version is newer. Malformed payloads are quarantined. Returns each profile with its
    upsert action.
    """
    return _run_sync(spark, source, target, PROFILE_FEED)


def sync_upsert_applications(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert the status and the profile, opening and vendor keys of the feed's applications."""
    return _run_sync(spark, source, target, APPLICATION_FEED)


def sync_upsert_screenings(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert the status, time and room of the feed's screenings.

    A change with an invalid timestamp or an unknown room is quarantined, so it cannot free a slot.
    """
    return _run_sync(spark, source, target, SCREENING_FEED)


def sync_upsert_openings(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert the status and exclusivity flag of the feed's openings.

    A change whose flag has the wrong type is quarantined. A missing flag keeps the stored value.
    """
    return _run_sync(spark, source, target, OPENING_FEED)


def with_override_table(tables: Tables) -> Tables:
    """Return the tables with a slot overrides table, even if overrides are still stored in rooms."""
    return override_tables(tables, {SLOT_OVERRIDES: slot_overrides(tables)})


def get_override_actions(synced_tables: Tables) -> DataFrame:
    """Return each slot override with its upsert action from the last sync."""
    overrides = with_upsert_actions(
        synced_tables[SLOT_OVERRIDES], synced_tables[upserts_table_name(OVERRIDE_FEED)]
    )
    return overrides.select(
        "airtable_id", "action", "room_id", "date_time", "status", "updated_at"
    )


def write_slot_overrides(tables: Tables, out: StepOutput, run_time: datetime) -> None:
    """Write the synced slot overrides as a separate table."""
    _sync_step(with_override_table(tables), out, OVERRIDE_FEED, stamp=F.lit(run_time))


def sync_slot_overrides(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Upsert manual slot cancellations and reopenings, timestamping written rows with ``run_time``.

    A change with an unknown status or room, or an invalid timestamp, is quarantined with the
    reason. Returns each resulting override with its upsert action.
    """
    step = partial(write_slot_overrides, run_time=run_time)
    return get_override_actions(run_step(spark, source, target, step))
