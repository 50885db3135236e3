"""Keep tables in sync with the change feed using streaming upserts.

Each batch determines the latest known version of every record it contains, and upserts only those
rows. The result does not depend on how the feed was ordered or batched.

Lookups of stored rows, their parents and their versions all prune partitions by ``airtable_id``,
so the cost of a small batch is independent of table size.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.functions.times import DEFAULT_RUN_TIME
from hireloom.jobs.sync.feeds import (
    APPLICATION_FEED,
    OVERRIDE_FEED,
    Feed,
    get_latest_versions,
    get_rejected_changes,
)
from hireloom.jobs.sync.upserts import (
    get_override_actions,
    quarantine_table_name,
    with_override_table,
    upserts_table_name,
)
from hireloom.model.tables import CHANGES, Tables, override_tables
from hireloom.operators.frames import select_columns, union_all
from hireloom.operators.joins import lookup, prefilter_for_batch
from hireloom.operators.upsert import apply_upsert, plan_upsert
from hireloom.sources.feed import filter_changes, latest_versions, decode_valid_changes
from hireloom.sources.partitions import LookupKey
from hireloom.sources.scratch import materialize
from hireloom.streaming.batches import Batch, Stream, arrival_lookup_key
from hireloom.streaming.replay import DEFAULT_BATCHES, replay

VERSIONS = "versions"
RECORD_LOOKUP_KEY = LookupKey("airtable_id")

# The only parent table columns needed to resolve a link.
_LINK_COLUMNS = ("id", "airtable_id", "kind")


def _filter_to_linked_parents(batch: Batch, changes: DataFrame, feed: Feed) -> Tables:
    """Return the tables, with each of the feed's parents filtered to the rows the changes link to."""
    if not feed.links:
        return batch.stored
    link_fields = [link.member for link in feed.links.values()]
    links = materialize(decode_valid_changes(changes, link_fields).select("record.*"))
    parents = {}
    for link_field, parent in feed.links.values():
        parent_df = batch.stored[parent.table]
        parent_df = parent_df.select(
            *(name for name in _LINK_COLUMNS if name in parent_df.columns)
        )
        keys = select_columns(links, airtable_id=link_field)
        parents[parent.table] = batch.indexes.find(
            parent.table, parent_df, RECORD_LOOKUP_KEY, keys
        )
    return override_tables(batch.stored, parents)


def record_versions(batch: Batch, feed: Feed) -> DataFrame:
    """Save and return the latest version of each record in the batch; quarantine rejected changes."""
    changes = filter_changes(batch.rows, feed.table)
    tables = _filter_to_linked_parents(batch, changes, feed)
    quarantine_table = quarantine_table_name(feed)
    rejected = batch.unseen(
        get_rejected_changes(tables, changes, feed), "change_id", quarantine_table
    )
    batch.add(quarantine_table, rejected, by=arrival_lookup_key("change_id"))

    versions = get_latest_versions(tables, changes, feed).drop("record")
    if previous_versions := batch.find(VERSIONS, RECORD_LOOKUP_KEY, changes):
        versions = latest_versions(
            union_all([versions, *previous_versions]), feed.columns, feed.lasting
        )
    versions = materialize(versions)
    batch.add(VERSIONS, versions, key="airtable_id", by=RECORD_LOOKUP_KEY)
    return versions


def _upsert_batch(batch: Batch, feed: Feed, stamp: Column | None) -> None:
    versions = record_versions(batch, feed)
    table_exists = feed.table in batch.stored
    stored = (batch.stored if table_exists else with_override_table(batch.stored))[
        feed.table
    ]
    matched = batch.indexes.find(feed.table, stored, RECORD_LOOKUP_KEY, versions)
    upserts = materialize(
        plan_upsert(matched, versions, feed.table, stamp, feed.lasting)
    )
    batch.add(upserts_table_name(feed), upserts, key="id")
    # If overrides are still embedded in the rooms table, the first batch writes all of them.
    if table_exists or batch.previous is not None:
        stored = prefilter_for_batch(matched, "id", upserts, "id")
    merged = apply_upsert(stored, upserts, feed.columns)
    batch.add(feed.table, merged, key="id", on_stored=table_exists)


def build_upsert_stream(feed: Feed, stamp: Column | None = None) -> Stream:
    """Build a stream that syncs the feed's table, using ``stamp`` to timestamp written rows."""
    return Stream(CHANGES, "change_id", partial(_upsert_batch, feed=feed, stamp=stamp))


def stream_application_upserts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Stream the change feed into applications; a late version never overwrites a newer one.

    Returns each application's synced columns and the id of the change that set them, if any.
    """
    feed = APPLICATION_FEED
    published = replay(build_upsert_stream(feed), spark, source, target, batches)
    return select_columns(
        lookup(
            published[feed.table],
            "id",
            published[upserts_table_name(feed)],
            "action",
            "change_id",
        ),
        "airtable_id",
        F.when(~F.col("action").eqNullSafe("inserted"), F.col("id")).alias("stored_id"),
        *feed.columns,
        "updated_at",
        applied_change_id="change_id",
    )


def stream_slot_overrides(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Stream slot cancellations and reopenings, using ``run_time`` to timestamp written rows.

    Changes that violate the status or room rules are quarantined. Returns each override's action.
    """
    stream = build_upsert_stream(OVERRIDE_FEED, stamp=F.lit(run_time))
    return get_override_actions(replay(stream, spark, source, target, batches))
