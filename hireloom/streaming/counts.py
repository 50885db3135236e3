"""Incrementally update daily counts as screenings are created, rescheduled and completed."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.jobs.reports.screenings import daily_counts, daily_grouping_columns
from hireloom.jobs.sync.feeds import LENIENT_SCREENING_FEED
from hireloom.model.tables import CHANGES, SCREENINGS
from hireloom.operators.frames import select_columns, union_all, union_with_label
from hireloom.sources.feed import version_order
from hireloom.streaming.batches import Batch, Stream
from hireloom.streaming.replay import DEFAULT_BATCHES, replay
from hireloom.streaming.upserts import RECORD_LOOKUP_KEY, VERSIONS, record_versions

SCREENING_COUNTS = "screening_counts"

_SCREENING_COUNT_FEED = replace(LENIENT_SCREENING_FEED, links={})
_MAX_CHANGE_ID = 2**63 - 1


def _load_previous_states(batch: Batch, updates: DataFrame) -> DataFrame:
    """Return the stored row and the previously streamed version of each screening in the batch."""
    # Use the maximum change id so a stored row wins ties against versions with the same timestamp.
    stored = select_columns(
        batch.stored[SCREENINGS],
        "airtable_id",
        "scheduled_at",
        "status",
        modified_at="updated_at",
        change_id=F.lit(_MAX_CHANGE_ID),
    )
    versions = (
        df.select(*stored.columns)
        for df in batch.find(VERSIONS, RECORD_LOOKUP_KEY, updates)
    )
    return union_all(
        [batch.indexes.find(SCREENINGS, stored, RECORD_LOOKUP_KEY, updates), *versions]
    )


def _compute_count_deltas(updates: DataFrame, previous: DataFrame) -> DataFrame:
    """Emit -1 for each screening's previous (day, status) group and +1 for its current group."""
    states = union_with_label(
        "age", {"known": previous, "new": updates.select(*previous.columns)}
    )
    group_key = F.struct(*daily_grouping_columns())
    transitions = states.groupBy("airtable_id").agg(
        F.max_by(group_key, F.when(F.col("age") == "known", version_order())).alias(
            "was"
        ),
        F.max_by(group_key, version_order()).alias("now"),
    )
    deltas = F.array(
        F.col("was").withField("screenings", F.lit(-1)),
        F.col("now").withField("screenings", F.lit(1)),
    )
    return transitions.select(F.inline(F.array_compact(deltas)))


def _update_counts(batch: Batch) -> None:
    stored = batch.stored[SCREENINGS]
    counts = batch.earlier(SCREENING_COUNTS)
    updates = record_versions(batch, _SCREENING_COUNT_FEED)
    deltas = _compute_count_deltas(updates, _load_previous_states(batch, updates))
    batch.out.write(
        SCREENING_COUNTS,
        union_all([daily_counts(stored) if counts is None else counts, deltas])
        .groupBy("screening_date", "status")
        .agg(F.sum("screenings").alias("screenings"))
        .filter("screenings > 0"),
    )


SCREENING_STATS = Stream(CHANGES, "change_id", _update_counts)


def stream_screening_stats(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain screening counts by day and status from the change feed, and return them.

    A batch moves only its own screenings from their old (day, status) group to their new one.
    """
    return replay(SCREENING_STATS, spark, source, target, batches)[SCREENING_COUNTS]
