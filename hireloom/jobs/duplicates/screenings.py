"""Deduplicate screenings on their booking keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hireloom.model.rules import UNIQUE_SCREENING_KEYS
from hireloom.model.tables import SCREENINGS, Tables
from hireloom.operators.constraints import find_duplicate_keys
from hireloom.operators.frames import select_columns, union_with_label
from hireloom.operators.joins import without
from hireloom.operators.sieves import bloom_filter_if_large, sparse_anti_join
from hireloom.operators.survivors import (
    find_duplicate_candidates,
    find_losers,
    priority_with_recency,
)
from hireloom.sources.release import StepOutput, run_step
from hireloom.sources.scratch import materialize

REMOVED_SCREENINGS = "removed_screenings"


def find_screenings_to_remove(screenings: DataFrame) -> DataFrame:
    """Return each duplicate's ``id``, violated key (``removed_by``) and winner (``lost_to``).

    Keys are processed in order, each excluding the rows already removed by earlier keys.
    """
    removals = {}
    for key in UNIQUE_SCREENING_KEYS:
        duplicates = find_duplicate_candidates(
            screenings.select("id", "created_at", *key.columns), key.columns
        )
        for already_removed in removals.values():
            duplicates = without(duplicates, "id", already_removed)
        losers = find_losers(duplicates, key.columns, priority_with_recency())
        removals[key.name] = materialize(
            select_columns(losers, id="loser_id", lost_to="winner_id")
        )
    return union_with_label("removed_by", removals)


def remove_screenings(
    screenings: DataFrame, removals: DataFrame, out: StepOutput
) -> DataFrame:
    """Archive the removed screenings with all their columns and return the remaining rows."""
    out.write(
        REMOVED_SCREENINGS,
        bloom_filter_if_large(screenings, "id", removals).join(removals, "id"),
    )
    return sparse_anti_join(screenings, "id", removals)


def _dedupe_step(tables: Tables, out: StepOutput) -> None:
    screenings = tables[SCREENINGS]
    out.write(
        SCREENINGS,
        remove_screenings(screenings, find_screenings_to_remove(screenings), out),
    )
    for key in UNIQUE_SCREENING_KEYS:
        out.require_empty(
            find_duplicate_keys(out, key), f"{key.name} is still not unique"
        )


def dedupe_screening_keys(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Deduplicate screenings so that slot key, calendar event and room time are each unique.

    Keeps the latest row per key and archives removed rows in full in a separate table.
    Returns every screening; removed ones include the violated key and the winning row's id.
    """
    published = run_step(spark, source, target, _dedupe_step)
    removed = published[REMOVED_SCREENINGS].select("id", "removed_by", "lost_to")
    return removed.unionByName(
        published[SCREENINGS].select("id"), allowMissingColumns=True
    )
