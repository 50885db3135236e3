"""Prune and merge duplicate applications that share a candidate, opening and vendor."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.model.rules import get_added_references
from hireloom.model.tables import (
    APPLICATION_KEY,
    APPLICATIONS,
    ASSIGNMENT_KEY,
    ASSIGNMENTS,
    INITIAL_STATUS,
    SCREENINGS,
    Tables,
)
from hireloom.operators.deletes import propagate_delete
from hireloom.operators.frames import select_columns
from hireloom.operators.joins import without
from hireloom.operators.sieves import sparse_anti_join
from hireloom.operators.survivors import (
    find_duplicate_candidates,
    find_losers,
    propagate_merge,
    priority_with_recency,
    prune_action,
    rank_duplicates,
    remap_foreign_key,
    remap_foreign_key_sparse,
    with_reference_counts,
)
from hireloom.sources.database import DeclaredTables
from hireloom.sources.release import StepOutput, run_step

PRUNE_AUDIT = "application_prune_audit"
MERGE_MAP = "application_merge_map"

_RANKING_COLUMNS = ("id", *APPLICATION_KEY, "status", "created_at")


def _child_references(tables: Tables) -> dict[str, tuple[DataFrame, str]]:
    return {
        "screening_refs": (tables[SCREENINGS], "application_id"),
        "assignment_refs": (tables[ASSIGNMENTS], "application_id"),
    }


def _with_child_counts(tables: Tables) -> DataFrame:
    return with_reference_counts(
        tables[APPLICATIONS].select(*_RANKING_COLUMNS), **_child_references(tables)
    )


def _find_duplicates(tables: Tables, priority: Column) -> DataFrame:
    applications = tables[APPLICATIONS].select(*_RANKING_COLUMNS)
    duplicate_candidates = find_duplicate_candidates(
        applications, APPLICATION_KEY, **_child_references(tables)
    )
    return find_losers(duplicate_candidates, APPLICATION_KEY, priority)


def _prune_priority() -> Column:
    return priority_with_recency("screening_refs")


def _merge_priority() -> Column:
    has_progressed = ~F.col("status").eqNullSafe(INITIAL_STATUS)
    return priority_with_recency(has_progressed, "screening_refs", "assignment_refs")


def application_prune_audit(tables: Tables) -> DataFrame:
    """Return every application with its rank within its duplicate group and its prune action."""
    ranked_df = rank_duplicates(
        _with_child_counts(tables),
        APPLICATION_KEY,
        _prune_priority(),
        sized_by=tables[APPLICATIONS],
    )
    action = prune_action(F.col("screening_refs") > 0)
    return select_columns(
        ranked_df,
        "id",
        "screening_refs",
        "keep_rank",
        "group_rows",
        action=action,
        deleted_assignments=F.when(
            action == "drop", F.col("assignment_refs")
        ).otherwise(0),
    )


def prunable_applications(tables: Tables) -> DataFrame:
    """Return the application ids that a prune would delete, avoiding the cost of ranking."""
    duplicates_df = _find_duplicates(tables, _prune_priority())
    return select_columns(duplicates_df.filter("screening_refs = 0"), id="loser_id")


def drop_applications(tables: Tables, ids_to_drop: DataFrame) -> dict[str, DataFrame]:
    """Remove the applications in ``ids_to_drop`` and propagate the delete to child tables."""
    return {
        APPLICATIONS: sparse_anti_join(tables[APPLICATIONS], "id", ids_to_drop),
        ASSIGNMENTS: without(tables[ASSIGNMENTS], "application_id", ids_to_drop),
        **propagate_delete(
            tables, ids_to_drop, get_added_references(tables, APPLICATIONS)
        ),
    }


def application_merge_map(tables: Tables) -> DataFrame:
    """Map each duplicate to its surviving application, with counts of the child rows to remap."""
    return select_columns(
        _find_duplicates(tables, _merge_priority()),
        "loser_id",
        "winner_id",
        moved_screenings="screening_refs",
        moved_assignments="assignment_refs",
    )


def remap_assignments(assignments: DataFrame, merge_map: DataFrame) -> DataFrame:
    """Remap assignments to the surviving applications, collapsing key collisions into the earliest.

    ``source_rows`` counts the input rows per result row; ``moved_rows`` counts the remapped ones.
    """
    non_key_cols = [name for name in assignments.columns if name not in ASSIGNMENT_KEY]
    return (
        remap_foreign_key(
            assignments.withColumn("_was", F.col("application_id")),
            "application_id",
            merge_map,
        )
        .groupBy(*ASSIGNMENT_KEY)
        .agg(
            *(F.min(name).alias(name) for name in non_key_cols),
            F.count("*").alias("source_rows"),
            F.count_if(F.col("_was") != F.col("application_id")).alias("moved_rows"),
        )
    )


def merge_applications(tables: Tables, merge_map: DataFrame) -> dict[str, DataFrame]:
    """Remove the duplicates in ``merge_map`` and remap their child rows to the survivors."""
    assignments = tables[ASSIGNMENTS]
    return {
        APPLICATIONS: sparse_anti_join(
            tables[APPLICATIONS], "id", merge_map, by="loser_id"
        ),
        SCREENINGS: remap_foreign_key_sparse(
            tables[SCREENINGS], "application_id", merge_map
        ),
        ASSIGNMENTS: remap_assignments(assignments, merge_map).select(
            *assignments.columns
        ),
        **propagate_merge(
            tables, merge_map, get_added_references(tables, APPLICATIONS)
        ),
    }


def _prune_step(tables: Tables, out: StepOutput) -> None:
    audit_df = out.save(PRUNE_AUDIT, application_prune_audit(tables))
    out.write_all(drop_applications(tables, audit_df.filter("action = 'drop'")))


def _merge_step(tables: Tables, out: StepOutput, strict: bool) -> None:
    merge_map = out.save(MERGE_MAP, application_merge_map(tables))
    if strict:
        collisions = remap_assignments(tables[ASSIGNMENTS], merge_map).filter(
            "source_rows > 1"
        )
        out.require_empty(collisions, "the merge makes screener assignments collide")
        out.wait()
    out.write_all(merge_applications(tables, merge_map))


def prune_duplicate_applications(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Delete duplicate applications that no screening references, along with their assignments.

    Each group keeps the application with the most screenings, breaking ties by recency. Any other
    duplicate with screenings is marked ``blocked`` and retained. Returns every application's rank
    and action.
    """
    return run_step(spark, source, target, _prune_step)[PRUNE_AUDIT]


def merge_duplicate_applications(
    spark: SparkSession, source: str, target: str | None = None, *, strict: bool = False
) -> DataFrame:
    """Merge each group of duplicate applications into one survivor and remap child rows to it.

    Applications no longer in the initial status take priority, with ties broken by screening count,
    assignment count and then recency. Colliding assignments are deduplicated, or abort the job if
    ``strict`` is set. Returns one row per deleted application.
    """
    return run_step(spark, source, target, partial(_merge_step, strict=strict))[
        MERGE_MAP
    ]


def repoint_screener_assignments(spark: SparkSession, source: str) -> DataFrame:
    """Preview the assignments after a merge, showing which were remapped and which collided."""
    tables = DeclaredTables(spark, source)
    return remap_assignments(tables[ASSIGNMENTS], application_merge_map(tables))
