"""Cutover reconciliation report: counts per step and table, computed from each step's output."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.jobs.duplicates import applications, masters, profiles, screenings
from hireloom.jobs.migration import archives, backfills, keys
from hireloom.jobs.sync.feeds import FEEDS
from hireloom.jobs.sync.upserts import quarantine_table_name, upserts_table_name
from hireloom.model.tables import (
    APPLICATIONS,
    ASSIGNMENTS,
    DEPARTMENT_DOCUMENTS,
    FAILED_CHECKS,
    MASTERS,
    OPENINGS,
    ORPHANS,
    PROFILES,
    RATINGS,
    SCREENINGS,
    STATUSES,
    UNIQUE_DECLARATIONS,
    Tables,
)
from hireloom.operators.frames import select_columns, union_all
from hireloom.plans.duplicate_cleanup import PRUNED_APPLICATIONS

CLEARED_KEYS = "cleared_placeholder_keys"

# Tables for which every inserted or removed row is attributed to a step.
_RECONCILED_TABLES = (PROFILES, APPLICATIONS, SCREENINGS, OPENINGS, RATINGS, MASTERS)


def cutover_report(raw: Tables, final_tables: Tables) -> DataFrame:
    """Return ``row_count`` grouped by ``step``, ``table_name``, ``measure`` and ``subject``.

    The subject is a column, rule or reason, or ``*`` for whole rows.
    """
    report_rows = union_all(
        [
            *_report_row_counts(raw, final_tables),
            *_report_backfill(final_tables),
            *_report_removals(final_tables),
            *_report_findings(final_tables),
        ]
    )
    return report_rows.groupBy("step", "table_name", "measure", "subject").agg(
        F.sum("row_count").alias("row_count")
    )


def find_unreconciled_tables(report: DataFrame) -> DataFrame:
    """Return the tables where raw plus inserted rows do not equal removed plus final rows."""
    measure = F.col("measure")
    row_count = F.col("row_count")
    signed_count = F.when(measure.isin("raw_rows", "inserted"), row_count).when(
        measure.isin("removed", "final_rows"), -row_count
    )
    return (
        report.filter(F.col("table_name").isin(*_RECONCILED_TABLES))
        .groupBy("table_name")
        .agg(F.sum(signed_count).alias("lost_rows"))
        .filter("lost_rows <> 0")
    )


def _build_report_rows(
    df: DataFrame,
    step: str,
    table: str | Column,
    measure: str | Column,
    subject: str | Column = "*",
    row_count: int | Column = 1,
) -> DataFrame:
    """Return one report row per input row. Each field is a literal or a column of ``df``."""
    fields = {
        "step": step,
        "table_name": table,
        "measure": measure,
        "subject": subject,
        "row_count": row_count,
    }
    return select_columns(df, **{name: F.lit(value) for name, value in fields.items()})


def _report_row_counts(raw: Tables, final_tables: Tables) -> Iterator[DataFrame]:
    for table in (*_RECONCILED_TABLES, ASSIGNMENTS, STATUSES):
        yield _build_report_rows(raw[table], "read", table, "raw_rows")
        yield _build_report_rows(final_tables[table], "publish", table, "final_rows")


def _report_backfill(final_tables: Tables) -> Iterator[DataFrame]:
    for feed in FEEDS:
        yield _build_report_rows(
            final_tables[upserts_table_name(feed)], "sync", feed.table, F.col("action")
        )
        yield _build_report_rows(
            final_tables[quarantine_table_name(feed)],
            "sync",
            feed.table,
            "rejected",
            F.col("reason"),
        )

    table = F.col("table_name")
    column = F.col("column_name")
    filled_keys = final_tables[keys.KEY_FILLS].filter("outcome = 'filled'")
    yield _build_report_rows(filled_keys, "backfill", table, "filled_cells", column)
    for measure in ("filled_cells", "unfilled_cells"):
        backfill_counts = final_tables[backfills.BACKFILL_COUNTS]
        yield _build_report_rows(
            backfill_counts, "backfill", table, measure, column, F.col(measure)
        )
    yield _build_report_rows(
        final_tables[CLEARED_KEYS],
        "backfill",
        SCREENINGS,
        "cleared_placeholders",
        column,
    )

    link_measure = F.when(F.isnull("target_id"), "unresolved_links").otherwise("pairs")
    yield _build_report_rows(
        final_tables[keys.JUNCTION_LINKS], "junctions", F.col("junction"), link_measure
    )
    yield _build_report_rows(
        final_tables[DEPARTMENT_DOCUMENTS], "junctions", DEPARTMENT_DOCUMENTS, "pairs"
    )
    for archived_table in archives.LEGACY_COLUMNS:
        yield _build_report_rows(
            final_tables[archives.archive_name(archived_table)],
            "archive",
            archived_table,
            "archived_rows",
        )


def _report_removals(final_tables: Tables) -> Iterator[DataFrame]:
    removals = [
        (PROFILES, final_tables[profiles.MERGE_MAP], "merged"),
        (RATINGS, final_tables[profiles.RATING_MOVES].filter("NOT kept"), "merged"),
        (
            MASTERS,
            final_tables[masters.NAME_AUDIT].filter("id <> survivor_id"),
            F.col("kind"),
        ),
        (APPLICATIONS, final_tables[PRUNED_APPLICATIONS], "pruned"),
        (APPLICATIONS, final_tables[applications.MERGE_MAP], "merged"),
        (SCREENINGS, final_tables[screenings.REMOVED_SCREENINGS], F.col("removed_by")),
    ]
    for table, removed_df, reason in removals:
        yield _build_report_rows(removed_df, "deduplicate", table, "removed", reason)


def _report_findings(final_tables: Tables) -> Iterator[DataFrame]:
    table = F.col("table_name")
    column = F.col("column_name")
    rule = F.col("rule")
    declarations = final_tables[UNIQUE_DECLARATIONS]
    duplicate_groups = F.col("duplicate_groups")
    yield _build_report_rows(
        declarations, "validate", table, "duplicate_groups", rule, duplicate_groups
    )
    yield _build_report_rows(
        final_tables[ORPHANS], "validate", table, "orphans", column
    )
    yield _build_report_rows(
        final_tables[FAILED_CHECKS],
        "validate",
        table,
        F.concat(F.lit("failed_"), rule),
        column,
    )
