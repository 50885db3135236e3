"""Migrate tables that hold both legacy and new columns to the final schema and archive tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.jobs.migration.archives import (
    LEGACY_COLUMNS,
    archive_name,
    drop_legacy_columns,
    write_archives,
)
from hireloom.jobs.migration.backfills import (
    BACKFILL_COUNTS,
    MOVED_COLUMN_BACKFILLS,
    apply_patches,
    write_patch_counts,
    write_patches,
)
from hireloom.model.rules import SCREENER_REFERENCES, get_foreign_keys_to
from hireloom.model.tables import APPLICATIONS, PROFILES, SCREENINGS, Tables
from hireloom.operators.constraints import orphans
from hireloom.operators.counts import diff_row_counts, count_rows
from hireloom.operators.frames import select_columns, union_with_label
from hireloom.operators.joins import lookup
from hireloom.plans.stages import run_plan
from hireloom.sources.release import StepOutput

MIGRATION_REPORT = "migration_report"


def plan_moved_columns(tables: Tables, out: StepOutput) -> None:
    """Write the backfill patches for the new columns, along with their counts."""
    write_patches(tables, out, MOVED_COLUMN_BACKFILLS)
    write_patch_counts(out, MOVED_COLUMN_BACKFILLS)


def build_migrated_tables(tables: Tables) -> dict[str, DataFrame]:
    """Return the three migrated tables with backfill patches applied and legacy columns dropped."""
    return drop_legacy_columns(apply_patches(tables, tables, MOVED_COLUMN_BACKFILLS))


def _build_report(migrated_tables: Tables) -> DataFrame:
    """Return the counts of rows, unfilled cells and orphans per ``measure``, table and column."""
    internal_foreign_keys = [
        foreign_key
        for foreign_key in get_foreign_keys_to(migrated_tables, PROFILES, APPLICATIONS)
        if foreign_key.table in LEGACY_COLUMNS
    ]
    orphan_rows = orphans(
        migrated_tables, [*internal_foreign_keys, *SCREENER_REFERENCES]
    )
    row_counts = count_rows(
        migrated_tables, [*LEGACY_COLUMNS, *map(archive_name, LEGACY_COLUMNS)]
    )
    group_columns = ("table_name", "column_name")
    measures = {
        "rows": select_columns(
            row_counts, "table_name", column_name=F.lit("*"), count="total_rows"
        ),
        "remaining_gaps": select_columns(
            migrated_tables[BACKFILL_COUNTS], *group_columns, count="unfilled_cells"
        ),
        "orphans": orphan_rows.groupBy(*group_columns).count(),
    }
    return union_with_label("measure", measures)


def _publish_step(tables: Tables, out: StepOutput) -> None:
    out.write_all(build_migrated_tables(tables))
    count_mismatches = diff_row_counts(tables, out, list(LEGACY_COLUMNS))
    out.require_empty(count_mismatches, "the migration changes row counts")
    out.write(MIGRATION_REPORT, _build_report(out))


def legacy_migration(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Backfill the new columns, archive, verify and drop the legacy ones, then write a report.

    The wide tables are rewritten once, in the final step. Returns the final screenings joined with
    two backfilled application columns and the archived slot key.
    """
    stages = {"backfill": plan_moved_columns, "archive": write_archives}
    result = run_plan(spark, source, target, stages, _publish_step)
    application_columns = ("candidate_type", "form_filled_by_id")
    return (
        result[SCREENINGS]
        .transform(
            lookup, "id", result[archive_name(SCREENINGS)], archived_slotkey="slotkey"
        )
        .transform(lookup, "application_id", result[APPLICATIONS], *application_columns)
        .select(
            "id",
            "scheduled_at",
            "slot_key",
            "screener_id",
            "pre_screening_report",
            "post_screening_report",
            "screening_report_link",
            "transcript",
            *application_columns,
            "archived_slotkey",
        )
    )
