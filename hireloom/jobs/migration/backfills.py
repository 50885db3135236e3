"""The two backfill migrations, with reports on their pending and applied changes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.functions.columns import coalesce_false
from hireloom.jobs.migration.reshaping import PRE_ASSESSMENT_COLUMNS, VIOLATION_COLUMNS
from hireloom.model.constraints import (
    ReferenceTarget,
    ForeignKey,
    UniqueKey,
    in_range,
    one_of,
)
from hireloom.model.rules import SCREENER_REFERENCES, UNIQUE_EVENT, UNIQUE_SLOT_KEY
from hireloom.model.tables import (
    APPLICATIONS,
    FAILED_CHECKS,
    OPENINGS,
    ORPHANS,
    PROFILES,
    SCREENINGS,
    UNIQUE_DECLARATIONS,
    Tables,
    get_master_records,
)
from hireloom.operators.backfill import (
    BackfillSpec,
    FillRule,
    apply_backfill,
    list_changed_cells,
    count_backfill_gaps,
    count_patched_cells,
    plan_backfill,
    unfilled_cells,
)
from hireloom.operators.constraints import failed_checks, orphans, unique_declarations
from hireloom.operators.frames import select_columns, union_with_label
from hireloom.operators.links import resolve_names
from hireloom.sources.database import DeclaredTables
from hireloom.sources.release import StepOutput, run_step

BACKFILL_COUNTS = "backfill_counts"
OVERSIZED_COSTS = "oversized_costs"


def _screeners(tables: Tables) -> DataFrame:
    return get_master_records(tables, "screener")


def _fill_from_parent(parent: str, column: str, data_type: str = "string") -> FillRule:
    return FillRule(column, [f"{parent}.{column}"], data_type)


_FORM_FILLED_BY_FILL = FillRule(
    "form_filled_by_id", ["form_filled_by"], directory=_screeners
)
_SCREENER_FILL = FillRule("screener_id", ["screener_assigned"], directory=_screeners)
_SCHEDULE_FILLS = (
    FillRule("scheduled_at", ["legacy_date"], "timestamp"),
    FillRule("slot_key", ["slotkey"]),
    _SCREENER_FILL,
)
_ASSESSMENT_COLUMNS = {
    "question_wise_assessment": "string",
    "coding_question_assessment": "string",
    "post_screening_audit_json": "string",
    "overall_coverage_pct": "decimal(5,2)",
}

# First migration: add canonical columns alongside the legacy ones.
CANONICAL_COLUMN_BACKFILLS = (
    BackfillSpec(
        PROFILES,
        [FillRule("vendor_owner_id", ["vendors_id", "vendor_id"])],
        retyped=["candidate_contact"],
    ),
    BackfillSpec(
        APPLICATIONS,
        [
            FillRule("candidate_id", ["profiles_database_id"]),
            FillRule("opening_id", ["openings_id"]),
            _FORM_FILLED_BY_FILL,
            _fill_from_parent(PROFILES, "compliance_result"),
            _fill_from_parent(PROFILES, "compliance_summary"),
            _fill_from_parent(PROFILES, "edited_psr"),
        ],
        parents={PROFILES: "profiles_database_id"},
        added={**VIOLATION_COLUMNS, **PRE_ASSESSMENT_COLUMNS},
    ),
    BackfillSpec(
        SCREENINGS,
        [
            *_SCHEDULE_FILLS,
            FillRule("post_screening_report", [f"{PROFILES}.edited_psr"]),
            _fill_from_parent(PROFILES, "communication_rating", "int"),
            _fill_from_parent(PROFILES, "confidence_rating", "int"),
            _fill_from_parent(PROFILES, "tech_self_rating"),
            _fill_from_parent(PROFILES, "career_gap"),
            _fill_from_parent(PROFILES, "screening_report"),
        ],
        parents={PROFILES: "candidate_id"},
        added={
            **_ASSESSMENT_COLUMNS,
            "pre_screening_report": "string",
            "source": "string",
        },
        defaults={"source": "screenings"},
    ),
)
_CANONICAL_REFERENCES = (
    ForeignKey(APPLICATIONS, "candidate_id", ReferenceTarget(PROFILES)),
    ForeignKey(APPLICATIONS, "opening_id", ReferenceTarget(OPENINGS)),
    *SCREENER_REFERENCES,
)
_CANONICAL_CHECKS = (
    in_range(SCREENINGS, "communication_rating", 1, 5),
    in_range(SCREENINGS, "confidence_rating", 1, 5),
    one_of(SCREENINGS, "source", "screenings", "screenings_copy"),
)
_CANONICAL_KEYS = (
    UniqueKey(
        "application_key", APPLICATIONS, ("candidate_id", "opening_id", "vendor_id")
    ),
    UNIQUE_SLOT_KEY,
    UNIQUE_EVENT,
)

# Second migration: move submission fields to applications and reports to screenings.
_APPLICATION_BACKFILL = BackfillSpec(
    APPLICATIONS,
    [
        _fill_from_parent(PROFILES, "candidate_type"),
        _fill_from_parent(PROFILES, "bench_type"),
        _fill_from_parent(PROFILES, "candidate_cost", "decimal(12,2)"),
        _fill_from_parent(PROFILES, "recruitment_notes"),
        _fill_from_parent(PROFILES, "candidate_document"),
        _FORM_FILLED_BY_FILL,
    ],
    parents={PROFILES: "profiles_database_id"},
)
_SCREENING_REPORT_BACKFILL = BackfillSpec(
    SCREENINGS,
    [
        *_SCHEDULE_FILLS,
        FillRule("pre_screening_report", [f"{PROFILES}.screening_report"]),
        FillRule(
            "post_screening_report",
            [f"{PROFILES}.edited_psr", f"{APPLICATIONS}.post_screening_report"],
        ),
        _fill_from_parent(APPLICATIONS, "screening_report_link"),
        _fill_from_parent(APPLICATIONS, "transcript"),
    ],
    parents={PROFILES: "candidate_id", APPLICATIONS: "application_id"},
    added={
        **_ASSESSMENT_COLUMNS,
        "q1_assessed": "string",
        "q2_assessed": "string",
        "pre_screening_report_json": "string",
    },
)
MOVED_COLUMN_BACKFILLS = (
    BackfillSpec(
        PROFILES, retyped=["candidate_contact"], added={"edited_cv": "string"}
    ),
    _APPLICATION_BACKFILL,
    _SCREENING_REPORT_BACKFILL,
)


def patch_table_name(table: str) -> str:
    """Return the name under which a table's patch is published."""
    return f"{table}_patch"


def write_patches(
    tables: Tables, out: StepOutput, migration: Sequence[BackfillSpec]
) -> None:
    """Write each table's patch."""
    for spec in migration:
        out.write(patch_table_name(spec.table), partial(plan_backfill, tables, spec))


def write_patch_counts(out: StepOutput, migration: Sequence[BackfillSpec]) -> None:
    """Write the filled and unfilled cell counts per target column from the written patches."""
    counts = {
        spec.table: count_patched_cells(spec, out[patch_table_name(spec.table)])
        for spec in migration
    }
    out.write(BACKFILL_COUNTS, union_with_label("table_name", counts))


def apply_patches(
    tables: Tables, patches: Tables, migration: Sequence[BackfillSpec]
) -> dict[str, DataFrame]:
    """Return the migration's tables with their written patches applied."""
    return {spec.table: _apply_table_patch(tables, patches, spec) for spec in migration}


def _apply_table_patch(
    tables: Tables, patches: Tables, step: BackfillSpec
) -> DataFrame:
    return apply_backfill(tables, step, patches[patch_table_name(step.table)])


def _write_migration(
    tables: Tables, out: StepOutput, migration: Sequence[BackfillSpec]
) -> None:
    """Write the patches, patched tables and counts. Each table waits only for its own patch."""
    write_patches(tables, out, migration)
    out.write_all(
        {
            spec.table: partial(_apply_table_patch, tables, out, spec)
            for spec in migration
        }
    )
    write_patch_counts(out, migration)


def _collect_cell_changes(
    published: Tables, migration: Sequence[BackfillSpec]
) -> DataFrame:
    changed_cells = {
        spec.table: list_changed_cells(published[patch_table_name(spec.table)])
        for spec in migration
    }
    return union_with_label("table_name", changed_cells)


def _normalization_step(tables: Tables, out: StepOutput) -> None:
    _write_migration(tables, out, CANONICAL_COLUMN_BACKFILLS)
    out.write(ORPHANS, partial(orphans, out, _CANONICAL_REFERENCES))
    out.write(UNIQUE_DECLARATIONS, partial(unique_declarations, out, _CANONICAL_KEYS))
    out.write(FAILED_CHECKS, partial(failed_checks, out, _CANONICAL_CHECKS))


def _move_columns_step(tables: Tables, out: StepOutput) -> None:
    _write_migration(tables, out, MOVED_COLUMN_BACKFILLS)
    unfilled = unfilled_cells(out[patch_table_name(APPLICATIONS)])
    out.write(OVERSIZED_COSTS, unfilled.filter("column_name = 'candidate_cost'"))
    out.write(ORPHANS, orphans(out, SCREENER_REFERENCES))


def core_normalization(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Add and backfill canonical columns on profiles, applications and screenings.

    Nothing is dropped. Unfilled cells, orphaned references and out-of-range ratings are reported,
    and a key is declared unique only if it has no duplicates. Returns each changed cell.
    """
    return _collect_cell_changes(
        run_step(spark, source, target, _normalization_step), CANONICAL_COLUMN_BACKFILLS
    )


def sync_schema_backfill(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Copy submission fields from profiles to applications, and report fields to screenings.

    Existing values are never overwritten. Costs that overflow their new column type and orphaned
    screener ids are reported. Returns each changed cell.
    """
    return _collect_cell_changes(
        run_step(spark, source, target, _move_columns_step), MOVED_COLUMN_BACKFILLS
    )


def backfill_gaps(spark: SparkSession, source: str) -> DataFrame:
    """For each single-source column, count the rows where it is null but its source is not."""
    tables = DeclaredTables(spark, source)
    vendor_spec = BackfillSpec(PROFILES, [FillRule("vendors_id", ["vendor_id"])])
    single_source_fills = [
        fill for fill in _SCREENING_REPORT_BACKFILL.fills if len(fill.sources) == 1
    ]
    specs = (
        vendor_spec,
        _APPLICATION_BACKFILL,
        replace(_SCREENING_REPORT_BACKFILL, fills=single_source_fills),
    )
    return union_with_label(
        "table_name", {spec.table: count_backfill_gaps(tables, spec) for spec in specs}
    )


def resolve_screener_names(spark: SparkSession, source: str) -> DataFrame:
    """Resolve free-text screener names to ids and flag mismatches with the stored id."""
    tables = DeclaredTables(spark, source)
    entries = {
        table: select_columns(
            tables[table], "id", entered_text=fill.sources[0], stored_id=fill.target
        )
        for table, fill in (
            (APPLICATIONS, _FORM_FILLED_BY_FILL),
            (SCREENINGS, _SCREENER_FILL),
        )
    }
    non_null_entries = union_with_label("table_name", entries).filter(
        "entered_text IS NOT NULL"
    )
    return select_columns(
        resolve_names(
            non_null_entries, "entered_text", _screeners(tables), into="match"
        ),
        "table_name",
        "id",
        "entered_text",
        "match.matches",
        "match.matched_by",
        resolved_id="match.id",
        final_id=F.coalesce("stored_id", "match.id"),
        disagrees=coalesce_false(F.col("stored_id") != F.col("match.id")),
    )
