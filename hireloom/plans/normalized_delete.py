"""Normalize list columns into keyed tables, then cascade deletes through every level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.jobs.migration.assessments import write_assessment_tables
from hireloom.jobs.migration.keys import JUNCTIONS, build_junction_table
from hireloom.jobs.skills.assessments import keyed_results
from hireloom.jobs.validation.deletes import (
    require_no_new_orphans,
    find_inactive_records,
    write_cascade_delete,
)
from hireloom.model.rules import get_added_references
from hireloom.model.tables import (
    ANSWERS,
    KEYED_RESULTS,
    ORPHANS,
    QUESTIONS,
    REQUIREMENTS,
    ROOM_VENDORS,
    SESSIONS,
    Tables,
    primary_key,
)
from hireloom.operators.constraints import orphans
from hireloom.operators.frames import select_columns, union_with_label
from hireloom.plans.stages import run_plan
from hireloom.sources.release import StepOutput

# Columns that identify a row in each table: (owner id, target id, optional item id).
_ROW_KEY_COLUMNS = {
    ROOM_VENDORS: ("room_id", "vendor_id", None),
    REQUIREMENTS: ("openings_id", "skill_id", None),
    QUESTIONS: ("openings_id", "skill_id", "question_id"),
    KEYED_RESULTS: ("session_id", "skill_id", None),
    ANSWERS: ("session_id", "skill_id", "id"),
}


def _normalize(tables: Tables, out: StepOutput) -> None:
    out.write(
        ROOM_VENDORS,
        build_junction_table(ROOM_VENDORS, JUNCTIONS[ROOM_VENDORS].resolve(tables)),
    )
    write_assessment_tables(tables, out, any_level=True)
    out.write(KEYED_RESULTS, keyed_results(out))


def _delete(tables: Tables, out: StepOutput) -> None:
    rows_to_delete = find_inactive_records(tables, "skill") | {
        SESSIONS: tables[SESSIONS].filter("status = 'abandoned'")
    }
    write_cascade_delete(tables, out, rows_to_delete)
    out.write(ORPHANS, orphans(out, get_added_references(tables)))
    require_no_new_orphans(tables, out, rows_to_delete)


def _classify_row_outcomes(before: Tables, after: Tables, table: str) -> DataFrame:
    owner_column, target_column, item_column = _ROW_KEY_COLUMNS[table]
    join_key = list(primary_key(table))
    return select_columns(
        before[table].join(
            select_columns(after[table], *join_key, remains=F.lit(True)),
            join_key,
            "left",
        ),
        owner_id=owner_column,
        target_id=target_column,
        item_id=item_column or F.lit(None).cast("bigint"),
        deleted=F.isnull("remains"),
    )


def normalized_cascade_delete(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the room-vendor and assessment tables, then cascade deletes through all of them.

    Deletes inactive rooms, inactive skills and abandoned sessions, along with all rows that depend
    on them directly or transitively. Screenings and aliases are kept, with references to a deleted
    room or master set to null. Returns every row of the five built tables with a ``deleted`` flag.
    """
    result = run_plan(spark, source, target, {"normalize": _normalize}, _delete)
    outcomes = {
        table: _classify_row_outcomes(result.origin, result, table)
        for table in _ROW_KEY_COLUMNS
    }
    return union_with_label("table_name", outcomes)
