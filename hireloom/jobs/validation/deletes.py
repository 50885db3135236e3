"""Bulk deletes that preserve referential integrity."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.functions.text import normalize_label
from hireloom.model.constraints import OnDelete, ForeignKey
from hireloom.model.rules import get_foreign_keys_to
from hireloom.model.tables import (
    APPLICATIONS,
    ASSIGNMENTS,
    MASTERS,
    OPENINGS,
    PROFILES,
    ROOMS,
    SCREENINGS,
    SESSIONS,
    Tables,
    row_key,
)
from hireloom.operators.constraints import find_new_orphans
from hireloom.operators.deletes import (
    DeletePlan,
    find_matching_entries,
    plan_delete,
    remove_entries,
)
from hireloom.operators.frames import select_columns, union_all, union_with_label
from hireloom.operators.joins import without
from hireloom.operators.survivors import with_reference_counts
from hireloom.sources.database import Database
from hireloom.sources.release import StepOutput, publish, run_step, resolve_target

DELETE_EFFECTS = "delete_effects"
DELETE_AUDIT = "delete_audit"
DELETE_BLOCKERS = "delete_blockers"


class _ArrayRemoval(NamedTuple):
    """Entries to remove from an array-of-structs column, matched on one struct field."""

    table: str
    column: str
    member: str
    entries: DataFrame


def find_inactive_records(tables: Tables, *kinds: str) -> dict[str, DataFrame]:
    """Return the inactive rooms and the inactive master records of the given kinds."""
    is_inactive = F.col("kind").isin(*kinds) & (normalize_label("status") == "inactive")
    return {
        MASTERS: tables[MASTERS].filter(is_inactive),
        ROOMS: tables[ROOMS].filter("NOT is_active"),
    }


def _plan_array_removals(
    tables: Tables, deleted_skills: DataFrame
) -> list[_ArrayRemoval]:
    """Plan the cascade from deleted skills to their requirements, questions and related answers."""

    def plan_removal(
        table: str, column: str, field: str, keys: DataFrame
    ) -> _ArrayRemoval:
        entries = find_matching_entries(tables[table], column, field, keys)
        return _ArrayRemoval(table, column, field, entries)

    question_removal = plan_removal(OPENINGS, "questions", "skill_id", deleted_skills)
    question_ids = select_columns(
        question_removal.entries, id="entry.question_id"
    ).distinct()
    return [
        plan_removal(OPENINGS, "required_skills", "skill_id", deleted_skills),
        question_removal,
        plan_removal(SESSIONS, "answers", "question_id", question_ids),
    ]


def _summarize_delete_effects(
    plan: DeletePlan, removals: list[_ArrayRemoval]
) -> DataFrame:
    deleted_keys = {
        name: select_columns(df, row_key=row_key(name))
        for name, df in plan.removed.items()
    }
    removed_entries = [
        select_columns(
            entries, table_name=F.lit(table), row_key="id", column_name=F.lit(column)
        )
        for table, column, _, entries in removals
    ]
    key_columns = ("table_name", "row_key", "column_name")
    one = F.lit(1).cast("bigint")
    effects = {
        "deleted": select_columns(
            union_with_label("table_name", deleted_keys),
            "*",
            column_name=F.lit("*"),
            affected=one,
        ),
        "set_null": select_columns(union_all(plan.nulled), *key_columns, affected=one),
        "entries_removed": union_all(removed_entries)
        .groupBy(*key_columns)
        .agg(F.count("*").alias("affected")),
    }
    return union_with_label("effect", effects).select(
        *key_columns, "effect", "affected"
    )


def write_cascade_delete(
    tables: Tables, out: StepOutput, targets: Mapping[str, DataFrame]
) -> DeletePlan:
    """Delete ``targets``, cascade through all foreign key levels and write the changed tables.

    Use only for rows that no RESTRICT foreign key can reference: screeners, skills, rooms and
    sessions.
    """
    plan = plan_delete(tables, targets, _non_restrict_references(tables, targets))
    out.write_all(plan.tables)
    return plan


def require_no_new_orphans(
    tables: Tables, out: StepOutput, parent_tables: Iterable[str]
) -> None:
    """Block publishing if a cascading delete from ``parent_tables`` creates orphaned rows."""
    new_orphans = find_new_orphans(
        tables, out, _non_restrict_references(tables, parent_tables)
    )
    out.require_empty(new_orphans, "the delete orphans rows")


def _non_restrict_references(
    tables: Tables, parent_tables: Iterable[str]
) -> list[ForeignKey]:
    foreign_keys = get_foreign_keys_to(tables, *parent_tables)
    return [fk for fk in foreign_keys if fk.on_delete is not OnDelete.RESTRICT]


def _cascade_step(tables: Tables, out: StepOutput) -> None:
    targets = find_inactive_records(tables, "screener", "skill")
    plan = write_cascade_delete(tables, out, targets)

    removals = _plan_array_removals(
        tables, plan.removed[MASTERS].filter("kind = 'skill'")
    )
    updated_tables = {removal.table: tables[removal.table] for removal in removals}
    for table, column, field, entries in removals:
        updated_tables[table] = remove_entries(
            updated_tables[table], column, field, entries
        )
    out.write_all(updated_tables)

    out.write(DELETE_EFFECTS, _summarize_delete_effects(plan, removals))
    require_no_new_orphans(tables, out, targets)


def cascade_delete_retired(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Delete inactive screeners, skills and rooms, cascading to all dependent tables.

    Dependent assignments, ratings, requirements, questions and answers are also deleted, both from
    array columns and from tables that other jobs have split out. Other references are set to null.
    Returns one row per deleted row and one per changed column of a remaining row.
    """
    return run_step(spark, source, target, _cascade_step)[DELETE_EFFECTS]


class DeleteRequest(NamedTuple):
    """A table name and a function that selects the rows to delete from it."""

    table: str
    select: Callable[[Tables], DataFrame]


def _withdrawn_applications(tables: Tables) -> DataFrame:
    return tables[APPLICATIONS].filter(normalize_label("status") == "withdrawn")


def _unscreened_withdrawn_applications(tables: Tables) -> DataFrame:
    screened_ids = select_columns(tables[SCREENINGS], id="application_id").distinct()
    return without(_withdrawn_applications(tables), "id", screened_ids)


def _draft_profiles(tables: Tables) -> DataFrame:
    return tables[PROFILES].filter("is_draft")


CLEANUP_REQUESTS = {
    "withdrawn_applications": DeleteRequest(APPLICATIONS, _withdrawn_applications),
    "unscreened_withdrawn_applications": DeleteRequest(
        APPLICATIONS, _unscreened_withdrawn_applications
    ),
    "draft_profiles": DeleteRequest(PROFILES, _draft_profiles),
}


def _guarded_delete_step(
    tables: Tables, out: StepOutput, request: DeleteRequest
) -> None:
    targets = request.select(tables)
    foreign_keys = get_foreign_keys_to(tables, request.table)
    plan = plan_delete(tables, {request.table: targets}, foreign_keys)
    blockers = out.save(DELETE_BLOCKERS, union_all(plan.blockers))
    can_delete = blockers.isEmpty()
    audit = with_reference_counts(
        targets.select("id"), blockers=(blockers, "parent_key")
    )
    audit = audit.withColumn("deleted", F.lit(can_delete))
    if can_delete:
        out.write_all(plan.tables)
    if can_delete and ASSIGNMENTS in plan.removed:
        assignment_refs = (tables[ASSIGNMENTS], "application_id")
        audit = with_reference_counts(audit, deleted_assignments=assignment_refs)
    else:
        audit = audit.withColumn("deleted_assignments", F.lit(0).cast("bigint"))
    out.write(DELETE_AUDIT, audit)


def guarded_bulk_delete(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    requests: Mapping[str, DeleteRequest] = CLEANUP_REQUESTS,
) -> DataFrame:
    """Bulk delete applications or profiles, rejecting a request if a reference blocks any row.

    Each request runs independently against the source and publishes to ``<target>/<request>``. An
    accepted request publishes the changed tables; a rejected one changes no tables and reports the
    blocking rows. Returns an audit row for every targeted row.
    """
    tables = Database(spark, source)
    target = resolve_target(spark, target)
    audits = {}
    for name, request in requests.items():
        step = partial(_guarded_delete_step, request=request)
        audits[name] = publish(tables, f"{target}/{name}", step)[DELETE_AUDIT]
    return union_with_label("request", audits)
