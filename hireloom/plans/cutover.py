"""Restartable end-to-end cutover from the raw tables to the constrained final schema.

Each wide table is written at most three times: after sync, after normalization and in the final
step. The other stages write archives and narrow plan tables that the next of those writes applies.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.functions.times import DEFAULT_RUN_TIME
from hireloom.jobs.duplicates import masters, profiles, screenings
from hireloom.jobs.migration import archives, keys, statuses
from hireloom.jobs.sync import upserts
from hireloom.jobs.sync.feeds import (
    APPLICATION_FEED,
    OPENING_FEED,
    PROFILE_FEED,
    SCREENING_FEED,
)
from hireloom.model.rules import (
    CHECKS,
    PLANNED_UNIQUE_KEYS,
    REFERENCES,
    STATUS_DOMAINS,
    UNIQUE_KEYS,
    get_added_references,
    get_foreign_keys_to,
)
from hireloom.model.tables import (
    APPLICATION_KEY,
    APPLICATIONS,
    FAILED_CHECKS,
    MASTERS,
    OPENINGS,
    ORPHANS,
    PROFILES,
    RATINGS,
    SCREENINGS,
    SESSIONS,
    STATUSES,
    UNIQUE_DECLARATIONS,
    Tables,
    override_tables,
)
from hireloom.operators.constraints import (
    failed_checks,
    find_new_orphans,
    orphans,
    unique_declarations,
)
from hireloom.operators.frames import unpivot_columns, select_columns
from hireloom.operators.joins import balanced_join
from hireloom.operators.sieves import bloom_filter_if_large
from hireloom.operators.survivors import (
    find_duplicate_candidates,
    remap_foreign_key,
    remap_foreign_key_sparse,
)
from hireloom.plans import duplicate_cleanup
from hireloom.plans.cutover_report import (
    CLEARED_KEYS,
    cutover_report,
    find_unreconciled_tables,
)
from hireloom.plans.legacy_migration import build_migrated_tables, plan_moved_columns
from hireloom.plans.stages import run_plan
from hireloom.sources.database import DeclaredTables
from hireloom.sources.release import StepOutput
from hireloom.sources.scratch import materialize

CUTOVER_REPORT = "cutover_report"

# Assessment sessions do not come from the upstream store, so the cutover excludes them.
_REFERENCES = [reference for reference in REFERENCES if reference.table != SESSIONS]
_CHECKS = [check for check in CHECKS if check.table != SESSIONS]

_BOOKING_KEYS = ("slot_key", "event_id")
# Placeholder values that forms and scripts store when a key is missing.
_PLACEHOLDERS = ("", "undefined", "null")


def _sync(tables: Tables, out: StepOutput) -> None:
    """Upsert all feeds, parents first, so child rows can reference rows inserted by this sync."""
    for feed in (PROFILE_FEED, OPENING_FEED, SCREENING_FEED):
        upserts.write_sync_changes(tables, out, feed)
    for feed in (PROFILE_FEED, OPENING_FEED):
        out.write(feed.table, upserts.apply_upserts(tables, out, feed))
    upserts.write_sync_changes(out, out, APPLICATION_FEED)
    child_tables = {
        feed.table: upserts.apply_upserts(tables, out, feed)
        for feed in (APPLICATION_FEED, SCREENING_FEED)
    }
    keys.write_filled_keys(override_tables(out, child_tables), out)


def _prepare(tables: Tables, out: StepOutput) -> None:
    """Archive the legacy columns, and plan the backfill and the profile and master merges."""
    out.write(profiles.MERGE_MAP, profiles.profile_merge_map(tables))
    out.write(masters.NAME_AUDIT, masters.master_name_audit(tables))
    archives.write_archives(tables, out)
    rating_moves = profiles.plan_rating_moves(tables[RATINGS], out[profiles.MERGE_MAP])
    out.write(profiles.RATING_MOVES, rating_moves)
    plan_moved_columns(tables, out)


def _build_normalized_tables(tables: Tables) -> dict[str, DataFrame]:
    """Apply the backfill, then merge duplicate masters and profiles.

    The backfill runs first so a duplicate profile's values are copied to its own child rows before
    the profile is merged.
    """
    updated_tables = build_migrated_tables(tables)
    name_audit = tables[masters.NAME_AUDIT]
    updated_tables |= masters.merge_master_names(
        override_tables(tables, updated_tables), name_audit
    )
    merge_map = tables[profiles.MERGE_MAP]
    rating_moves = tables[profiles.RATING_MOVES]
    return updated_tables | profiles.merge_profiles(
        override_tables(tables, updated_tables), merge_map, rating_moves
    )


def _normalize(tables: Tables, out: StepOutput) -> None:
    """Write applications and screenings, whose duplicates only appear after normalization.

    The other normalized tables are deferred to the final step.
    """
    normalized = _build_normalized_tables(tables)
    out.write(APPLICATIONS, normalized[APPLICATIONS])
    out.write(SCREENINGS, _clear_placeholder_keys(normalized[SCREENINGS]))
    out.write(CLEARED_KEYS, _find_placeholder_keys(normalized[SCREENINGS]))


def _relink_ratings(
    ratings: DataFrame,
    original_applications: DataFrame,
    surviving_applications: DataFrame,
) -> DataFrame:
    """Remap ratings of deleted applications to the surviving application with the same key."""
    join_key = APPLICATION_KEY
    candidates = find_duplicate_candidates(
        select_columns(original_applications, "id", *join_key, loser_id="airtable_id"),
        join_key,
    )
    winners = bloom_filter_if_large(
        select_columns(
            surviving_applications, "id", *join_key, winner_id="airtable_id"
        ),
        "id",
        candidates,
    )
    id_mapping = balanced_join(candidates, winners, join_key, "inner").select(
        "loser_id", "winner_id"
    )
    return remap_foreign_key_sparse(
        ratings,
        "application_id",
        materialize(id_mapping.filter("loser_id <> winner_id")),
    )


def _is_placeholder(column: str) -> Column:
    return F.lower(F.trim(column)).isin(*_PLACEHOLDERS)


def _find_placeholder_keys(rows: DataFrame) -> DataFrame:
    """Return one row per screening and booking key that holds a placeholder value."""
    fields_by_key = {
        key: {"old_value": key, "cleared": _is_placeholder(key)}
        for key in _BOOKING_KEYS
    }
    return (
        rows.select("id", unpivot_columns("column_name", fields_by_key))
        .filter("cleared")
        .drop("cleared")
    )


def _clear_placeholder_keys(rows: DataFrame) -> DataFrame:
    """Set placeholder booking keys to null so unrelated screenings do not match as duplicates."""
    cleaned_keys = {
        key: F.when(~_is_placeholder(key), F.col(key)) for key in _BOOKING_KEYS
    }
    return rows.withColumns(cleaned_keys)


def _write_junction_tables(tables: Tables, out: StepOutput) -> None:
    """Write the junction tables.

    Links to a deleted location resolve to its survivor, even if the survivor has no upstream id.
    """
    location_merge_map = masters.build_location_merge_map(tables[masters.NAME_AUDIT])
    remapped_masters = remap_foreign_key(tables[MASTERS], "id", location_merge_map)
    keys.write_department_documents(tables, out)
    keys.write_junctions(override_tables(tables, {MASTERS: remapped_masters}), out)


def _finish(tables: Tables, out: StepOutput, raw: Tables, run_time: datetime) -> None:
    # Applications and screenings are already written, and the junction tables are rebuilt below.
    excluded_tables = (APPLICATIONS, SCREENINGS, *keys.JUNCTIONS)
    final_tables = {
        name: df
        for name, df in _build_normalized_tables(tables).items()
        if name not in excluded_tables
    }
    final_tables |= duplicate_cleanup.apply_application_cleanup(
        override_tables(tables, final_tables)
    )
    final_tables[RATINGS] = _relink_ratings(
        final_tables[RATINGS], tables[APPLICATIONS], final_tables[APPLICATIONS]
    )
    out.write_all(
        {name: df for name, df in final_tables.items() if name not in STATUS_DOMAINS}
    )

    screenings_to_remove = screenings.find_screenings_to_remove(tables[SCREENINGS])
    final_tables[SCREENINGS] = screenings.remove_screenings(
        final_tables[SCREENINGS], screenings_to_remove, out
    )
    status_dictionary = statuses.complete_dictionary(
        override_tables(tables, final_tables), run_time
    )
    out.write_all(
        statuses.with_status_ids(final_tables, out.save(STATUSES, status_dictionary))
    )

    _write_junction_tables(tables, out)
    upserts.write_slot_overrides(tables, out, run_time)
    _validate(raw, out)


def _validate(raw: Tables, out: StepOutput) -> None:
    """Report pre-existing data quality issues, and fail on any that the run introduced."""
    out.write(UNIQUE_DECLARATIONS, unique_declarations(out, UNIQUE_KEYS))
    out.write(ORPHANS, orphans(out, [*_REFERENCES, *get_added_references(out)]))
    out.write(FAILED_CHECKS, failed_checks(out, _CHECKS))
    new_orphans = find_new_orphans(
        raw, out, get_foreign_keys_to(raw, PROFILES, APPLICATIONS, OPENINGS)
    )
    out.require_empty(new_orphans, "the cutover orphans rows")

    is_planned_key = F.col("rule").isin([key.name for key in PLANNED_UNIQUE_KEYS])
    violated_keys = out[UNIQUE_DECLARATIONS].filter(is_planned_key & ~F.col("declared"))
    out.require_empty(violated_keys, "a planned key is still not unique")

    report = out.save(CUTOVER_REPORT, cutover_report(raw, out))
    out.require_empty(find_unreconciled_tables(report), "rows are unaccounted for")


def full_cutover(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Sync, backfill, build junctions, archive, drop, deduplicate, set status ids and validate.

    The final tables are published only if all planned unique keys hold, no row has been orphaned
    and the row counts reconcile. Returns the cutover report, with counts per step and table.
    """
    stages = {
        "sync": _sync,
        "prepare": _prepare,
        "normalize": _normalize,
        "prune_applications": duplicate_cleanup.decide_application_prune,
        "merge_applications": duplicate_cleanup.decide_application_merge,
    }
    final_step = partial(_finish, raw=DeclaredTables(spark, source), run_time=run_time)
    return run_plan(spark, source, target, stages, final_step)[CUTOVER_REPORT]
