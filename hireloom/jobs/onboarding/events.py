"""Onboarding event migration and progress reporting.

A selection has at most one event for each of eight milestones. Duplicate events are resolved by
keeping the most recently updated one.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.functions.columns import (
    all_not_null,
    named,
    coalesce_empty_array,
    coalesce_zero,
    sort_key,
    collect_sorted_set,
)
from hireloom.functions.text import normalize_label
from hireloom.model.constraints import (
    ReferenceTarget,
    ForeignKey,
    UniqueKey,
    not_null,
    one_of,
)
from hireloom.model.rules import MILESTONES
from hireloom.model.tables import (
    APPLICATIONS,
    ONBOARDING_EVENTS,
    SELECTIONS,
    Tables,
    primary_key,
)
from hireloom.operators.constraints import failed_checks, orphans, check_uniqueness
from hireloom.operators.frames import select_columns
from hireloom.operators.joins import lookup
from hireloom.operators.survivors import find_losers
from hireloom.sources.database import DeclaredTables
from hireloom.sources.release import StepOutput, run_step
from hireloom.sources.scratch import materialize

QUARANTINED_EVENTS = "onboarding_events_quarantine"

_MILESTONE_KEY = primary_key(ONBOARDING_EVENTS)
_EVENT_CHECKS = (
    *not_null(ONBOARDING_EVENTS, *_MILESTONE_KEY),
    one_of(ONBOARDING_EVENTS, "event_type", *MILESTONES),
)
_UNIQUE_KEYS = (
    UniqueKey("selection_per_application", SELECTIONS, primary_key(SELECTIONS)),
    UniqueKey("event_per_milestone", ONBOARDING_EVENTS, _MILESTONE_KEY),
)
_REFERENCES = (
    ForeignKey(SELECTIONS, "application_id", ReferenceTarget(APPLICATIONS)),
    ForeignKey(
        ONBOARDING_EVENTS, "selected_id", ReferenceTarget(SELECTIONS, "application_id")
    ),
)


def _recency_key() -> Column:
    return sort_key("updated_at", "id")


def validate_events(tables: Tables) -> DataFrame:
    """Add a rejection ``reason`` (null if valid) and, for duplicates, the ``lost_to`` event id."""
    events = tables[ONBOARDING_EVENTS]
    is_milestone = F.col("event_type").isin(*MILESTONES)
    duplicates = find_losers(
        events.filter(is_milestone), _MILESTONE_KEY, _recency_key()
    )
    reason = (
        F.when(~all_not_null(*_MILESTONE_KEY), "missing_value")
        .when(~is_milestone, "bad_type")
        .when(F.isnull("_owner"), "no_owner")
        .when(F.isnotnull("_winner"), "duplicate")
    )
    validated = (
        events.transform(lookup, "selected_id", tables[APPLICATIONS], _owner="id")
        .transform(lookup, "id", duplicates, by="loser_id", _winner="winner_id")
        .withColumn("reason", reason)
    )
    survivor_id = F.when(F.col("reason") == "duplicate", F.col("_winner"))
    return select_columns(validated, *events.columns, "reason", lost_to=survivor_id)


def _migration_step(tables: Tables, out: StepOutput) -> None:
    validated = materialize(validate_events(tables))
    valid_events = validated.filter("reason IS NULL").drop("reason", "lost_to")
    timestamp_aggs = named(
        created_at=F.min("created_at"), updated_at=F.max("updated_at")
    )
    out.write(
        SELECTIONS,
        valid_events.groupBy(F.col("selected_id").alias("application_id")).agg(
            *timestamp_aggs
        ),
    )
    out.write(ONBOARDING_EVENTS, valid_events)
    out.write(QUARANTINED_EVENTS, validated.filter("reason IS NOT NULL"))

    out.require_empty(
        failed_checks(out, _EVENT_CHECKS), "an event is no milestone of a selection"
    )
    out.require_empty(orphans(out, _REFERENCES), "an event or a selection has no owner")
    out.require_empty(
        check_uniqueness(out, _UNIQUE_KEYS).filter("NOT adoptable"), "a key repeats"
    )


def migrate_onboarding(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Deduplicate events by application and milestone, and build the parent selections table.

    Each application with a valid event gets a selection keyed by the application id. All other
    events are quarantined as ``missing_value``, ``bad_type`` (case- and whitespace-sensitive),
    ``no_owner`` or ``duplicate``. After the migration, application deletes and merges cascade to
    both tables. Returns each event's outcome and, for duplicates, the surviving event id in
    ``lost_to``.
    """
    published = run_step(spark, source, target, _migration_step)
    output_columns = ("id", *_MILESTONE_KEY)
    valid_events = select_columns(
        published[ONBOARDING_EVENTS], *output_columns, outcome=F.lit("kept")
    )
    quarantined = select_columns(
        published[QUARANTINED_EVENTS],
        *output_columns,
        outcome="reason",
        lost_to="lost_to",
    )
    return valid_events.unionByName(quarantined, allowMissingColumns=True)


def onboarding_progress(
    spark: SparkSession, source: str, *, report_date: date = date(2026, 4, 2)
) -> DataFrame:
    """Report completed, overdue and missing milestones. Works before or after the migration.

    Returns one row per application that is selected or has a milestone event. An incomplete
    milestone is overdue if its date is before ``report_date``.
    """
    tables = DeclaredTables(spark, source)
    event_state = F.struct(
        normalize_label("status").eqNullSafe("completed").alias("done"), "event_date"
    )
    is_done = F.col("latest.done")
    event_date = F.col("latest.event_date")
    measures = {
        "done": F.count_if(is_done),
        "last_done_date": F.max(F.when(is_done, event_date)),
        "overdue": collect_sorted_set(
            F.when(~is_done & (event_date < report_date), F.col("event_type"))
        ),
        "entered": F.collect_list("event_type"),
    }
    progress = (
        tables[ONBOARDING_EVENTS]
        .filter(F.isnotnull("selected_id") & F.col("event_type").isin(*MILESTONES))
        .groupBy(*_MILESTONE_KEY)
        .agg(F.max_by(event_state, _recency_key()).alias("latest"))
        .groupBy("selected_id")
        .agg(*named(**measures))
    )
    applications = lookup(
        tables[APPLICATIONS], "id", progress, *measures, by="selected_id"
    )
    return select_columns(
        applications.filter(
            F.isnotnull("entered") | (normalize_label("status") == "selected")
        ),
        F.col("id").alias("application_id"),
        "profiles_database_id",
        "openings_id",
        "vendor_id",
        done=coalesce_zero("done"),
        last_done_date="last_done_date",
        overdue_types=coalesce_empty_array("overdue"),
        missing_types=F.array_except(
            F.lit(sorted(MILESTONES)), coalesce_empty_array("entered")
        ),
    )
