"""Deduplication plan: prune and merge applications, prune profiles, then declare unique keys.

Each stage writes only a narrow table of decisions and sees the tables with the earlier decisions
applied. The wide tables are rewritten once, in the final step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.jobs.duplicates.applications import (
    MERGE_MAP,
    application_merge_map,
    drop_applications,
    merge_applications,
    prunable_applications,
)
from hireloom.jobs.duplicates.profiles import drop_profiles, find_prunable_profiles
from hireloom.model.rules import (
    UNIQUE_APPLICATION,
    UNIQUE_CANDIDATE_CODE,
    get_foreign_keys_to,
)
from hireloom.model.tables import (
    APPLICATIONS,
    PROFILES,
    SCREENINGS,
    UNIQUE_DECLARATIONS,
    Tables,
    override_tables,
)
from hireloom.operators.constraints import find_new_orphans, unique_declarations
from hireloom.operators.counts import diff_row_counts
from hireloom.operators.frames import select_columns, union_all
from hireloom.plans.stages import run_plan
from hireloom.sources.release import StepOutput

PRUNED_APPLICATIONS = "pruned_applications"
PRUNED_PROFILES = "pruned_profiles"


def _apply_application_prune(tables: Tables) -> Tables:
    return override_tables(
        tables, drop_applications(tables, tables[PRUNED_APPLICATIONS])
    )


def apply_application_cleanup(tables: Tables) -> dict[str, DataFrame]:
    """Apply the recorded application prune and merge, and return the tables that change."""
    pruned_tables = drop_applications(tables, tables[PRUNED_APPLICATIONS])
    return pruned_tables | merge_applications(
        override_tables(tables, pruned_tables), tables[MERGE_MAP]
    )


def decide_application_prune(tables: Tables, out: StepOutput) -> None:
    """Record the duplicate applications that can be deleted because they have no screenings."""
    out.write(PRUNED_APPLICATIONS, prunable_applications(tables))


def decide_application_merge(tables: Tables, out: StepOutput) -> None:
    """Write the merge map for the duplicate applications that remain after pruning."""
    out.write(MERGE_MAP, application_merge_map(_apply_application_prune(tables)))


def _plan_profile_prune(tables: Tables, out: StepOutput) -> None:
    remaining_applications = apply_application_cleanup(tables)[APPLICATIONS]
    out.write(
        PRUNED_PROFILES,
        find_prunable_profiles(
            override_tables(tables, {APPLICATIONS: remaining_applications})
        ),
    )


def _apply_decisions(tables: Tables, out: StepOutput) -> None:
    cleaned_tables = apply_application_cleanup(tables)
    out.write_all(
        cleaned_tables
        | drop_profiles(
            override_tables(tables, cleaned_tables), tables[PRUNED_PROFILES]
        )
    )

    unique_keys = [UNIQUE_APPLICATION, UNIQUE_CANDIDATE_CODE]
    out.write(UNIQUE_DECLARATIONS, unique_declarations(out, unique_keys))
    out.require_empty(
        diff_row_counts(tables, out, [SCREENINGS]), "screenings were lost"
    )
    foreign_keys = get_foreign_keys_to(tables, APPLICATIONS, PROFILES)
    out.require_empty(
        find_new_orphans(tables, out, foreign_keys), "the cleanup orphans rows"
    )


def _label_outcomes(rows: DataFrame, table: str, fate: str) -> DataFrame:
    winner_id = F.col("winner_id") if fate == "merged" else F.lit(None).cast("string")
    return select_columns(
        rows, table_name=F.lit(table), id="id", fate=F.lit(fate), merged_into=winner_id
    )


def dedupe_and_constrain(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Deduplicate applications and profiles, then declare the unique keys that hold.

    Nothing is published if a screening would be lost or a row orphaned. Returns the outcome of each
    application and profile in ``fate``: ``kept``, ``pruned``, or ``merged`` into a surviving row.
    """
    stages = {
        "prune_applications": decide_application_prune,
        "merge_applications": decide_application_merge,
        "prune_profiles": _plan_profile_prune,
    }
    result = run_plan(spark, source, target, stages, _apply_decisions)
    return union_all(
        [
            _label_outcomes(result[APPLICATIONS], APPLICATIONS, "kept"),
            _label_outcomes(result[PRUNED_APPLICATIONS], APPLICATIONS, "pruned"),
            _label_outcomes(
                result[MERGE_MAP].withColumnRenamed("loser_id", "id"),
                APPLICATIONS,
                "merged",
            ),
            _label_outcomes(result[PROFILES], PROFILES, "kept"),
            _label_outcomes(result[PRUNED_PROFILES], PROFILES, "pruned"),
        ]
    )
