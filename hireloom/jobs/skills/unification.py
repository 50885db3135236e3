"""Merge the ratings table and the legacy skill list on profiles into one assessment table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.functions.columns import all_not_null, sort_key
from hireloom.model.tables import (
    APPLICATIONS,
    PROFILES,
    RATINGS,
    UNIFIED_ASSESSMENTS,
    Tables,
    primary_key,
)
from hireloom.operators.frames import select_columns
from hireloom.operators.joins import lookup, disable_broadcast
from hireloom.operators.survivors import deduplicate_by_priority
from hireloom.sources.release import StepOutput, run_step

REJECTED_ASSESSMENTS = "skill_assessments_set_aside"

_ASSESSMENT_KEY = primary_key(UNIFIED_ASSESSMENTS)
_LEGACY_MODEL = "candidate_skills"


def _union_assessments(tables: Tables) -> DataFrame:
    """Union both sources with surrogate keys. ``source_row`` is a rating id or an array index."""
    renames = {
        "id": "source_row",
        "candidate_id": "profile_link",
        "application_id": "_application",
    }
    ratings = tables[RATINGS].withColumnsRenamed(renames)
    profiles = tables[PROFILES]
    profile_lookup = disable_broadcast(profiles)
    application_lookup = disable_broadcast(tables[APPLICATIONS])
    stage = F.when(F.col("assessed"), "screening").otherwise("pre_screening")
    # Ratings without an application bypass that join: null keys would skew into a single task.
    rating_assessments = (
        ratings.filter(F.isnotnull("_application"))
        .transform(
            lookup,
            "_application",
            application_lookup,
            by="airtable_id",
            application_id="id",
        )
        .unionByName(ratings.filter(F.isnull("_application")), allowMissingColumns=True)
        .transform(
            lookup, "profile_link", profile_lookup, by="airtable_id", profile_id="id"
        )
        .select(*ratings.columns, "profile_id", "application_id")
        .withColumns({"assessment_stage": stage, "source": F.lit(RATINGS)})
        .drop("_application", "assessed")
    )
    legacy_assessments = select_columns(
        profiles.select("id", "airtable_id", F.posexplode(_LEGACY_MODEL)),
        "col.*",
        profile_id="id",
        profile_link="airtable_id",
        source_row="pos",
        source=F.lit(_LEGACY_MODEL),
    ).fillna("pre_screening", subset=["assessment_stage"])
    return rating_assessments.unionByName(legacy_assessments, allowMissingColumns=True)


def _unify_step(tables: Tables, out: StepOutput) -> None:
    assessments = _union_assessments(tables)
    is_valid = all_not_null("profile_id", "skill_id")
    priority = sort_key("created_at", F.col("source") == RATINGS, "source_row")
    latest = deduplicate_by_priority(
        assessments.filter(is_valid).drop("profile_link"), _ASSESSMENT_KEY, priority
    )
    out.write(UNIFIED_ASSESSMENTS, latest)
    reason = F.when(F.isnull("profile_id"), "no_profile").otherwise("no_skill")
    out.write(
        REJECTED_ASSESSMENTS, assessments.filter(~is_valid).withColumn("reason", reason)
    )


def unify_skill_assessments(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build one assessment table, unique on candidate, application, skill and stage.

    Deduplication keeps the latest row with all its ratings, preferring the ratings table on ties.
    Rows without a profile or skill are written to ``REJECTED_ASSESSMENTS``. Returns the key,
    source, overall rating and creation time of each row.
    """
    unified = run_step(spark, source, target, _unify_step)[UNIFIED_ASSESSMENTS]
    return unified.select(*_ASSESSMENT_KEY, "source", "overall_rating", "created_at")
