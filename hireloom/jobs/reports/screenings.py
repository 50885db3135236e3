"""Screening feeds and counts. Unmatched lookups yield nulls instead of dropping rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.functions.columns import named
from hireloom.functions.text import normalize_label
from hireloom.functions.times import utc_date
from hireloom.model.tables import (
    APPLICATIONS,
    OPENINGS,
    PROFILES,
    RATINGS,
    SCREENINGS,
    get_master_records,
)
from hireloom.operators.frames import select_columns
from hireloom.operators.joins import balanced_join, lookup
from hireloom.sources.database import DeclaredTables


def daily_grouping_columns() -> list[Column]:
    """Return the grouping columns: the UTC ``screening_date`` and the normalized ``status``."""
    return named(
        screening_date=utc_date("scheduled_at"), status=normalize_label("status")
    )


def daily_counts(screenings: DataFrame) -> DataFrame:
    """Count ``screenings`` per day and status. Null keys form their own groups."""
    return screenings.groupBy(*daily_grouping_columns()).agg(
        F.count("*").alias("screenings")
    )


def screening_stats_by_day(
    spark: SparkSession, source: str, *, time_zone: str = "UTC"
) -> DataFrame:
    """Count screenings per day and status, ignoring status case and surrounding spaces."""
    screenings = DeclaredTables(spark, source)[SCREENINGS]
    local_time = F.from_utc_timestamp("scheduled_at", time_zone)
    return daily_counts(screenings.withColumn("scheduled_at", local_time))


def screening_opening(spark: SparkSession, source: str) -> DataFrame:
    """Map each screening's upstream id to the code and title of its application's opening."""
    tables = DeclaredTables(spark, source)
    enriched = (
        tables[SCREENINGS]
        .transform(lookup, "application_id", tables[APPLICATIONS], "openings_id")
        .transform(lookup, "openings_id", tables[OPENINGS], "opening_id", "job_title")
    )
    return select_columns(
        enriched,
        screening_airtable_id="airtable_id",
        opening_code=F.col("opening_id").cast("string"),
        job_title="job_title",
    )


def pending_screenings(
    spark: SparkSession,
    source: str,
    *,
    statuses: Sequence[str] = ("scheduled", "pending", "rescheduled"),
) -> DataFrame:
    """List pending screenings with their application status and candidate details."""
    tables = DeclaredTables(spark, source)
    candidate_columns = {
        "candidate_code": "candidate_id",
        "candidate_name": "candidate_name",
        "candidate_email": "candidate_email",
    }
    return (
        tables[SCREENINGS]
        .filter(normalize_label("status").isin([status.lower() for status in statuses]))
        .select(
            "id",
            "status",
            "scheduled_at",
            "meeting_link",
            "application_id",
            "candidate_id",
        )
        .transform(
            lookup, "application_id", tables[APPLICATIONS], application_status="status"
        )
        .transform(lookup, "candidate_id", tables[PROFILES], **candidate_columns)
        .drop("application_id", "candidate_id")
        .withColumnRenamed("id", "screening_id")
    )


def screening_list(spark: SparkSession, source: str) -> DataFrame:
    """List screenings with their opening's required skills and the candidate's ratings for them.

    Ratings are joined on candidate and skill, so each screening collects only the ratings for its
    opening's required skills.
    """
    tables = DeclaredTables(spark, source)
    opening_columns = ("opening_id", "job_title", "required_skills")
    requirements = (
        tables[SCREENINGS]
        .select(
            "id",
            "scheduled_at",
            "status",
            "application_id",
            "candidate_id",
            "vendor_id",
        )
        .transform(lookup, "application_id", tables[APPLICATIONS], "openings_id")
        .transform(
            lookup,
            "candidate_id",
            tables[PROFILES],
            "candidate_name",
            link="airtable_id",
        )
        .transform(lookup, "openings_id", tables[OPENINGS], *opening_columns)
        .select("*", F.inline_outer("required_skills"))
    )
    rating_columns = ("self_rating", "overall_rating")
    ratings = select_columns(
        tables[RATINGS], "skill_id", *rating_columns, link="candidate_id"
    )
    skill_struct = F.when(
        F.isnotnull("skill_id"),
        F.struct("skill_id", "skill_name", "level_id", *rating_columns),
    )
    screening_columns = ("scheduled_at", "status", "candidate_name")
    return (
        balanced_join(requirements, ratings, ["link", "skill_id"])
        .transform(
            lookup, "skill_id", get_master_records(tables, "skill"), skill_name="name"
        )
        .groupBy("id", *screening_columns, "vendor_id", "opening_id", "job_title")
        .agg(F.sort_array(F.collect_list(skill_struct)).alias("skills"))
        .transform(
            lookup,
            "vendor_id",
            get_master_records(tables, "vendor"),
            vendor_name="name",
        )
        .select(
            "id", *screening_columns, "vendor_name", "opening_id", "job_title", "skills"
        )
        .withColumnsRenamed({"id": "screening_id", "opening_id": "opening_code"})
    )
