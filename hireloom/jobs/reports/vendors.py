"""Vendor submission reports and recruiting funnel metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hireloom.functions.columns import all_not_null, any_not_null, named
from hireloom.functions.sketches import distinct_sketch
from hireloom.functions.text import normalize_label
from hireloom.functions.times import seconds_between, utc_month
from hireloom.model.tables import (
    APPLICATION_KEY,
    APPLICATIONS,
    OPENINGS,
    PROFILES,
    SCREENINGS,
    select_vendors,
    get_master_records,
)
from hireloom.operators.frames import select_columns
from hireloom.operators.joins import balanced_join, lookup
from hireloom.operators.survivors import with_reference_counts
from hireloom.sources.database import DeclaredTables

_WAIT_PERCENTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def candidates_by_vendor(spark: SparkSession, source: str) -> DataFrame:
    """List each vendor's candidates: those whose profile it owns and those it has submitted."""
    tables = DeclaredTables(spark, source)
    owned = select_columns(
        tables[PROFILES], vendor_id="vendors_id", profile_id="id", owns=F.lit(True)
    )
    submitted = select_columns(
        tables[APPLICATIONS],
        "vendor_id",
        "openings_id",
        "created_at",
        profile_id="profiles_database_id",
        owns=F.lit(False),
    )
    vendor_profiles = (
        owned.unionByName(submitted, allowMissingColumns=True)
        .groupBy("vendor_id", "profile_id")
        .agg(
            F.bool_or("owns").alias("owns"),
            F.count_if(~F.col("owns")).alias("applications"),
            F.count_distinct("openings_id").alias("opening_count"),
            F.max("created_at").alias("last_applied_at"),
        )
    )
    vendors = select_columns(
        get_master_records(tables, "vendor"), vendor_id="id", vendor_name="name"
    )
    profiles = select_columns(tables[PROFILES], "candidate_name", profile_id="id")
    return balanced_join(
        vendor_profiles.join(profiles, "profile_id"), vendors, "vendor_id", "inner"
    ).select(
        "vendor_id",
        "profile_id",
        "vendor_name",
        "candidate_name",
        "owns",
        "applications",
        "opening_count",
        "last_applied_at",
    )


def vendor_meetings(
    spark: SparkSession, source: str, *, vendor_ids: Sequence[str] = ()
) -> DataFrame:
    """List the screenings of active vendors' applications, with candidate and opening details."""
    tables = DeclaredTables(spark, source)
    active_vendors = select_vendors(tables, vendor_ids).filter(
        normalize_label("status") == "active"
    )
    vendors = select_columns(active_vendors, vendor_id="id", vendor_name="name")
    applications = select_columns(
        tables[APPLICATIONS], *APPLICATION_KEY, application_id="id"
    )
    vendor_applications = balanced_join(applications, vendors, "vendor_id", "inner")
    meeting_columns = ("scheduled_at", "status", "meeting_link")
    screenings = select_columns(
        tables[SCREENINGS], "application_id", *meeting_columns, screening_id="id"
    )
    return (
        balanced_join(screenings, vendor_applications, "application_id", "inner")
        .transform(lookup, "profiles_database_id", tables[PROFILES], "candidate_name")
        .transform(
            lookup,
            "openings_id",
            tables[OPENINGS],
            "job_title",
            opening_code="opening_id",
        )
        .select(
            "screening_id",
            "vendor_id",
            "vendor_name",
            *meeting_columns,
            "candidate_name",
            "opening_code",
            "job_title",
        )
    )


def recruiting_dashboard(spark: SparkSession, source: str) -> DataFrame:
    """Roll up application, screening and candidate counts by department, opening and vendor.

    ``level`` distinguishes subtotal and grand total rows from groups with a null key.
    """
    tables = DeclaredTables(spark, source)
    applications = with_reference_counts(
        tables[APPLICATIONS].select("id", *APPLICATION_KEY),
        screened=(tables[SCREENINGS], "application_id"),
    ).transform(
        lookup, "openings_id", tables[OPENINGS], department_id="client_department_id"
    )
    level = (
        F.when(F.grouping("department_id") == 1, "total")
        .when(F.grouping("openings_id") == 1, "department")
        .when(F.grouping("vendor_id") == 1, "opening")
        .otherwise("vendor")
    )
    dimensions = ("department_id", "openings_id", "vendor_id")
    measures = {
        "applications": F.count("*"),
        "screenings": F.sum("screened"),
        "candidates": F.count_distinct("profiles_database_id"),
    }
    return (
        applications.rollup(*dimensions)
        .agg(*named(level=level, **measures))
        .transform(
            lookup,
            "department_id",
            get_master_records(tables, "department"),
            department_name="name",
        )
        .select("level", *dimensions, "department_name", *measures)
    )


def vendor_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Count screened, interviewed and selected submissions per vendor and month.

    Duplicate applications count as one submission, which reaches a stage if any of them does.
    """
    tables = DeclaredTables(spark, source)
    completed_screenings = tables[SCREENINGS].filter(
        normalize_label("status") == "completed"
    )
    interview_columns = (
        "client_l1_screening_at",
        "client_l2_screening_at",
        "client_l3_screening_at",
    )
    applications = select_columns(
        tables[APPLICATIONS].filter(all_not_null(*APPLICATION_KEY)),
        "id",
        *APPLICATION_KEY,
        "created_at",
        interviewed=any_not_null(*interview_columns),
        selected=normalize_label("status") == "selected",
    )
    stages = ("screened", "interviewed", "selected")
    return (
        with_reference_counts(
            applications, completed=(completed_screenings, "application_id")
        )
        .withColumn("screened", F.col("completed") > 0)
        .groupBy(*APPLICATION_KEY)
        .agg(
            F.min("created_at").alias("since"),
            *(F.bool_or(name).alias(name) for name in stages),
        )
        .groupBy("vendor_id", utc_month("since").alias("month_start"))
        .agg(
            F.count("*").alias("submissions"),
            *(F.count_if(name).alias(name) for name in stages),
        )
        .withColumn("selection_rate", F.col("selected") / F.col("submissions"))
    )


def approx_candidate_reach(spark: SparkSession, source: str) -> DataFrame:
    """Estimate monthly and cumulative distinct candidate counts per vendor.

    The cumulative count merges monthly HLL sketches, so the window processes one row per month.
    """
    applications = DeclaredTables(spark, source)[APPLICATIONS]
    monthly = (
        applications.filter(
            all_not_null("vendor_id", "profiles_database_id", "created_at")
        )
        .groupBy("vendor_id", utc_month("created_at").alias("month_start"))
        .agg(
            *named(
                applications=F.count("*"),
                sketch=distinct_sketch("profiles_database_id"),
            )
        )
    )
    cumulative_window = Window.partitionBy("vendor_id").orderBy("month_start")
    return select_columns(
        monthly,
        "vendor_id",
        "month_start",
        "applications",
        approx_candidates=F.hll_sketch_estimate("sketch"),
        approx_candidates_to_date=F.hll_sketch_estimate(
            F.hll_union_agg("sketch").over(cumulative_window)
        ),
    )


def approx_screening_wait(spark: SparkSession, source: str) -> DataFrame:
    """Estimate per vendor the median and tail of the wait from application to first screening."""
    tables = DeclaredTables(spark, source)
    first_screenings = (
        tables[SCREENINGS]
        .groupBy(F.col("application_id").alias("id"))
        .agg(F.min(F.coalesce("scheduled_at", "legacy_date")).alias("first_at"))
    )
    percentiles = F.percentile_approx(
        "wait", list(_WAIT_PERCENTILES.values()), accuracy=1000
    )
    wait_stats = (
        tables[APPLICATIONS]
        .join(first_screenings, "id")
        .withColumn("wait", seconds_between("created_at", "first_at"))
        .filter("vendor_id IS NOT NULL AND wait >= 0")
        .groupBy("vendor_id")
        .agg(F.count("*").alias("applications"), percentiles.alias("waits"))
    )
    percentile_columns = {
        name: F.col("waits")[index] for index, name in enumerate(_WAIT_PERCENTILES)
    }
    return select_columns(wait_stats, "vendor_id", "applications", **percentile_columns)
