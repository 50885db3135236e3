"""Lookup lists, the screener directory and screener workload metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.functions.columns import (
    named,
    coalesce_empty_array,
    coalesce_zero,
    sort_key,
    collect_sorted_set,
)
from hireloom.functions.text import normalize_label, is_blank
from hireloom.model.tables import ASSIGNMENTS, MASTERS, SCREENINGS, get_master_records
from hireloom.operators.frames import select_columns
from hireloom.operators.links import resolve_names
from hireloom.operators.running import with_position
from hireloom.sources.database import DeclaredTables


def lookup_lists(spark: SparkSession, source: str) -> DataFrame:
    """List locations and active screeners with their upstream ids, numbered in name order."""
    kind = F.col("kind")
    list_name = F.when(kind == "location", "locations").when(
        (kind == "screener") & (normalize_label("status") == "active"), "screeners"
    )
    records = DeclaredTables(spark, source)[MASTERS].filter(~is_blank("name"))
    entries = select_columns(
        records, list_name=list_name, public_id="airtable_id", name="name"
    ).dropna()
    numbered = with_position(
        entries, ["list_name"], sort_key(F.lower("name"), "public_id")
    )
    return select_columns(
        numbered, *entries.columns, list_position=F.col("position").cast("int")
    )


def screener_directory(spark: SparkSession, source: str) -> DataFrame:
    """List every screener with the names and roles of its user accounts."""
    tables = DeclaredTables(spark, source)
    accounts = (
        get_master_records(tables, "user")
        .filter("parent_id IS NOT NULL")
        .groupBy(F.col("parent_id").alias("id"))
        .agg(
            F.count("*").alias("accounts"),
            F.sort_array(F.collect_list("name")).alias("usernames"),
            collect_sorted_set("category").alias("roles"),
        )
    )
    return select_columns(
        get_master_records(tables, "screener").join(accounts, "id", "left"),
        F.col("id").alias("screener_id"),
        "airtable_id",
        "name",
        "status",
        accounts=coalesce_zero("accounts"),
        usernames=coalesce_empty_array("usernames"),
        roles=coalesce_empty_array("roles"),
    )


def _exact_mean(column: str) -> Column:
    """Return the mean of a decimal column as a double; ``avg`` would round it to a few places."""
    return F.try_divide(F.sum(column).cast("double"), F.count(column))


def screener_workload(spark: SparkSession, source: str) -> DataFrame:
    """Count each screener's assignments and screenings, and average the audit scores.

    Screenings without a screener id fall back to the free-text name in ``screener_assigned``.
    """
    tables = DeclaredTables(spark, source)
    screeners = get_master_records(tables, "screener")
    assignment_counts = (
        tables[ASSIGNMENTS]
        .groupBy("screener_id")
        .agg(
            F.count("*").alias("assignments"),
            F.count_distinct("application_id").alias("assigned_applications"),
        )
    )
    screening_stats = (
        resolve_names(tables[SCREENINGS], "screener_assigned", screeners, into="named")
        .groupBy(F.coalesce("screener_id", "named.id").alias("screener_id"))
        .agg(
            *named(
                screenings=F.count("*"),
                completed=F.count_if(normalize_label("status") == "completed"),
                avg_breadth=_exact_mean("interview_breadth_rating"),
                avg_depth=_exact_mean("interview_depth_rating"),
                avg_coverage=_exact_mean("overall_coverage_pct"),
            )
        )
    )
    return (
        select_columns(screeners, screener_id="id", name="name")
        .join(assignment_counts, "screener_id", "left")
        .join(screening_stats, "screener_id", "left")
        .fillna(
            0,
            subset=["assignments", "assigned_applications", "screenings", "completed"],
        )
    )
