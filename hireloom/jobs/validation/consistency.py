"""Data consistency checks not covered by key or check constraints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.functions.casts import format_value
from hireloom.functions.columns import any_of
from hireloom.functions.text import normalize_label
from hireloom.jobs.migration.keys import JUNCTIONS, build_junction_table
from hireloom.model.tables import (
    APPLICATIONS,
    OPENINGS,
    PROFILES,
    ROOM_VENDORS,
    SCREENINGS,
    VENDOR_OPENINGS,
    get_master_records,
)
from hireloom.operators.frames import unpivot_columns, select_columns, union_with_label
from hireloom.operators.joins import balanced_join, lookup
from hireloom.sources.database import DeclaredTables


def _find_column_conflicts(df: DataFrame, **column_pairs: str) -> DataFrame:
    """Return one row per mismatched value for each ``copy_column=canonical_column`` pair."""

    def format_column(column: str) -> Column:
        return format_value(column, df.schema[column].dataType, micros=True)

    value_pairs = {
        copy_col: {
            "copy_value": format_column(copy_col),
            "canonical_value": format_column(canonical_col),
        }
        for copy_col, canonical_col in column_pairs.items()
    }
    mismatches = (
        df.filter(
            any_of(
                F.col(copy_col) != F.col(canonical_col)
                for copy_col, canonical_col in column_pairs.items()
            )
        )
        .select("id", unpivot_columns("column_name", value_pairs))
        .filter("copy_value <> canonical_value")
    )
    is_cosmetic = normalize_label("copy_value").eqNullSafe(
        normalize_label("canonical_value")
    )
    return mismatches.withColumn("cosmetic", is_cosmetic)


def conflicting_copies(spark: SparkSession, source: str) -> DataFrame:
    """List redundant values that differ from their canonical column, before the copies are dropped.

    Legacy columns are compared with their replacements, and denormalized screening columns with
    the parent application and profile. Nulls and missing parents are not conflicts. A conflict is
    ``cosmetic`` if the values differ only in case or leading and trailing spaces.
    """
    tables = DeclaredTables(spark, source)
    application_columns = {
        "applicant": "profiles_database_id",
        "submitter": "vendor_id",
    }
    screenings = (
        tables[SCREENINGS]
        .transform(
            lookup, "application_id", tables[APPLICATIONS], **application_columns
        )
        .transform(
            lookup,
            "candidate_id",
            tables[PROFILES],
            name="candidate_name",
            cv="cv_link",
        )
    )
    conflicts = {
        PROFILES: _find_column_conflicts(tables[PROFILES], vendor_id="vendors_id"),
        SCREENINGS: _find_column_conflicts(
            screenings,
            legacy_date="scheduled_at",
            slotkey="slot_key",
            candidate_profile_id="candidate_id",
            candidate_id="applicant",
            vendor_id="submitter",
            candidate_name="name",
            cv_link="cv",
        ),
    }
    return union_with_label("table_name", conflicts)


def _find_unlisted_vendor_usage(
    usage: DataFrame, allowlist: DataFrame, closed: DataFrame | None = None
) -> DataFrame:
    """Return the rows whose ``vendor_id`` is not in the ``allowlist`` of their ``target_id``.

    Only restricted targets are checked: those in ``closed``, or by default those with at least one
    allowlist entry.
    """
    vendor_counts = allowlist.groupBy("target_id").agg(
        F.count("*").alias("listed_vendors")
    )
    if closed is not None:
        vendor_counts = closed.join(vendor_counts, "target_id", "left").fillna(
            0, ["listed_vendors"]
        )
    restricted_usage = balanced_join(usage, vendor_counts, "target_id", "inner")
    return balanced_join(
        restricted_usage, allowlist, ["target_id", "vendor_id"], "left_anti"
    )


def exclusivity_breaches(spark: SparkSession, source: str) -> DataFrame:
    """List the applications and screenings whose vendor is not allowed to use the opening or room.

    An exclusive opening allows only the vendors on its allowlist, even if the list is empty. A room
    allows only the vendors on its allowlist, or all vendors if the list is empty. Unknown vendors
    are reported by the orphan check instead.
    """
    tables = DeclaredTables(spark, source)

    def build_allowlist(junction: str) -> DataFrame:
        pairs = build_junction_table(junction, JUNCTIONS[junction].resolve(tables))
        return pairs.toDF("target_id", "vendor_id")

    violations = {
        APPLICATIONS: _find_unlisted_vendor_usage(
            select_columns(
                tables[APPLICATIONS], "id", "vendor_id", target_id="openings_id"
            ),
            build_allowlist(VENDOR_OPENINGS),
            closed=select_columns(
                tables[OPENINGS].filter("is_exclusive"), target_id="id"
            ),
        ),
        SCREENINGS: _find_unlisted_vendor_usage(
            select_columns(tables[SCREENINGS], "id", "vendor_id", target_id="room_id"),
            build_allowlist(ROOM_VENDORS),
        ),
    }
    vendors = select_columns(
        get_master_records(tables, "vendor"), vendor_id="id", vendor_name="name"
    )
    matched = balanced_join(
        union_with_label("table_name", violations), vendors, "vendor_id", "inner"
    )
    return matched.select(
        "table_name", "id", *vendors.columns, "target_id", "listed_vendors"
    )
