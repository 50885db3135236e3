"""Deduplicate master records and find unused ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.functions.columns import coalesce_zero
from hireloom.functions.text import normalize_label
from hireloom.model.rules import get_added_references_to_kind
from hireloom.model.tables import (
    APPLICATIONS,
    ASSIGNMENTS,
    MASTERS,
    OPENINGS,
    PROFILES,
    RATINGS,
    SCREENINGS,
    Tables,
)
from hireloom.operators.frames import select_columns
from hireloom.operators.joins import lookup, without
from hireloom.operators.survivors import (
    find_losers,
    propagate_merge,
    priority_with_recency,
    remap_foreign_key,
    remap_foreign_key_list,
    with_reference_counts,
)
from hireloom.sources.database import DeclaredTables
from hireloom.sources.release import StepOutput, run_step

NAME_AUDIT = "master_name_audit"

# Maps each count column to a child table and its foreign keys to master records.
_REFERENCING_COLUMNS = {
    "profile_refs": (PROFILES, ("vendors_id", "location_id")),
    "application_refs": (APPLICATIONS, ("vendor_id", "form_filled_by_id")),
    "screening_refs": (SCREENINGS, ("vendor_id", "screener_id")),
    "assignment_refs": (ASSIGNMENTS, ("screener_id",)),
    "rating_refs": (RATINGS, ("skill_id",)),
    "opening_refs": (OPENINGS, ("client_id", "client_department_id")),
}


def master_name_audit(tables: Tables) -> DataFrame:
    """Return every user and location with its surviving record after deduplicating by name."""
    is_location = F.col("kind") == "location"
    location_key = F.regexp_replace(normalize_label("name"), " +", " ")
    records = (
        tables[MASTERS]
        .filter(F.col("kind").isin("user", "location"))
        .withColumn(
            "name_key", F.when(is_location, location_key).otherwise(F.col("name"))
        )
    )
    duplicates_df = find_losers(records, ["kind", "name_key"], priority_with_recency())
    resolved_df = lookup(records, "id", duplicates_df, "winner_id", by="loser_id")
    is_duplicate_location = is_location & F.col("winner_id").isNotNull()
    location_links = select_columns(
        tables[OPENINGS], link=F.explode(F.array_distinct("location_links"))
    )
    counts_df = with_reference_counts(
        resolved_df, residents=(tables[PROFILES], "location_id")
    )
    return select_columns(
        lookup(
            counts_df,
            "airtable_id",
            location_links.groupBy("link").count(),
            by="link",
            linked="count",
        ),
        "id",
        "kind",
        "name_key",
        survivor_id=F.coalesce("winner_id", "id"),
        moved_profiles=coalesce_zero(F.when(is_duplicate_location, F.col("residents"))),
        moved_openings=coalesce_zero(F.when(is_duplicate_location, F.col("linked"))),
    )


def build_location_merge_map(audit_df: DataFrame) -> DataFrame:
    """Map each duplicate location in the audit (``loser_id``) to its survivor (``winner_id``)."""
    duplicates_df = audit_df.filter("kind = 'location' AND id <> survivor_id")
    return select_columns(duplicates_df, loser_id="id", winner_id="survivor_id")


def merge_master_names(tables: Tables, audit_df: DataFrame) -> dict[str, DataFrame]:
    """Remove the audit's duplicate master records and remap location references to the survivors."""
    merge_map = build_location_merge_map(audit_df)
    airtable_ids = merge_map.transform(
        lookup, "loser_id", tables[MASTERS], old="airtable_id"
    ).transform(lookup, "winner_id", tables[MASTERS], new="airtable_id")
    link_merge_map = select_columns(airtable_ids, loser_id="old", winner_id="new")
    return {
        MASTERS: without(tables[MASTERS], "id", audit_df.filter("id <> survivor_id")),
        PROFILES: remap_foreign_key(tables[PROFILES], "location_id", merge_map),
        OPENINGS: remap_foreign_key_list(
            tables[OPENINGS], "location_links", link_merge_map
        ),
        **propagate_merge(
            tables, merge_map, get_added_references_to_kind(tables, "location")
        ),
    }


def _dedupe_step(tables: Tables, out: StepOutput) -> None:
    audit_df = out.save(NAME_AUDIT, master_name_audit(tables))
    out.write_all(merge_master_names(tables, audit_df))


def dedupe_master_names(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Deduplicate users and locations by name, remapping profiles and openings to the survivor.

    Usernames are compared exactly; location names are compared ignoring case and extra spaces. The
    newest record survives. An opening's link is removed if the surviving location has no upstream
    id. Returns every user and location with its survivor.
    """
    return run_step(spark, source, target, _dedupe_step)[NAME_AUDIT]


def master_reference_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows referencing each master record per child table, and flag unused records."""
    tables = DeclaredTables(spark, source)
    child_references = {
        count_col: (
            select_columns(
                tables[table], held=F.explode(F.array_distinct(F.array(*fk_cols)))
            ),
            "held",
        )
        for count_col, (table, fk_cols) in _REFERENCING_COLUMNS.items()
    }
    counts_df = with_reference_counts(
        tables[MASTERS].select("id", "kind"), **child_references
    )
    return counts_df.withColumn("unused", F.greatest(*child_references) == 0)
