"""Resolve upstream ids, business codes and free-text names to surrogate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.functions.columns import coalesce_zero, collect_sorted_set
from hireloom.operators.frames import select_columns
from hireloom.operators.joins import lookup


def _explode_links(owners: DataFrame, column: str) -> DataFrame:
    return select_columns(
        owners, owner_id="id", link=F.explode(F.array_distinct(F.array_compact(column)))
    )


def resolve_link_list(
    owners: DataFrame, column: str, targets: DataFrame, by: str = "airtable_id"
) -> DataFrame:
    """Return one row per ``owner_id`` and distinct ``link``, with ``target_id`` if it resolves."""
    return lookup(
        _explode_links(owners, column), "link", targets, by=by, target_id="id"
    )


def collect_linked_values(
    owners: DataFrame,
    column: str,
    targets: DataFrame,
    value_column: str,
    by: str = "airtable_id",
) -> DataFrame:
    """Collect the linked targets' ``value_column`` into a sorted set ``linked`` per ``owner_id``.

    Owners with no non-null linked value are omitted.
    """
    return (
        lookup(
            _explode_links(owners, column), "link", targets, by=by, value=value_column
        )
        .filter("value IS NOT NULL")
        .groupBy("owner_id")
        .agg(collect_sorted_set("value").alias("linked"))
    )


def build_natural_key_lookup(parents: DataFrame, natural_key: str) -> DataFrame:
    """Return each ``natural_key`` with its row count as ``owners`` and, if unique, its ``id``."""
    owner_count = F.count("*")
    return parents.groupBy(F.col(natural_key).alias("natural_key")).agg(
        owner_count.alias("owners"), F.when(owner_count == 1, F.min("id")).alias("id")
    )


def resolve_names(
    rows: DataFrame, column: str, directory: DataFrame, into: str
) -> DataFrame:
    """Match free text to a directory record by exact upstream id, falling back to its name.

    Names are compared in lower case, untrimmed, and duplicate names resolve to the lowest id. The
    struct ``into`` holds the record's ``id``, what it was ``matched_by`` and the number of
    ``matches``. Uses two equi-joins, because a single OR condition would force a nested loop join.
    """
    name_lookup = directory.groupBy(F.lower("name").alias("name")).agg(
        F.min("id").alias("_name_id"), F.count("*").alias("_namesakes")
    )
    matched = (
        rows.withColumn("_name", F.lower(column))
        .transform(
            lookup,
            column,
            directory,
            by="airtable_id",
            _link_id="id",
            _link_name="name",
        )
        .transform(lookup, "_name", name_lookup, "_name_id", "_namesakes", by="name")
    )
    is_id_match = F.col("_link_id").isNotNull()
    is_id_only_match = is_id_match & ~F.lower("_link_name").eqNullSafe(F.col("_name"))
    matched_by = F.when(is_id_match, "upstream_id").when(
        F.col("_name_id").isNotNull(), "name"
    )
    resolution = F.struct(
        F.coalesce("_link_id", "_name_id").alias("id"),
        matched_by.otherwise("none").alias("matched_by"),
        (coalesce_zero("_namesakes") + is_id_only_match.cast("int")).alias("matches"),
    )
    return matched.withColumn(into, resolution).drop(
        "_name", "_link_id", "_link_name", "_name_id", "_namesakes"
    )
