"""Deduplicate rows by choosing one survivor per group and remapping foreign keys to it.

Rows have a unique ``id``. A ``priority`` is a sort key with that id as its final tiebreaker; the
highest wins. Rows with a null in the key belong to no group and are always kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.functions.columns import (
    ColumnOrName,
    all_not_null,
    nulls_highest,
    coalesce_false,
    coalesce_zero,
    sort_key,
)
from hireloom.model.constraints import ForeignKey
from hireloom.model.tables import Tables, primary_key
from hireloom.operators.frames import select_columns
from hireloom.operators.joins import balanced_join, lookup
from hireloom.operators.running import with_position
from hireloom.operators.sieves import transform_matching_rows, bloom_filter_rows
from hireloom.sources.scratch import materialize
from hireloom.sources.sizes import is_auto_broadcastable


def creation_order() -> Column:
    """Return a sort key that orders rows oldest first, with a null ``created_at`` last."""
    return sort_key(nulls_highest("created_at"), "id")


def priority_with_recency(*criteria: ColumnOrName) -> Column:
    """Build a priority from the criteria, breaking ties by ``created_at`` and then ``id``.

    A null ``created_at`` outranks every date, as it does with ``DESC NULLS FIRST`` in SQL.
    """
    return sort_key(*criteria, nulls_highest("created_at"), "id")


def with_reference_counts(
    parents: DataFrame, **children: tuple[DataFrame, str]
) -> DataFrame:
    """Add, per keyword, the number of rows in a ``(child table, column)`` referencing the parent.

    Each child table is aggregated before the join to avoid fan-out and skew.
    """
    for name, (child, column) in children.items():
        counts = child.groupBy(F.col(column).alias("id")).agg(F.count("*").alias(name))
        parents = parents.join(counts, "id", "left")
    return parents.withColumns({name: coalesce_zero(name) for name in children})


def find_duplicate_candidates(
    rows: DataFrame, key: Sequence[str], **children: tuple[DataFrame, str]
) -> DataFrame:
    """Return a superset of the rows that have a duplicate, with `with_reference_counts` applied.

    For a large table's remaining rows, only a key hash is shuffled and their children are not.
    """
    if not is_auto_broadcastable(rows):
        hashed = rows.filter(all_not_null(*key)).withColumn("_hash", F.xxhash64(*key))
        duplicate_hashes = materialize(
            select_columns(hashed, id="_hash").groupBy("id").count().filter("count > 1")
        )
        rows = materialize(
            bloom_filter_rows(hashed, "_hash", duplicate_hashes).drop("_hash")
        )
        children = {
            name: (bloom_filter_rows(child.select(column), column, rows), column)
            for name, (child, column) in children.items()
        }
    return with_reference_counts(rows, **children)


def rank_duplicates(
    rows: DataFrame,
    key: Sequence[str],
    priority: Column,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add ``keep_rank`` (1 for the survivor) and ``group_rows``; both are null outside a group.

    ``sized_by`` is a cheaper DataFrame with the same ids and keys, used to estimate group sizes.
    """
    has_complete_key = all_not_null(*key)
    # Salt incomplete keys so that each such row gets its own window partition, not a shared one.
    salt = F.when(has_complete_key, 0).otherwise(F.xxhash64("id"))
    ranked = with_position(
        rows.withColumn("_apart", salt),
        [*key, "_apart"],
        priority,
        (rows if sized_by is None else sized_by).withColumn("_apart", salt),
    )
    return ranked.select(
        *rows.columns,
        F.when(has_complete_key, F.col("group_rows") - F.col("position") + 1).alias(
            "keep_rank"
        ),
        F.when(has_complete_key, F.col("group_rows")).alias("group_rows"),
    )


def prune_action(is_referenced: Column) -> Column:
    """Classify a ranked row as ``keep``, ``drop`` or, for a referenced duplicate, ``blocked``."""
    is_duplicate = F.col("keep_rank") > 1
    return (
        F.when(is_duplicate & is_referenced, "blocked")
        .when(is_duplicate, "drop")
        .otherwise("keep")
    )


def find_losers(rows: DataFrame, key: Sequence[str], priority: Column) -> DataFrame:
    """Return non-surviving duplicates, with their id as ``loser_id`` and a ``winner_id``."""
    keyed_rows = rows.filter(all_not_null(*key))
    winners = (
        keyed_rows.groupBy(*key)
        .agg(F.max_by("id", priority).alias("winner_id"), F.count("*").alias("_rows"))
        .filter(F.col("_rows") > 1)
        .drop("_rows")
    )
    return (
        balanced_join(keyed_rows, winners, key, "inner")
        .filter(F.col("id") != F.col("winner_id"))
        .withColumnRenamed("id", "loser_id")
    )


def deduplicate_by_priority(
    rows: DataFrame, key: Sequence[str], priority: Column
) -> DataFrame:
    """Keep the highest-priority row per key (null-safe), with the group size as ``source_rows``."""
    value_columns = [column for column in rows.columns if column not in key]
    return (
        rows.groupBy(*key)
        .agg(
            F.max_by(F.struct(*value_columns), priority).alias("_best"),
            F.count("*").alias("source_rows"),
        )
        .select(*key, "_best.*", "source_rows")
    )


def remap_foreign_key(
    children: DataFrame, column: str, mapping: DataFrame
) -> DataFrame:
    """Replace each ``loser_id`` of the mapping in ``column`` with its ``winner_id``."""
    return (
        lookup(children, column, mapping, by="loser_id", _winner="winner_id")
        .withColumn(column, F.coalesce("_winner", column))
        .drop("_winner")
    )


def remap_foreign_key_sparse(
    children: DataFrame, column: str, mapping: DataFrame
) -> DataFrame:
    """Like `remap_foreign_key`, optimized for a wide table where few rows reference a loser."""
    return transform_matching_rows(
        children,
        column,
        mapping,
        lambda candidates: remap_foreign_key(candidates, column, mapping),
        "loser_id",
    )


def propagate_merge(
    tables: Tables, mapping: DataFrame, foreign_keys: Sequence[ForeignKey]
) -> dict[str, DataFrame]:
    """Return the child tables of a merged table, with foreign keys remapped to the winners.

    If remapping causes a primary key collision, keep the row that already referenced the winner,
    or else the one that referenced the loser with the highest id.
    """
    updated_tables: dict[str, DataFrame] = {}
    for foreign_key in foreign_keys:
        table = foreign_key.table
        column = foreign_key.column
        children = updated_tables.get(table, tables[table])
        remapped = remap_foreign_key(
            children.withColumn("_was", F.col(column)), column, mapping
        )
        if column in primary_key(table):
            priority = sort_key(F.col("_was") == F.col(column), "_was")
            remapped = deduplicate_by_priority(remapped, primary_key(table), priority)
        updated_tables[table] = remapped.select(*children.columns)
    return updated_tables


def with_replacement_map(
    rows: DataFrame, values: Column, mapping: DataFrame, name: str
) -> DataFrame:
    """Add a map column ``name`` from each loser in the row's ``values`` array to its winner.

    It is null for a row without losers. Arrays can then be rewritten in place, preserving order.
    """
    exploded = select_columns(rows, "id", loser_id=F.explode(F.array_distinct(values)))
    replacements = (
        balanced_join(
            exploded, mapping.select("loser_id", "winner_id"), "loser_id", "inner"
        )
        .groupBy("id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("loser_id", "winner_id"))).alias(
                name
            )
        )
    )
    return lookup(rows, "id", replacements, name)


def apply_replacement(value: Column, map_column: str) -> Column:
    """Look up ``value`` in a map from `with_replacement_map`, defaulting to the value itself."""
    return F.coalesce(F.try_element_at(map_column, value), value)


def remap_foreign_key_list(
    rows: DataFrame, column: str, mapping: DataFrame
) -> DataFrame:
    """Like `remap_foreign_key`, for an array. Losers with a null ``winner_id`` are removed."""

    def should_keep(element: Column) -> Column:
        is_loser = coalesce_false(F.map_contains_key("_winners", element))
        return ~is_loser | F.try_element_at("_winners", element).isNotNull()

    remapped_ids = F.transform(
        F.filter(column, should_keep),
        lambda element: apply_replacement(element, "_winners"),
    )
    rows_with_map = with_replacement_map(rows, F.col(column), mapping, "_winners")
    return rows_with_map.withColumn(column, remapped_ids).drop("_winners")
