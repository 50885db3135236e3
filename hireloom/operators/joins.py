"""Skew-resistant joins for data where one key, or null, accounts for a large share of the rows.

None of them forces a broadcast of unchecked size. Spark broadcasts a side whose measured size is
small, and otherwise shuffles both sides and splits the skewed partitions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from hireloom.functions.columns import ColumnOrName
from hireloom.operators.frames import select_columns
from hireloom.session import get_shuffle_partitions, task_rows
from hireloom.sources.sizes import fits_broadcast

_MAX_PARTITIONS = 2**31 - 1
_BLOOM_FILTER_WORDS = 1 << 20


def balanced_join(
    rows: DataFrame, other: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to a table with few rows per key.

    Adaptive execution splits a skewed join only if both sides come straight from a shuffle. A side
    that was just grouped by the join key would skip its shuffle and so pin each hot key to one
    task. The ``coalesce`` merges no partitions; it only hides that partitioning from the planner.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    return rows.join(other.coalesce(_MAX_PARTITIONS), join_keys, how)


def lookup(
    rows: DataFrame,
    column: str,
    parents: DataFrame,
    /,
    *kept: str,
    by: ColumnOrName = "id",
    **renamed: ColumnOrName,
) -> DataFrame:
    """Add columns from the parent row whose unique ``by`` equals ``column``, or nulls if unmatched.

    Meant for chaining: ``rows.transform(lookup, "vendor_id", vendors, vendor_name="name")``.
    """
    lookup_df = select_columns(parents, *kept, **renamed, _parent_key=by).coalesce(
        _MAX_PARTITIONS
    )
    return rows.join(lookup_df, F.col(column) == F.col("_parent_key"), "left").drop(
        "_parent_key"
    )


def disable_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a side whose compressed size may understate its size in memory."""
    return rows.hint("merge")


def semi_join(
    rows: DataFrame, column: str, keys: DataFrame, by: ColumnOrName = "id"
) -> DataFrame:
    """Return the rows whose ``column`` matches a ``by`` value in ``keys``."""
    return _filter_by_keys(rows, column, keys, by, "left_semi")


def without(
    rows: DataFrame, column: str, keys: DataFrame, by: ColumnOrName = "id"
) -> DataFrame:
    """Anti-join: return the rows whose ``column`` is null or matches no ``by`` in ``keys``."""
    return _filter_by_keys(rows, column, keys, by, "left_anti")


def prefilter_for_batch(
    table: DataFrame, key: str, batch: DataFrame, column: str
) -> DataFrame:
    """Filter a large table to the rows whose ``key`` appears in a small batch's ``column``.

    Spark cannot broadcast the preserved side of an outer join, so looking up a batch in a large
    table would shuffle that table. With this prefilter, the table is only scanned. Falls back to a
    shuffle join if the measured size of the keys is too large to broadcast.
    """
    keys = select_columns(batch, id=column).distinct()
    return semi_join(
        table, key, keys if fits_broadcast(batch, column) else disable_broadcast(keys)
    )


def sifted(
    rows: DataFrame,
    column: str,
    keys: DataFrame,
    words: int = _BLOOM_FILTER_WORDS,
    /,
    **conditions: Column,
) -> DataFrame:
    """Add a Bloom filter membership flag for each named condition.

    A flag is false only if ``column`` matches no ``id`` in ``keys`` that satisfies the condition.
    Use it to prefilter a wide table before a join without shuffling it. The keys are broadcast as a
    Bloom filter of at most ``words`` longs per flag; `hireloom.operators.sieves` handles sizing and
    sharding.
    """
    # Equal keys must hash equally. Integers are cast to long, which is far cheaper than to string.
    key_dfs = (rows.select(column), keys.select("id"))
    all_integral = all(
        isinstance(df.schema[0].dataType, IntegralType) for df in key_dfs
    )

    def get_word_and_mask(key: str) -> tuple[Column, Column]:
        key_hash = F.xxhash64(F.col(key).cast("long" if all_integral else "string"))
        shifts = (
            F.shiftright(key_hash, offset).bitwiseAND(63).cast("int")
            for offset in (0, 6, 12)
        )
        bits = (
            F.call_function("shiftleft", F.lit(1).cast("long"), shift)
            for shift in shifts
        )
        return F.shiftrightunsigned(key_hash, 32) % words, reduce(
            Column.bitwiseOR, bits
        )

    word_index, mask = get_word_and_mask("id")
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        *(
            F.bit_or(F.when(condition, mask)).alias(name)
            for name, condition in conditions.items()
        )
    )
    word_index, mask = get_word_and_mask(column)
    flags = {name: F.col(name).bitwiseAND(mask).eqNullSafe(mask) for name in conditions}
    joined = rows.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    return joined.withColumns(flags).drop("_word")


def _filter_by_keys(
    rows: DataFrame, column: str, keys: DataFrame, by: ColumnOrName, how: str
) -> DataFrame:
    filter_keys = select_columns(keys, _key=by).coalesce(_MAX_PARTITIONS)
    return rows.join(filter_keys, F.col(column) == F.col("_key"), how)


def get_block_size(rows: DataFrame) -> int:
    """Return the block size for which a cross join of two blocks fits in one task."""
    return max(2, math.isqrt(task_rows(rows.sparkSession)))


def repartition_for_fanout(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition before a fan-out, since Spark would size tasks by the smaller input."""
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *key)


def fan_out(
    rows: DataFrame, target_ids_column: str, audience: DataFrame, name: str
) -> DataFrame:
    """Emit one row per id in the ``target_ids_column`` array, or per audience id if it is null.

    The audience is counted and collected into arrays of bounded length. Rows are equi-joined to
    the arrays, which are exploded into ``name`` last, so the expanded rows are never shuffled.
    """
    num_blocks = max(1, math.ceil(audience.count() / get_block_size(rows)))
    audience_blocks = audience.groupBy(
        F.pmod(F.hash("id"), F.lit(num_blocks)).alias("_block")
    ).agg(F.collect_list("id").alias("_members"))
    if num_blocks == 1:
        audience_blocks = F.broadcast(audience_blocks)
    block_ids = F.when(
        F.isnull(target_ids_column), F.sequence(F.lit(0), F.lit(num_blocks - 1))
    )
    return (
        balanced_join(
            rows.withColumn("_block", F.explode_outer(block_ids)),
            audience_blocks,
            "_block",
        )
        .withColumn(name, F.explode(F.coalesce(target_ids_column, "_members")))
        .drop("_block", "_members")
    )
