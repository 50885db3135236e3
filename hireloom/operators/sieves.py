"""Bloom filters that keep a wide table's large text columns out of shuffles, for any key count.

The keys are broadcast as a Bloom filter sized by their count. If they exceed one filter's capacity,
they are first located in the table's files by a join on the key column alone. The files are then
assigned to shards, and each shard is scanned against a filter of only its own keys. This bounds the
broadcast size regardless of data volume and keeps the false positive rate near 1%.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.functions.columns import any_not_null
from hireloom.operators.frames import select_columns
from hireloom.operators.joins import balanced_join, disable_broadcast, sifted, without
from hireloom.session import sieve_keys
from hireloom.sources.scratch import materialize, materialize_sequentially
from hireloom.sources.sizes import fits_broadcast, is_auto_broadcastable

KEYS_PER_WORD = 4
_BLOOM_MATCH_COLUMN = "_passes_sieve"


def filter_with_bloom_flags(
    rows: DataFrame,
    column: str,
    keys: DataFrame,
    filter_fn: Callable[[DataFrame], DataFrame],
    **conditions: Column,
) -> DataFrame:
    """Add a Bloom filter membership flag for each named condition, then apply ``filter_fn``.

    A flag is true if ``column`` matches an ``id`` in ``keys`` that satisfies the condition, with
    rare false positives. Matching is null-safe. ``filter_fn`` must process each row independently.
    """
    keys = select_columns(keys, "id", **conditions).filter(" OR ".join(conditions))
    key_count = keys.count()
    num_shards = max(1, math.ceil(key_count / sieve_keys(rows.sparkSession)))
    flags = {name: F.col(name) for name in conditions}
    if num_shards == 1:
        return filter_fn(
            sifted(rows, column, keys, key_count // KEYS_PER_WORD + 1, **flags)
        )
    # Shards are only roughly equal in size, so double the capacity of each filter.
    num_words = 2 * key_count // num_shards // KEYS_PER_WORD + 1
    return materialize_sequentially(
        filter_fn(sifted(shard_rows, column, shard_keys, num_words, **flags))
        for shard_rows, shard_keys in _shards(rows, column, keys, num_shards)
    )


def bloom_filter_rows(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Return the rows whose ``column`` matches an ``id`` in ``keys``, plus some false positives."""
    return filter_with_bloom_flags(
        rows, column, keys, _filter_bloom_matches, **{_BLOOM_MATCH_COLUMN: F.lit(True)}
    )


def split_by_bloom_filter(
    rows: DataFrame, column: str, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split the rows into those that pass `bloom_filter_rows` and those that do not."""
    flagged = filter_with_bloom_flags(
        rows, column, keys, lambda df: df, **{_BLOOM_MATCH_COLUMN: F.lit(True)}
    )
    return _filter_bloom_matches(flagged), flagged.filter(
        ~F.col(_BLOOM_MATCH_COLUMN)
    ).drop(_BLOOM_MATCH_COLUMN)


def bloom_filter_if_large(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Apply `bloom_filter_rows`, unless the table is too small to benefit from it."""
    return (
        rows if is_auto_broadcastable(rows) else bloom_filter_rows(rows, column, keys)
    )


def transform_matching_rows(
    rows: DataFrame,
    column: str,
    keys: DataFrame,
    transform_fn: Callable[[DataFrame], DataFrame],
    by: str = "id",
) -> DataFrame:
    """Apply a ``transform_fn`` that joins the rows to the materialized table ``keys``.

    It must leave a row unchanged if its ``column`` matches no ``by`` value in ``keys``. If the keys
    are too large to broadcast, nearly all such rows bypass the join and its shuffle.
    """
    if is_auto_broadcastable(keys):
        return transform_fn(rows)
    candidates, unmatched = split_by_bloom_filter(
        rows, column, select_columns(keys, id=by)
    )
    return transform_fn(candidates).unionByName(unmatched)


def sparse_anti_join(
    rows: DataFrame, column: str, keys: DataFrame, by: str = "id"
) -> DataFrame:
    """Anti-join like `without`, optimized for removing a small share of a wide table's rows."""
    return transform_matching_rows(
        rows, column, keys, lambda candidates: without(candidates, column, keys, by), by
    )


def lookup_patch_columns(
    rows: DataFrame, patch: DataFrame, /, **aliases: str
) -> DataFrame:
    """Left-join columns of a sparse patch to a wide table on ``id``, aliased to their keywords.

    The patch is broadcast if its measured, uncompressed size allows it. Otherwise only the wide
    rows that may have a match are shuffled, and the rest bypass the join.
    """
    patch_values = select_columns(patch, "id", **aliases).filter(any_not_null(*aliases))
    if fits_broadcast(patch, "id", *aliases.values()):
        return rows.join(F.broadcast(patch_values), "id", "left")
    candidates, unmatched = split_by_bloom_filter(rows, "id", patch_values)
    joined = candidates.join(disable_broadcast(patch_values), "id", "left")
    return joined.unionByName(unmatched, allowMissingColumns=True)


def _filter_bloom_matches(flagged: DataFrame) -> DataFrame:
    return flagged.filter(_BLOOM_MATCH_COLUMN).drop(_BLOOM_MATCH_COLUMN)


def _shards(
    rows: DataFrame, column: str, keys: DataFrame, num_shards: int
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield each shard's rows and the keys that occur in them.

    Files are assigned to shards by a hash of their path. A file with more rows than one Bloom
    filter can hold overflows into the following shards.
    """
    rows, metadata = _with_source_position(rows)
    base_shard = F.xxhash64(metadata["file_path"]) % num_shards
    shard_offset = F.floor(metadata["row_index"] / sieve_keys(rows.sparkSession))
    shard = F.pmod(base_shard + shard_offset, F.lit(num_shards))
    max_offset = rows.agg(F.max(shard_offset)).first()[0]

    unique_keys = keys.groupBy("id").agg(
        *(F.bool_or(name).alias(name) for name in keys.columns[1:])
    )
    sharded_keys = balanced_join(
        select_columns(rows, id=column, shard=shard), unique_keys, "id", "inner"
    )
    sharded_keys = materialize(
        sharded_keys.hint("rebalance", "shard"), partition_by=["shard"]
    )
    null_key = materialize(unique_keys.filter(F.isnull("id")))
    for shard_id in range(num_shards):
        # A predicate on the file path alone lets Spark prune files when listing them.
        file_filter = F.pmod(shard_id - base_shard, F.lit(num_shards)) <= max_offset
        shard_keys = (
            sharded_keys.filter(F.col("shard") == shard_id)
            .drop("shard")
            .unionByName(null_key)
        )
        yield rows.filter(file_filter & (shard == shard_id)), shard_keys


def _with_source_position(rows: DataFrame) -> tuple[DataFrame, Column]:
    """Return the rows, materialized unless file-backed, and their file metadata column."""
    try:
        return rows, rows.metadataColumn("_metadata")
    except AnalysisException:
        rows = materialize(rows)
        return rows, rows.metadataColumn("_metadata")
