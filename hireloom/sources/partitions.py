"""Parquet datasets partitioned for selective key lookups.

Rows are partitioned by a period, such as a day, and then by a hash bucket of their key. The number
of partitions scales with the data size, so a lookup reads about as much from a huge table as from
a small one. Spark's partition pruning skips the rest.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.session import get_partition_bytes
from hireloom.sources import files
from hireloom.sources.scratch import materialize
from hireloom.sources.sizes import estimate_bytes, is_file_scan

PARTITION_COLUMNS = ("_period", "_bucket")

# Sentinel period for rows whose period is null or has too few rows for its own partition.
_SHARED_PERIOD = -(2**63)
_MIN_FILL_RATIO = 0.25


@dataclass(frozen=True)
class LookupKey:
    """The key ``column`` used to look up rows.

    ``period`` is an integer SQL expression. It must be the same for equal keys, and should tend to
    be the same for keys that are looked up together. It may be null for some rows.
    """

    column: str
    period: str | None = None


@dataclass(frozen=True)
class Layer:
    """A written Parquet directory of ``size`` bytes.

    ``periods`` pairs each hash bucket count with the periods that use it. All other rows go into
    ``pool`` shared buckets. A small layer is unpartitioned and has no buckets.
    """

    path: str
    size: int = 0
    pool: int = 0
    periods: Sequence[tuple[int, Sequence[int]]] = ()

    def place(self, by: LookupKey) -> list[Column]:
        """Return the period and bucket partition expressions for a row's key in this layer."""
        period = F.expr(by.period or "NULL").cast("long")
        period_buckets = F.lit(None)
        for num_buckets, periods in self.periods:
            period_buckets = F.when(_is_in(by.period, periods), num_buckets).otherwise(
                period_buckets
            )
        return [
            F.when(period_buckets.isNotNull(), period).otherwise(_SHARED_PERIOD),
            F.pmod(F.xxhash64(by.column), F.coalesce(period_buckets, F.lit(self.pool))),
        ]


def materialize_if_size_unknown(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame if it may be large and its size is only an estimate."""
    if is_file_scan(df) or estimate_bytes(df) <= get_partition_bytes(df.sparkSession):
        return df
    return materialize(df)


def write_layer(df: DataFrame, path: str, by: LookupKey | None, size: int) -> Layer:
    """Write a layer of about ``size`` bytes, partitioned ``by`` a key if it exceeds one partition."""
    spark, layer = df.sparkSession, Layer(path)
    num_partitions = math.ceil(size / get_partition_bytes(spark))
    if by is None or num_partitions <= 1:
        df.hint("rebalance").write.parquet(path)
    else:
        layer = _plan_layer(df, path, by, num_partitions)
        bucketed_df = df.withColumns(
            dict(zip(PARTITION_COLUMNS, layer.place(by), strict=True))
        )
        rebalanced_df = bucketed_df.hint("rebalance", *PARTITION_COLUMNS)
        rebalanced_df.write.partitionBy(*PARTITION_COLUMNS).parquet(path)
    return Layer(path, files.size(spark, path), layer.pool, layer.periods)


def build_partition_filters(
    layers: Sequence[Layer], by: LookupKey, keys_df: DataFrame
) -> list[Column]:
    """Return one filter per layer, selecting the partitions that may hold the keys in ``keys_df``.

    The data collected to the driver is bounded by the number of partitions, not the number of keys.
    """
    partition_structs = [
        F.struct(F.lit(layer_index), F.concat_ws("/", *layer.place(by)))
        for layer_index, layer in enumerate(layers)
        if layer.pool
    ]
    partitions_by_layer = defaultdict(list)
    if partition_structs:
        for layer_index, partition_key in (
            keys_df.select(F.inline(F.array(*partition_structs))).distinct().collect()
        ):
            partitions_by_layer[layer_index].append(partition_key)
    partition_key = f"concat_ws('/', {', '.join(PARTITION_COLUMNS)})"
    return [
        (
            _is_in(partition_key, partitions_by_layer[layer_index])
            if layer.pool
            else F.lit(True)
        )
        for layer_index, layer in enumerate(layers)
    ]


def _plan_layer(df: DataFrame, path: str, by: LookupKey, num_partitions: int) -> Layer:
    """Allocate hash buckets to each period by row count, rounding up to a power of two."""
    if by.period is None:
        return Layer(path, pool=num_partitions)
    shared_row_count = df.count()
    rows_per_partition = max(1, shared_row_count / num_partitions)
    period_counts_df = df.groupBy(F.expr(by.period)).count().dropna()
    periods_by_bucket_count = defaultdict(list)
    for period, count in period_counts_df.filter(
        F.col("count") >= _MIN_FILL_RATIO * rows_per_partition
    ).collect():
        periods_by_bucket_count[
            1 << (math.ceil(count / rows_per_partition) - 1).bit_length()
        ].append(period)
        shared_row_count -= count
    return Layer(
        path,
        pool=max(1, math.ceil(shared_row_count / rows_per_partition)),
        periods=sorted(periods_by_bucket_count.items()),
    )


def _is_in(sql_expr: str, values: Sequence[int | str]) -> Column:
    """Build an IN predicate as SQL text, which takes one JVM call instead of one per value."""
    return (
        F.expr(f"({sql_expr}) IN ({', '.join(map(repr, values))})")
        if values
        else F.lit(False)
    )
