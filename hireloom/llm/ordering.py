"""Global row numbering and next-row lookup without moving all rows to a single partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hireloom.functions.columns import ColumnOrName
from hireloom.session import get_shuffle_partitions
from hireloom.sources.scratch import materialize

_SLICES_PER_PARTITION = 4


def with_rank(df: DataFrame, *order_by: ColumnOrName) -> DataFrame:
    """Add a consecutive, zero-based ``rank`` column in the given sort order.

    Rows are range-partitioned and sorted, and each partition is offset by the total row count of
    the preceding ones. Only these counts, one per shuffle partition, go through a single task.
    ``df`` is read twice.
    """
    sorted_df = materialize(
        df.repartitionByRange(get_shuffle_partitions(df.sparkSession), *order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    sizes_df = sorted_df.groupBy("_range").agg(
        F.count("*").alias("size"), F.min("_serial").alias("low")
    )
    preceding_rows = F.sum("size").over(Window.orderBy("_range")) - F.col("size")
    offsets_df = sizes_df.select(
        "_range", (preceding_rows - F.col("low")).alias("_shift")
    )
    rank = F.col("_serial") + F.col("_shift")
    return sorted_df.join(F.broadcast(offsets_df), "_range").select(
        *df.columns, rank.alias("rank")
    )


def with_next_text(df: DataFrame) -> DataFrame:
    """Add ``next_text``, the next document's text by ascending id, wrapping around at the end.

    Ids are bucketed into range slices, and each slice's first document is replicated to the end of
    the previous slice, so the texts are shuffled only once. Null ids sort first, and duplicate ids
    are ordered by text.
    """
    keyed_df = df.withColumn("key", F.coalesce("doc_id", F.lit(-(2**63))))
    num_slices = _SLICES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    quantiles = F.percentile_approx(
        "key", [i / num_slices for i in range(num_slices)], 10 * num_slices
    )
    min_key, boundaries = keyed_df.agg(F.min("key"), quantiles).first()
    starts = sorted({min_key, *boundaries}) if boundaries else [0]
    start_keys = F.from_json(F.lit(str(starts)), "array<long>")

    slice_index = (
        F.array_size(F.filter(start_keys, lambda start: start <= F.col("key"))) - 1
    )
    is_slice_start = F.array_contains(start_keys, F.col("key"))
    replica_flag = F.explode(
        F.when(is_slice_start, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    )
    sliced_df = keyed_df.withColumn("guest", replica_flag).withColumn(
        "slice", F.pmod(slice_index - F.col("guest"), F.lit(len(starts)))
    )
    next_text = F.lead("text").over(
        Window.partitionBy("slice").orderBy("guest", "key", "text")
    )
    paired_df = sliced_df.withColumn("next_text", next_text).filter("guest = 0")
    return paired_df.select("doc_id", "text", "next_text")
