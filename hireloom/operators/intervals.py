"""Find and merge overlapping intervals that have a fixed length per key.

Intervals have an ``id``, a ``key``, and a ``start`` and ``length`` in the same integer unit. Time is
split into bins of that length (the ``cell`` column): intervals that start in the same bin all
overlap, and others can overlap only across adjacent bins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.functions.columns import named, coalesce_false, sort_key
from hireloom.operators.frames import select_columns
from hireloom.operators.joins import (
    balanced_join,
    get_block_size,
    repartition_for_fanout,
)
from hireloom.operators.running import RunningAggregate, with_running_aggregates
from hireloom.sources.scratch import materialize

_CELL_KEY = ["key", "cell"]


def _with_cell(intervals: DataFrame) -> DataFrame:
    return intervals.withColumn(
        "cell", F.expr("(start - pmod(start, length)) div length")
    )


def find_overlapping_pairs(intervals: DataFrame) -> DataFrame:
    """Return each overlapping pair once: ``key`` and (start, id) structs ``first`` and ``second``.

    The cost is proportional to the input size plus the pairs found. Skewed bins are salted to spread
    their pairs across tasks. Even so, n simultaneous intervals produce n(n-1)/2 pairs;
    `merge_overlapping_intervals` summarises the same overlaps in linear size.
    """
    binned = _with_cell(intervals).withColumn("interval", F.struct("start", "id"))
    block_size = get_block_size(intervals)
    skewed_bins = binned.groupBy(*_CELL_KEY).agg(
        F.ceil(F.count("*") / block_size).alias("parts")
    )
    skewed_bins = materialize(skewed_bins.filter("parts > 1"))
    num_salts = F.coalesce("parts", F.lit(1))

    with_next_bin = binned.withColumn(
        "cell", F.explode(F.array("cell", F.col("cell") + 1))
    )
    earlier = select_columns(
        balanced_join(with_next_bin, skewed_bins, _CELL_KEY),
        *_CELL_KEY,
        "length",
        first="interval",
        part=F.explode(F.sequence(F.lit(0), num_salts - 1)),
    )
    later = select_columns(
        balanced_join(binned, skewed_bins, _CELL_KEY),
        *_CELL_KEY,
        second="interval",
        part=F.pmod(F.xxhash64("id"), num_salts),
    )
    join_keys = [*_CELL_KEY, "part"]
    return (
        repartition_for_fanout(earlier, *join_keys)
        .join(later, join_keys)
        .filter("first < second AND second.start - first.start < length")
        .select("key", "first", "second")
    )


def merge_overlapping_intervals(intervals: DataFrame) -> DataFrame:
    """Merge transitively overlapping intervals into maximal runs (gaps and islands).

    Returns ``key``, the run's ``start`` and ``end``, its ``first_id`` and number of ``intervals``.
    Intervals are pre-aggregated by bin, and a key with many bins is spread across tasks.
    """
    aggregations = named(
        start=F.min("start"),
        end=F.max("end"),
        first_id=F.min_by("first_id", sort_key("start", "first_id")),
        intervals=F.sum("intervals"),
    )
    binned = _with_cell(intervals).selectExpr(
        *_CELL_KEY, "start", "start + length AS end", "id AS first_id", "1 AS intervals"
    )
    bins = materialize(binned.groupBy(*_CELL_KEY).agg(*aggregations))
    with_previous_end = with_running_aggregates(
        bins, ["key"], "cell", {"reach": RunningAggregate("max", "end", "before")}
    )
    # Each run is identified by its first bin.
    run_start_bin = F.when(
        ~coalesce_false(F.col("start") < F.col("reach")), F.col("cell")
    )
    previous_run_start = {"opened": RunningAggregate("max", run_start_bin, "before")}
    return (
        with_running_aggregates(
            with_previous_end, ["key"], "cell", previous_run_start, sized_by=bins
        )
        .groupBy("key", F.coalesce(run_start_bin, "opened").alias("run"))
        .agg(*aggregations)
        .drop("run")
    )
