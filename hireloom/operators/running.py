"""Running aggregates within groups of any size.

A window sends each group to one task. Groups too large for that are range-partitioned into ordered
slices: the window runs within each slice, and its result is combined with the other slices' totals.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hireloom.functions.columns import ColumnOrName, as_column, named
from hireloom.operators.joins import balanced_join
from hireloom.session import get_hot_group_threshold, get_shuffle_partitions
from hireloom.sources.scratch import materialize

# Expected number of sampled rows for a group whose size is exactly the hot group threshold.
_SAMPLE_ROWS_AT_THRESHOLD = 100

# Maps each name to its aggregate and a function merging two partial results (either may be null).
_AGGREGATE_FUNCTIONS: dict[str, tuple[Callable, Callable]] = {
    "sum": (F.sum, lambda left, right: F.coalesce(left + right, left, right)),
    "min": (F.min, F.least),
    "max": (F.max, F.greatest),
}


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the group's rows ``before`` or ``after`` the current one, or ``all``.

    The result is null when the window frame is empty.
    """

    function: Literal["sum", "min", "max"]
    value: ColumnOrName
    over: Literal["before", "after", "all"]

    def aggregate(self, value: ColumnOrName) -> Column:
        """Apply the aggregate function to ``value``."""
        return _AGGREGATE_FUNCTIONS[self.function][0](value)

    def window(self, key: Sequence[str], order: str) -> WindowSpec:
        """Build the window spec. Spark evaluates only growing frames in linear time."""
        group_window = Window.partitionBy(*key)
        if self.over == "all":
            return group_window
        sort_order = F.asc(order) if self.over == "before" else F.desc(order)
        return group_window.orderBy(sort_order).rowsBetween(
            Window.unboundedPreceding, -1
        )

    def combine(self, within_slice: Column, across_slices: Column) -> Column:
        """Merge the within-slice and cross-slice results into the result for the whole group."""
        return (
            across_slices
            if self.over == "all"
            else _AGGREGATE_FUNCTIONS[self.function][1](within_slice, across_slices)
        )


def with_running_aggregates(
    rows: DataFrame,
    key: Sequence[str],
    order: ColumnOrName,
    aggregates: Mapping[str, RunningAggregate],
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add one column per aggregate. ``order`` must have no ties, and hot keys must have no nulls.

    Group sizes are estimated from a sample of ``sized_by``, a cheaper DataFrame whose groups are at
    least as large (``rows`` by default). The estimate only selects the execution strategy for a
    group; every row is processed and the result is exact either way.
    """
    key = list(key)
    keyed_rows = rows.withColumn("_order", as_column(order))
    hot_keys = _find_hot_keys(rows if sized_by is None else sized_by, key)
    if hot_keys.isEmpty():
        return _aggregate_with_window(keyed_rows, key, aggregates).drop("_order")
    hot_keys = materialize(hot_keys)
    small_groups = _aggregate_with_window(
        balanced_join(keyed_rows, hot_keys, key, "left_anti"), key, aggregates
    )
    hot_groups = _aggregate_in_slices(
        balanced_join(keyed_rows, hot_keys, key, "left_semi"), key, aggregates
    )
    columns = [*rows.columns, *aggregates]
    return small_groups.select(*columns).unionByName(hot_groups.select(*columns))


def _find_hot_keys(rows: DataFrame, key: list[str]) -> DataFrame:
    threshold = get_hot_group_threshold(rows.sparkSession)
    fraction = min(1.0, _SAMPLE_ROWS_AT_THRESHOLD / threshold)
    sample_counts = rows.select(*key).sample(fraction, seed=0).groupBy(*key).count()
    return sample_counts.filter(F.col("count") > threshold * fraction).select(*key)


def _aggregate_with_window(
    rows: DataFrame, key: list[str], aggregates: Mapping[str, RunningAggregate]
) -> DataFrame:
    return rows.withColumns(
        {
            name: spec.aggregate(spec.value).over(spec.window(key, "_order"))
            for name, spec in aggregates.items()
        }
    )


def _aggregate_in_slices(
    rows: DataFrame, key: list[str], aggregates: Mapping[str, RunningAggregate]
) -> DataFrame:
    num_slices = get_shuffle_partitions(rows.sparkSession)
    # Materialize, because every action resamples the range partition boundaries.
    sliced = materialize(
        rows.repartitionByRange(num_slices, *key, "_order").withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    slice_key = [*key, "_slice"]
    slice_totals = sliced.groupBy(*slice_key).agg(
        *named(
            **{name: spec.aggregate(spec.value) for name, spec in aggregates.items()}
        )
    )
    cross_slice_totals = slice_totals.select(
        *slice_key,
        *(
            spec.aggregate(name)
            .over(spec.window(key, "_slice"))
            .alias(f"_carried_{name}")
            for name, spec in aggregates.items()
        ),
    )
    return (
        _aggregate_with_window(sliced, slice_key, aggregates)
        .join(cross_slice_totals, slice_key)
        .withColumns(
            {
                name: spec.combine(F.col(name), F.col(f"_carried_{name}"))
                for name, spec in aggregates.items()
            }
        )
    )


def with_position(
    rows: DataFrame,
    key: Sequence[str],
    order: ColumnOrName,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add ``position`` (1-based, ascending by ``order``) and the group size as ``group_rows``."""
    one = F.lit(1)
    aggregates = {
        "position": RunningAggregate("sum", one, "before"),
        "group_rows": RunningAggregate("sum", one, "all"),
    }
    counted = with_running_aggregates(rows, key, order, aggregates, sized_by)
    return counted.withColumn("position", F.coalesce("position", F.lit(0)) + 1)
