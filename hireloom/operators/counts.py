"""Row and non-null counts, each computed in a single scan of a table."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.model.tables import Tables
from hireloom.operators.frames import union_with_label


def count_rows(tables: Tables, table_names: Iterable[str]) -> DataFrame:
    """Return ``table_name`` and ``total_rows`` for each named table."""
    row_count = F.count("*").alias("total_rows")
    return union_with_label(
        "table_name", {name: tables[name].agg(row_count) for name in table_names}
    )


def diff_row_counts(
    before: Tables, after: Tables, table_names: Sequence[str]
) -> DataFrame:
    """Return the named tables whose row count changed, with the ``difference``."""
    negated_before_counts = count_rows(before, table_names).withColumn(
        "total_rows", -F.col("total_rows")
    )
    return (
        count_rows(after, table_names)
        .unionByName(negated_before_counts)
        .groupBy("table_name")
        .agg(F.sum("total_rows").alias("difference"))
        .filter("difference <> 0")
    )


def count_non_null(tables: Tables, columns: Mapping[str, Sequence[str]]) -> DataFrame:
    """Return ``total_rows`` and the non-null count ``filled_rows`` per table and listed column."""
    counts = {
        name: tables[name]
        .selectExpr(
            "count(*) AS _rows",
            *(f"count(`{column}`) AS `{column}`" for column in table_columns),
        )
        .unpivot("_rows", None, "column_name", "filled_rows")
        for name, table_columns in columns.items()
    }
    return union_with_label("table_name", counts).selectExpr(
        "table_name", "column_name", "_rows AS total_rows", "filled_rows"
    )
