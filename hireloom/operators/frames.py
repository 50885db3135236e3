"""Helpers for projecting, reshaping and unioning DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from hireloom.functions.columns import ColumnOrName, named
from hireloom.functions.text import strip_zero_fraction


def select_columns(
    rows: DataFrame, /, *kept: ColumnOrName, **aliased: ColumnOrName
) -> DataFrame:
    """Select the ``kept`` columns, followed by the ``aliased`` columns named by their keywords."""
    return rows.select(*kept, *named(**aliased))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_with_label(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames, prepending a ``label_column`` that holds each one's key in ``dfs``."""
    return union_all(
        df.select(F.lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def unpivot_columns(
    label_column: str, rows: Mapping[str, Mapping[str, ColumnOrName]]
) -> Column:
    """Build a generator that emits one row per entry of ``rows``, with its key in ``label_column``."""
    return F.inline(
        F.array(
            *(
                F.struct(F.lit(name).alias(label_column), *named(**row))
                for name, row in rows.items()
            )
        )
    )


def add_missing_columns(
    rows: DataFrame,
    column_types: Mapping[str, str],
    defaults: Mapping[str, object] | None = None,
) -> DataFrame:
    """Add each missing column with its default value or null, leaving existing columns unchanged."""
    existing_columns = set(rows.columns)
    return rows.withColumns(
        {
            name: F.lit((defaults or {}).get(name)).cast(data_type)
            for name, data_type in column_types.items()
            if name not in existing_columns
        }
    )


def number_as_text(rows: DataFrame, column: str) -> Column:
    """Format an identifier that is or was stored as a number as a string with no trailing ``.0``."""
    value = F.col(column)
    if isinstance(rows.schema[column].dataType, DoubleType | FloatType):
        # A direct cast would format large whole numbers in scientific notation.
        integer_value = F.when(value == F.rint(value), value.try_cast("decimal(38,0)"))
        return F.coalesce(integer_value.cast("string"), value.cast("string"))
    return strip_zero_fraction(value.cast("string"))


def append_rows(
    table: DataFrame, new_rows: DataFrame, defaults: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return the table with ``new_rows`` appended.

    Columns missing from the new rows take their default or null; explicit nulls are preserved.
    Columns that are not in the table's schema are dropped.
    """
    missing_defaults = {
        name: value
        for name, value in (defaults or {}).items()
        if name not in new_rows.columns
    }
    with_defaults = new_rows.withColumns(missing_defaults)
    common_columns = [name for name in table.columns if name in with_defaults.columns]
    return table.unionByName(
        with_defaults.select(*common_columns), allowMissingColumns=True
    )
