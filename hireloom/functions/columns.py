"""Column helpers for aliasing, sorting and null handling."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def named(**values: ColumnOrName) -> list[Column]:
    """Alias each column to its keyword, for use in ``select``, ``agg`` and ``struct``."""
    return [as_column(value).alias(name) for name, value in values.items()]


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return F.get(F.transform(F.array(value), lambda bound_value: func(bound_value)), 0)


def any_of(conditions: Iterable[Column]) -> Column:
    """Return whether at least one of the conditions is true."""
    return reduce(or_, conditions)


def all_not_null(*columns: ColumnOrName) -> Column:
    """Return whether all of the columns are non-null."""
    return reduce(and_, (as_column(column).isNotNull() for column in columns))


def any_not_null(*columns: ColumnOrName) -> Column:
    """Return whether at least one of the columns is non-null."""
    return any_of(as_column(column).isNotNull() for column in columns)


def coalesce_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def coalesce_false(value: ColumnOrName) -> Column:
    """Replace null with false."""
    return F.coalesce(value, F.lit(False))


def coalesce_empty_array(value: ColumnOrName) -> Column:
    """Replace null with an empty array."""
    return F.coalesce(value, F.array())


def sort_key(*parts: ColumnOrName) -> Column:
    """Build a composite sort key that compares its parts in order. Nulls sort lowest."""
    return F.struct(
        *named(**{f"part_{position}": part for position, part in enumerate(parts)})
    )


def nulls_highest(value: ColumnOrName) -> Column:
    """Build a `sort_key` part in which null sorts higher than any other value."""
    return sort_key(as_column(value).isNull(), value)


def collect_sorted_set(value: ColumnOrName) -> Column:
    """Aggregate the distinct non-null values into an array sorted in ascending order."""
    return F.sort_array(F.collect_set(value))
