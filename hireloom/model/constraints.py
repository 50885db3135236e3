"""Table constraint types. Parquet does not enforce constraints, so jobs validate them."""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum


@dataclass(frozen=True)
class UniqueKey:
    """A unique constraint on the rows matching ``where``. Rows with a null key part are exempt."""

    name: str
    table: str
    columns: tuple[str, ...]
    where: str = "true"


@dataclass(frozen=True)
class CheckConstraint:
    """A SQL condition on one column. As in SQL, a condition that evaluates to null passes."""

    table: str
    column: str
    rule: str
    condition: str


class OnDelete(Enum):
    """The action applied to referencing rows when their parent row is deleted."""

    RESTRICT = "restrict"
    CASCADE = "cascade"
    SET_NULL = "set_null"
    IGNORE = "ignore"


@dataclass(frozen=True)
class ReferenceTarget:
    """The parent table and column of a foreign key, limited to the rows matching ``where``."""

    table: str
    column: str = "id"
    where: str = "true"


@dataclass(frozen=True)
class ForeignKey:
    """A constraint that every non-null value in the column matches a parent row's key."""

    table: str
    column: str
    parent: ReferenceTarget
    on_delete: OnDelete = OnDelete.RESTRICT


def not_null(table: str, *columns: str) -> list[CheckConstraint]:
    """Build a NOT NULL check for each column."""
    return [
        CheckConstraint(table, column, "not_null", f"{column} IS NOT NULL")
        for column in columns
    ]


def in_range(
    table: str, column: str, min_value: int, max_value: int
) -> CheckConstraint:
    """Build a check that the column is between ``min_value`` and ``max_value``, inclusive."""
    return CheckConstraint(
        table, column, "range", f"{column} BETWEEN {min_value} AND {max_value}"
    )


def one_of(table: str, column: str, *allowed_values: str) -> CheckConstraint:
    """Build a check that the column exactly matches one of the allowed values."""
    literals = ", ".join(repr(value) for value in allowed_values)
    return CheckConstraint(table, column, "enum", f"{column} IN ({literals})")
