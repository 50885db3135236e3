"""Strict conversions between strings and typed values. Invalid input yields null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampType

from hireloom.functions.columns import ColumnOrName, as_column
from hireloom.functions.times import format_utc_timestamp

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return F.when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast(data_type))


def parse_flag(text: ColumnOrName) -> Column:
    """Parse ``true`` or ``false``, ignoring case and surrounding spaces."""
    return _cast_if_matches(F.trim(text), "(?i)true|false", "boolean")


def parse_yes_no(text: ColumnOrName) -> Column:
    """Parse a boolean like `parse_flag`, but also accept ``yes`` and ``no``."""
    return _cast_if_matches(F.trim(text), "(?i)true|false|yes|no", "boolean")


def parse_amount(text: ColumnOrName) -> Column:
    """Parse a plain unsigned number that fits ``decimal(8,2)`` without rounding."""
    return _cast_if_matches(F.trim(text), r"[0-9]{1,6}(\.[0-9]{1,2})?", "decimal(8,2)")


def parse_date(text: ColumnOrName) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date, ignoring surrounding spaces."""
    return _cast_if_matches(F.trim(text), _DATE_PATTERN, "date")


def parse_instant(text: ColumnOrName) -> Column:
    """A real time written exactly like ``2026-01-05T09:30:00Z``."""
    return _cast_if_matches(
        as_column(text), _DATE_PATTERN + "T[0-9]{2}:[0-9]{2}:[0-9]{2}Z", "timestamp"
    )


def format_value(
    value: ColumnOrName, data_type: DataType, *, micros: bool = False
) -> Column:
    """Format a value for reports. Timestamps are in UTC, with microseconds if ``micros`` is set."""
    if isinstance(data_type, TimestampType):
        return format_utc_timestamp(value, micros=micros)
    return as_column(value).cast("string")
