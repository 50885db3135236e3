"""UTC date arithmetic and local time conversion, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from hireloom.functions.columns import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400
MINUTES_PER_DAY = 1_440
MICROS_PER_SECOND = 1_000_000

# Jobs stamp rows with a supplied run time, not the system clock, so retries write identical rows.
DEFAULT_RUN_TIME = datetime(2026, 4, 2, tzinfo=UTC)


def epoch_minute(instant: ColumnOrName) -> Column:
    """Return the number of minutes since the Unix epoch, rounded down."""
    return F.floor(F.unix_seconds(instant) / 60)


def utc_date(instant: ColumnOrName) -> Column:
    """Return the UTC date of the timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(instant: ColumnOrName) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_date(instant), "month")


def utc_timestamp(day: ColumnOrName, seconds: ColumnOrName) -> Column:
    """Return the timestamp ``seconds`` after UTC midnight on ``day``."""
    midnight = F.unix_date(day).cast("bigint") * SECONDS_PER_DAY
    return F.timestamp_seconds(midnight + as_column(seconds))


def to_local_time(instant: ColumnOrName, time_zone: str) -> Column:
    """Shift a timestamp so that, read as UTC, it shows the local time in ``time_zone``."""
    return (
        as_column(instant)
        if time_zone == "UTC"
        else F.from_utc_timestamp(instant, time_zone)
    )


def local_time_to_utc(local_time: Column, time_zone: str) -> Column:
    """Invert `to_local_time`, taking the earlier instant if ambiguous; null in a DST gap."""
    if time_zone == "UTC":
        return local_time
    instant = F.to_utc_timestamp(local_time, time_zone)
    return F.when(to_local_time(instant, time_zone) == local_time, instant)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end`` minus ``start`` in whole seconds, rounded down."""
    return F.unix_seconds(F.timestamp_micros(F.unix_micros(end) - F.unix_micros(start)))


def format_utc_timestamp(instant: ColumnOrName, *, micros: bool = False) -> Column:
    """Format a timestamp as UTC ``yyyy-MM-dd HH:mm:ss``, plus ``.SSSSSS`` if ``micros`` is set."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    text = F.timestamp_add("SECOND", F.unix_seconds(instant), epoch).cast("string")
    if not micros:
        return text
    fraction = F.pmod(F.unix_micros(instant), F.lit(MICROS_PER_SECOND)).cast("string")
    return F.concat(text, F.lit("."), F.lpad(fraction, 6, "0"))
