"""Detection of overlapping screenings in a room, which a same-minute check does not prevent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.functions.times import MICROS_PER_SECOND, epoch_minute, seconds_between
from hireloom.model.tables import ROOMS, SCREENINGS, Tables
from hireloom.operators.frames import select_columns
from hireloom.operators.intervals import (
    merge_overlapping_intervals,
    find_overlapping_pairs,
)
from hireloom.operators.joins import balanced_join
from hireloom.sources.database import DeclaredTables

DEFAULT_DURATION_MINUTES = 30


def _booked_intervals(tables: Tables) -> DataFrame:
    """Return a slot-length interval, in microseconds, for each screening with a room and time."""
    slot_duration = F.col("slot_duration_minutes").cast("bigint")
    slot_minutes = F.when(slot_duration > 0, slot_duration).otherwise(
        DEFAULT_DURATION_MINUTES
    )
    rooms = select_columns(
        tables[ROOMS], key="id", length=slot_minutes * 60 * MICROS_PER_SECOND
    )
    start_micros = F.unix_micros(F.coalesce("scheduled_at", "legacy_date"))
    screenings = select_columns(
        tables[SCREENINGS], "id", key="room_id", start=start_micros
    ).dropna()
    return balanced_join(screenings, rooms, "key", "inner")


def overlapping_screenings(spark: SparkSession, source: str) -> DataFrame:
    """List each pair of screenings in the same room that start less than one slot apart."""
    first_start = F.timestamp_micros("first.start")
    second_start = F.timestamp_micros("second.start")
    return select_columns(
        find_overlapping_pairs(_booked_intervals(DeclaredTables(spark, source))),
        first_id="first.id",
        second_id="second.id",
        room_id="key",
        gap_seconds=seconds_between(first_start, second_start),
        same_minute=epoch_minute(first_start) == epoch_minute(second_start),
    )


def double_booked_periods(spark: SparkSession, source: str) -> DataFrame:
    """List each continuous period of overlapping screenings in a room.

    Overlapping screenings are merged into one row, regardless of how many pairs they form.
    """
    merged_intervals = merge_overlapping_intervals(
        _booked_intervals(DeclaredTables(spark, source))
    )
    return select_columns(
        merged_intervals.filter("intervals > 1"),
        room_id="key",
        period_start=F.timestamp_micros("start"),
        period_end=F.timestamp_micros("end"),
        screenings="intervals",
        first_screening_id="first_id",
    )
