"""Generate room slots from weekly schedules, with their booking status and vendor access.

Slots far outnumber bookings, so joins run at room-day granularity and days are exploded into slots
only afterwards. Slot-level rows are never shuffled.

Dates and room hours are in the local time of ``time_zone``. A start time that falls in a DST gap
produces no slot, and an ambiguous start time resolves to its first occurrence.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from hireloom.functions.columns import (
    ColumnOrName,
    named,
    coalesce_false,
    coalesce_zero,
    sort_key,
)
from hireloom.functions.ids import deterministic_uuid
from hireloom.functions.times import (
    MINUTES_PER_DAY,
    epoch_minute,
    local_time_to_utc,
    utc_date,
    utc_timestamp,
    format_utc_timestamp,
    to_local_time,
)
from hireloom.model.tables import (
    ROOMS,
    SCREENINGS,
    SLOT_OVERRIDES,
    Tables,
    select_vendors,
    get_master_records,
)
from hireloom.operators.frames import select_columns
from hireloom.operators.joins import (
    balanced_join,
    lookup,
    fan_out,
    repartition_for_fanout,
)
from hireloom.operators.links import collect_linked_values
from hireloom.sources.database import DeclaredTables


class DateRange(NamedTuple):
    """An inclusive range of local dates in a time zone."""

    first_day: date
    last_day: date
    time_zone: str = "UTC"


def slot_overrides(tables: Tables) -> DataFrame:
    """Return manual slot cancellations and reopenings.

    Reads the overrides table if a sync has written it, otherwise derives the rows from the rooms.
    """
    if SLOT_OVERRIDES in tables:
        return tables[SLOT_OVERRIDES]
    overrides_df = tables[ROOMS].select(
        F.col("id").alias("room_id"), F.inline("slot_overrides")
    )
    return overrides_df.filter("airtable_id IS NOT NULL").select(
        deterministic_uuid(SLOT_OVERRIDES, "airtable_id").alias("id"),
        "airtable_id",
        "room_id",
        "date_time",
        "status",
        F.lit(None).cast("timestamp").alias("created_at"),
        "updated_at",
    )


def _weekly_schedules(rooms: DataFrame) -> DataFrame:
    """Key rooms by ``room_id`` and add ``daily_slots``: the count of full slots per open day, or 0."""
    slot_count = F.expr(
        "(daily_end_time - daily_start_time) div (slot_duration_minutes * 60L)"
    )
    is_bookable = F.col("is_active") & (F.col("slot_duration_minutes") > 0)
    daily_slots = F.greatest(F.when(is_bookable, slot_count), F.lit(0)).cast("int")
    return rooms.withColumnRenamed("id", "room_id").withColumn(
        "daily_slots", daily_slots
    )


def _explode_room_days(rooms: DataFrame, date_range: DateRange) -> DataFrame:
    """Explode each room's weekly schedule into one row per ``day`` in the date range."""
    first_day, last_day, _ = date_range
    if first_day > last_day:
        raise ValueError(
            f"the range ends on {last_day}, before it starts on {first_day}"
        )
    days = F.explode(F.sequence(F.lit(first_day), F.lit(last_day)))
    return _weekly_schedules(rooms).withColumn("day", days)


def _is_open() -> Column:
    """Return whether the weekly schedule has slots on the row's ``day``."""
    is_scheduled_day = coalesce_false(
        F.array_contains("days_of_week", F.dayname("day"))
    )
    return is_scheduled_day & (F.col("daily_slots") > 0)


def _slot_seconds() -> Column:
    return F.col("slot_duration_minutes").cast("bigint") * 60


def _slot_start_fn(time_zone: str) -> Callable[[Column], Column]:
    """Return a function mapping a slot number to its start on the row's ``day``, null in a DST gap."""

    def get_slot_start(slot_no: Column) -> Column:
        local_time = utc_timestamp(
            "day", F.col("daily_start_time") + (slot_no - 1) * _slot_seconds()
        )
        return local_time_to_utc(local_time, time_zone)

    return get_slot_start


def _explode_slots(room_days: DataFrame, time_zone: str) -> DataFrame:
    """Explode each open day into one row per slot."""
    slot_no = F.col("slot_no")
    get_slot_start = _slot_start_fn(time_zone)
    later_starts = F.transform(
        F.sequence(slot_no + 1, F.col("daily_slots") + 1), get_slot_start
    )
    slot_end = F.timestamp_seconds(F.unix_seconds("slot_start") + _slot_seconds())
    if time_zone != "UTC":
        # When DST begins, the next slot or closing time may come before this slot's nominal end.
        slot_end = F.least(
            slot_end, F.coalesce(get_slot_start(slot_no + 1), F.array_min(later_starts))
        )
    return (
        room_days.withColumn("slot_no", F.explode(F.sequence(F.lit(1), "daily_slots")))
        .withColumn("slot_start", get_slot_start(slot_no))
        .filter(F.isnotnull("slot_start"))
        .withColumn("slot_end", slot_end)
    )


def _with_day_and_minute(
    df: DataFrame, time_col: ColumnOrName, time_zone: str
) -> DataFrame:
    """Add the local ``day`` and epoch ``minute`` of a timestamp column."""
    day = utc_date(to_local_time(time_col, time_zone))
    return df.withColumns({"day": day, "minute": epoch_minute(time_col)})


def _group_by_room_minute(
    df: DataFrame, time_col: ColumnOrName, date_range: DateRange
) -> GroupedData:
    """Filter rows to the date range and group them by ``room_id``, ``day`` and ``minute``."""
    in_range = F.isnotnull("room_id") & F.col("day").between(
        date_range.first_day, date_range.last_day
    )
    bucketed_df = _with_day_and_minute(df, time_col, date_range.time_zone)
    return bucketed_df.filter(in_range).groupBy("room_id", "day", "minute")


def _cancelled_slots(grouped_overrides: GroupedData) -> DataFrame:
    """Return the groups whose latest override is a cancellation."""
    latest_status = F.max_by("status", sort_key("updated_at", "airtable_id")).alias(
        "status"
    )
    return grouped_overrides.agg(latest_status).filter("status = 'cancelled'")


def _is_slot_start(time_zone: str) -> Column:
    """Return whether a scheduled slot starts in the row's ``minute``, without generating slots."""
    instant = F.timestamp_seconds(F.col("minute") * 60)
    local_time = to_local_time(instant, time_zone)
    minute_of_day = F.pmod(epoch_minute(local_time), F.lit(MINUTES_PER_DAY))
    slot_index = F.try_divide(
        minute_of_day - F.expr("daily_start_time div 60"), "slot_duration_minutes"
    )
    is_aligned = (
        (slot_index % 1 == 0) & (slot_index >= 0) & (slot_index < F.col("daily_slots"))
    )
    return (
        _is_open() & is_aligned & (local_time_to_utc(local_time, time_zone) == instant)
    )


def build_slot_grid(
    tables: Tables, rooms: DataFrame, date_range: DateRange
) -> DataFrame:
    """Build the slots of ``rooms`` with their ``slot_status``, ``bookings`` and first ``screening_id``.

    Bookings and cancellations are aggregated by minute, which bounds each room-day's collections
    at 1,500 entries.
    """
    join_keys = ["room_id", "day"]
    booking = F.struct(*named(bookings=F.count("*"), screening_id=F.min("id")))
    booked_df = (
        _group_by_room_minute(tables[SCREENINGS], "scheduled_at", date_range)
        .agg(booking.alias("booking"))
        .groupBy(*join_keys)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("minute", "booking"))).alias(
                "booked"
            )
        )
    )
    cancelled_df = (
        _cancelled_slots(
            _group_by_room_minute(slot_overrides(tables), "date_time", date_range)
        )
        .groupBy(*join_keys)
        .agg(F.collect_list("minute").alias("cancelled"))
    )
    room_days = (
        repartition_for_fanout(
            _explode_room_days(rooms, date_range).filter(_is_open()), *join_keys
        )
        .join(booked_df, join_keys, "left")
        .join(cancelled_df, join_keys, "left")
    )
    minute = epoch_minute("slot_start")
    status = (
        F.when(F.isnotnull("booking"), "booked")
        .when(F.array_contains("cancelled", minute), "cancelled")
        .otherwise("free")
    )
    return (
        _explode_slots(room_days, date_range.time_zone)
        .withColumn("booking", F.try_element_at("booked", minute))
        .withColumns(
            {
                "slot_status": status,
                "bookings": coalesce_zero("booking.bookings"),
                "screening_id": F.col("booking.screening_id"),
            }
        )
    )


def _rooms_with_vendors(tables: Tables, vendor_ids: Sequence[str]) -> DataFrame:
    """Return rooms with ``listed``: the selected vendors linked to each, or null if open to all."""
    room_vendors = collect_linked_values(
        tables[ROOMS], "vendor_links", get_master_records(tables, "vendor"), "id"
    )
    if vendor_ids:
        room_vendors = room_vendors.withColumn(
            "linked", F.array_intersect("linked", F.lit(list(vendor_ids)))
        )
    return lookup(tables[ROOMS], "id", room_vendors, by="owner_id", listed="linked")


def generate_slots(
    spark: SparkSession,
    source: str,
    *,
    first_day: date = date(2026, 1, 1),
    last_day: date = date(2026, 3, 31),
    time_zone: str = "UTC",
) -> DataFrame:
    """Expand the weekly schedules of active rooms into full slots over an inclusive date range.

    Slots never overlap: when DST begins, the slot in progress ends no later than the next one
    starts. Skipped slots leave a gap in ``slot_no``.
    """
    rooms = repartition_for_fanout(DeclaredTables(spark, source)[ROOMS], "id")
    room_days = _explode_room_days(
        rooms, DateRange(first_day, last_day, time_zone)
    ).filter(_is_open())
    return _explode_slots(room_days, time_zone).select(
        "room_id", "slot_start", "slot_end", "slot_no"
    )


def booking_grid(
    spark: SparkSession,
    source: str,
    *,
    first_day: date = date(2026, 1, 1),
    last_day: date = date(2026, 3, 31),
    time_zone: str = "UTC",
) -> DataFrame:
    """Label each slot as booked, cancelled (per its latest override) or free, in that precedence."""
    tables = DeclaredTables(spark, source)
    grid = build_slot_grid(
        tables, tables[ROOMS], DateRange(first_day, last_day, time_zone)
    )
    return grid.select(
        "room_id", "slot_start", "slot_status", "bookings", "screening_id"
    )


def visible_rooms(
    spark: SparkSession, source: str, *, vendor_ids: Sequence[str] = ()
) -> DataFrame:
    """List the rooms each vendor can access: those linked to it and those with no linked vendor."""
    tables = DeclaredTables(spark, source)
    rooms = repartition_for_fanout(_rooms_with_vendors(tables, vendor_ids), "id")
    return select_columns(
        fan_out(rooms, "listed", select_vendors(tables, vendor_ids), "vendor_id"),
        "vendor_id",
        room_id="id",
        room_name="room_name",
        access=F.when(F.isnull("listed"), "open").otherwise("exclusive"),
    )


def available_slots(
    spark: SparkSession,
    source: str,
    *,
    first_day: date = date(2026, 3, 16),
    last_day: date = date(2026, 3, 17),
    time_zone: str = "UTC",
    vendor_ids: Sequence[str] = (),
) -> DataFrame:
    """List the free slots in the rooms each vendor can access."""
    tables = DeclaredTables(spark, source)
    rooms = _rooms_with_vendors(tables, vendor_ids)
    grid = build_slot_grid(tables, rooms, DateRange(first_day, last_day, time_zone))
    free_slots = grid.filter("slot_status = 'free'").select(
        "room_id", "slot_start", "slot_end", "listed"
    )
    vendor_slots = fan_out(
        free_slots, "listed", select_vendors(tables, vendor_ids), "vendor_id"
    )
    return vendor_slots.select("vendor_id", "room_id", "slot_start", "slot_end")


def _monthly_slot_counts(rooms: DataFrame, date_range: DateRange) -> DataFrame:
    """Count the ``slots`` within the date range per room and ``month_start``."""
    daily_slots = F.col("daily_slots")
    if date_range.time_zone != "UTC":
        slot_starts = F.transform(
            F.sequence(F.lit(1), daily_slots), _slot_start_fn(date_range.time_zone)
        )
        daily_slots = F.size(F.array_compact(slot_starts))
    slot_count = F.when(_is_open(), daily_slots).otherwise(0)
    return (
        _explode_room_days(repartition_for_fanout(rooms, "id"), date_range)
        .groupBy("room_id", F.trunc("day", "month").alias("month_start"))
        .agg(F.sum(slot_count).alias("slots"))
    )


def _monthly_usage(tables: Tables, date_range: DateRange) -> DataFrame:
    """Aggregate ``screenings``, ``booked_slots`` and ``off_plan`` per room and ``month_start``."""
    is_on_schedule = _is_slot_start(date_range.time_zone)
    screening_time = F.coalesce("scheduled_at", "legacy_date")
    minute_counts = _group_by_room_minute(
        tables[SCREENINGS], screening_time, date_range
    ).count()
    return (
        balanced_join(
            minute_counts, _weekly_schedules(tables[ROOMS]), "room_id", "inner"
        )
        .groupBy("room_id", F.trunc("day", "month").alias("month_start"))
        .agg(
            F.sum("count").alias("screenings"),
            F.count_if(is_on_schedule).alias("booked_slots"),
            F.sum(F.when(~is_on_schedule, F.col("count"))).alias("off_plan"),
        )
    )


def room_utilization(
    spark: SparkSession,
    source: str,
    *,
    first_day: date = date(2025, 10, 1),
    last_day: date = date(2026, 3, 31),
    time_zone: str = "UTC",
) -> DataFrame:
    """Compare each room's scheduled slots with its bookings for each month in the date range.

    A screening is ``off_plan`` if it does not start in the first minute of a slot. Slots are counted
    and matched arithmetically from the weekly schedule, without being exploded into rows.
    """
    tables = DeclaredTables(spark, source)
    date_range = DateRange(first_day, last_day, time_zone)
    return (
        _monthly_slot_counts(tables[ROOMS], date_range)
        .join(_monthly_usage(tables, date_range), ["room_id", "month_start"], "left")
        .fillna(0)
        .withColumn("utilization", F.try_divide("booked_slots", "slots"))
    )


def room_hours_breaches(
    spark: SparkSession, source: str, *, time_zone: str = "Europe/London"
) -> DataFrame:
    """List screenings of any status booked while the room is closed, which booking does not prevent.

    ``breach`` is the first that applies of ``inactive_room``, ``off_plan`` (no slot starts in that
    minute) and ``cancelled_slot``. Screenings without a room or a time are skipped.
    """
    tables = DeclaredTables(spark, source)
    screening_time = F.coalesce("scheduled_at", "legacy_date")
    booked_df = select_columns(
        tables[SCREENINGS], "room_id", screening_id="id", time=screening_time
    ).dropna()
    minute = epoch_minute("date_time").alias("minute")
    cancelled_df = _cancelled_slots(slot_overrides(tables).groupBy("room_id", minute))
    joined_df = (
        _with_day_and_minute(booked_df, "time", time_zone)
        .transform(balanced_join, _weekly_schedules(tables[ROOMS]), "room_id", "inner")
        .transform(balanced_join, cancelled_df, ["room_id", "minute"])
    )
    breach = (
        F.when(~coalesce_false("is_active"), "inactive_room")
        .when(~_is_slot_start(time_zone), "off_plan")
        .when(F.isnotnull("status"), "cancelled_slot")
    )
    local_time = to_local_time("time", time_zone)
    return select_columns(
        joined_df,
        "screening_id",
        "room_id",
        local_time=F.substring_index(format_utc_timestamp(local_time), ":", 2),
        utc_offset_minutes=(epoch_minute(local_time) - F.col("minute")).cast("int"),
        breach=breach,
    ).filter("breach IS NOT NULL")
