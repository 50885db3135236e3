"""Room hours follow local wall-clock time, including across DST transitions."""

from datetime import UTC, date, datetime, timedelta
from itertools import pairwise
from zoneinfo import ZoneInfo

import pytest

from hireloom.jobs.booking import slots
from tests.support import assert_rows, at, collect_by_key, make_keyed_row, records

SPRING = date(2026, 3, 29)
AUTUMN = date(2025, 10, 26)
# Sundays with a DST transition: one-hour shifts, a half-hour shift, and a shift at midnight.
DST_TRANSITIONS = [
    ("Europe/London", SPRING),
    ("Europe/London", AUTUMN),
    ("Australia/Lord_Howe", date(2026, 4, 5)),
    ("America/Santiago", date(2025, 9, 7)),
]


def room(name, start_hour, end_hour, slot_minutes, **overrides):
    hours = {
        "daily_start_time": int(start_hour * 3600),
        "daily_end_time": int(end_hour * 3600),
    }
    schedule = {
        "slot_duration_minutes": slot_minutes,
        "days_of_week": ["Sun"],
        "is_active": True,
    }
    return make_keyed_row(name, **hours | schedule | overrides)


def screening(name, room_id, scheduled_at):
    return make_keyed_row(name, room_id=room_id, scheduled_at=scheduled_at)


def test_dst_gap_skips_slots_and_overlap_does_not_duplicate_them(spark, build):
    source = build(rooms=[room("r", 0.5, 3.5, 45)])

    def get_utc_slots(day):
        slots_df = slots.generate_slots(
            spark, source, first_day=day, last_day=day, time_zone="Europe/London"
        )
        times = collect_by_key(slots_df, "slot_no", "slot_start", "slot_end")
        return {
            n: "-".join(f"{t.astimezone(UTC):%H:%M}" for t in bounds)
            for n, bounds in times.items()
        }

    assert get_utc_slots(SPRING) == {
        1: "00:30-01:00",
        3: "01:00-01:45",
        4: "01:45-02:30",
    }
    expected_autumn = {
        1: "23:30-00:15",
        2: "00:15-01:00",
        3: "02:00-02:45",
        4: "02:45-03:30",
    }
    assert get_utc_slots(AUTUMN) == expected_autumn


@pytest.mark.parametrize(("zone", "day"), DST_TRANSITIONS)
def test_slots_bookings_and_breaches_match_zoneinfo_reference(spark, build, zone, day):
    instants = [
        at(str(day)) + timedelta(minutes=offset) for offset in range(-900, 2400, 5)
    ]
    first_seen = {}
    for instant in instants:
        first_seen.setdefault(
            instant.astimezone(ZoneInfo(zone)).replace(tzinfo=None), instant
        )
    midnight = datetime.fromordinal(day.toordinal())
    schedule = (midnight + timedelta(minutes=minutes) for minutes in range(0, 1440, 20))
    starts = [
        first_seen[local_time] for local_time in schedule if local_time in first_seen
    ]
    bookings = [
        screening(str(instant), "r", instant + timedelta(seconds=59))
        for instant in instants
    ]
    source = build(rooms=[room("r", 0, 24, 20)], screenings=bookings)

    period = {"first_day": day, "last_day": day, "time_zone": zone}
    ends = collect_by_key(
        slots.generate_slots(spark, source, **period), "slot_start", "slot_end"
    )
    assert sorted(ends) == starts and all(
        ends[prev] <= curr for prev, curr in pairwise(starts)
    )
    grid = collect_by_key(
        slots.booking_grid(spark, source, **period), "slot_start", "screening_id"
    )
    assert grid == {start: str(start) for start in starts}
    breaches_df = slots.room_hours_breaches(spark, source, time_zone=zone)
    assert collect_by_key(
        breaches_df, "screening_id", "local_time", "utc_offset_minutes", "breach"
    ) == {
        str(instant): (
            f"{local:%F %R}",
            local.utcoffset().total_seconds() / 60,
            "off_plan",
        )
        for instant in set(instants) - set(starts)
        for local in [instant.astimezone(ZoneInfo(zone))]
    }
    (utilization,) = records(slots.room_utilization(spark, source, **period))
    assert utilization["slots"] == utilization["booked_slots"] == len(starts)


def test_reports_first_matching_breach_type(spark, build):
    nine_am = at("2026-03-29T08:00")
    ten_am = at("2026-03-29T09:00")

    def make_override(name, time, status, updated_at=None):
        return {
            "airtable_id": name,
            "date_time": time,
            "status": status,
            "updated_at": updated_at,
        }

    overrides = [
        make_override("x1", nine_am, "reopened"),
        make_override("x2", nine_am, "cancelled"),
    ]
    overrides += [
        make_override("x3", ten_am, "reopened", nine_am),
        make_override("x4", ten_am, "cancelled"),
    ]
    source = build(
        rooms=[
            room("r", 9, 11.5, 60, slot_overrides=overrides),
            room("shut", 9, 11, 60, is_active=None),
            room("endless", 9, 11, 0),
        ],
        screenings=[
            screening("cancelled", "r", None) | {"legacy_date": nine_am},
            screening("reopened", "r", ten_am),
            screening("too late", "r", at("2026-03-29T10:00")),
            *(screening(name, name, ten_am) for name in ("shut", "endless", "lost")),
            screening("untimed", "shut", None),
        ],
    )
    assert_rows(
        slots.room_hours_breaches(spark, source),
        ("cancelled", "r", "2026-03-29 09:00", 60, "cancelled_slot"),
        ("too late", "r", "2026-03-29 11:00", 60, "off_plan"),
        ("shut", "shut", "2026-03-29 10:00", 60, "inactive_room"),
        ("endless", "endless", "2026-03-29 10:00", 60, "off_plan"),
    )
