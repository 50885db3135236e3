"""Test that batch admission of bookings and submissions matches sequential processing."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from hireloom.jobs.booking.requests import admit_bookings
from hireloom.jobs.booking.slots import generate_slots
from hireloom.jobs.booking.submissions import INVALID_SUBMISSIONS, admit_submissions
from hireloom.model.tables import APPLICATIONS, INITIAL_STATUS, PROFILES, SCREENINGS
from tests import one_by_one
from tests.support import (
    assert_same_rows,
    assert_unchanged,
    at,
    collect_by_key,
    make_keyed_row,
    records,
    sorted_values,
)


def booking(number, room_id, time, slot_key):
    """Build the booking fields for application and candidate ``number``."""
    return {
        "application_id": f"a{number}",
        "candidate_id": f"p{number}",
        "vendor_id": "v",
        "room_id": room_id,
        "scheduled_at": at(f"2026-01-05T{time}"),
        "slot_key": slot_key,
    }


def get_added_rows(job_run, table):
    """Return the rows a job inserted into a table, asserting that existing rows are unchanged."""
    before = job_run.before[table]
    after = job_run.after[table]
    assert_same_rows(after.join(before, "id", "left_semi"), before)
    return after.join(before, "id", "left_anti")


def test_rejected_requests_reserve_no_slot_and_dedup_precedes_conflict_check(
    run, build
):
    cases = [
        (booking(1, "r2", "09:00:50", "k9"), "DEDUPED"),
        (booking(2, "r1", "09:00:59", "k2"), "SLOT_TAKEN"),
        (booking(2, "r1", "09:01:00", "k2"), "CREATED"),
        (booking(3, "r2", "10:00:00", "k2"), "SLOT_TAKEN"),
        (booking(3, "r2", "10:00:00", "k3"), "CREATED"),
        (booking(3, "r1", "10:00:30", "k1"), "DEDUPED"),
        (booking(4, "r1", "11:00:00", " "), "MISSING_REQUIRED_BOOKING_REFS"),
        (booking(5, "lost", "11:00:00", "k4"), "CANDIDATE_NOT_FOUND"),
        (booking(4, "unsynced", "11:00:00", "k4"), "ROOM_NOT_FOUND"),
        (booking(0, "r1", "11:00:00", "k4"), "FK_VIOLATION"),
        (booking(4, "r1", "11:00:00", "k4"), "CREATED"),
    ]
    source = build(
        booking_requests=[
            {"request_id": request_id, "requested_at": at("2026-01-01"), **fields}
            for request_id, (fields, _) in enumerate(cases)
        ],
        screenings=[
            make_keyed_row(
                "s", status="Cancelled", **booking(1, "r1", "09:00:10", "k1")
            )
        ],
        profiles_database=[
            make_keyed_row(f"p{n}", candidate_id=None if n == 5 else "C")
            for n in range(6)
        ],
        applications_id=[make_keyed_row(f"a{n}") for n in range(1, 6)],
        rooms=[make_keyed_row("r1"), make_keyed_row("r2"), {"id": "unsynced"}],
        master_records=[make_keyed_row("v", kind="vendor")],
    )
    outcomes = records(run(admit_bookings, source).result.orderBy("request_id"))

    assert [row["outcome"] for row in outcomes] == [outcome for _, outcome in cases]
    duplicate = [
        outcomes[0][name]
        for name in ("screening_id", "scheduled_at", "room_airtable_id")
    ]
    assert duplicate == ["s", at("2026-01-05T09:00:10"), "Lr2"]
    assert outcomes[5]["screening_id"] == outcomes[4]["screening_id"]


def test_bookings_match_sequential_simulation(run, database):
    existing_id = F.when(F.isnull("created_by"), F.col("screening_id"))
    outcomes = run(admit_bookings, database).result.withColumn(
        "screening_id", existing_id
    )
    assert_same_rows(outcomes, one_by_one.simulate_bookings(database))


def test_bookings_insert_one_screening_per_created_request_and_are_idempotent(
    run, messy
):
    first_run = run(admit_bookings, messy)
    created = collect_by_key(
        first_run.result.filter("outcome = 'CREATED'"), "screening_id", "scheduled_at"
    )
    assert created
    assert (
        collect_by_key(get_added_rows(first_run, SCREENINGS), "id", "scheduled_at")
        == created
    )
    assert_unchanged(run(admit_bookings, first_run.target), SCREENINGS)


def test_submissions_match_sequential_simulation(run, database):
    assert_same_rows(
        run(admit_submissions, database).result,
        one_by_one.simulate_vendor_intake(database),
    )


def test_submissions_insert_linked_rows_and_are_idempotent(run, messy):
    first_run = run(admit_submissions, messy)
    counts = collect_by_key(
        first_run.result.groupBy("outcome").count(), "outcome", "count"
    )
    applications = get_added_rows(first_run, APPLICATIONS)
    new_application_count = counts["NEW_PROFILE"] + counts["NEW_APPLICATION"]
    assert get_added_rows(first_run, PROFILES).count() == counts["NEW_PROFILE"]
    assert (
        sorted_values(applications, "status")
        == [INITIAL_STATUS] * new_application_count
    )
    profiles = collect_by_key(first_run.after[PROFILES], "airtable_id", "id")
    assert set(sorted_values(applications, "profiles_database_id")) <= set(
        profiles.values()
    )
    assert first_run.after[INVALID_SUBMISSIONS].count() == counts["INVALID"]
    assert_unchanged(run(admit_submissions, first_run.target), PROFILES, APPLICATIONS)


def test_generates_only_full_slots_within_date_range(spark, build):
    schedule = {"is_active": True, "days_of_week": ["Mon"], "slot_duration_minutes": 30}
    source = build(
        rooms=[
            make_keyed_row(
                "long", daily_start_time=32_400, daily_end_time=36_900, **schedule
            ),
            make_keyed_row(
                "short", daily_start_time=32_400, daily_end_time=33_600, **schedule
            ),
        ]
    )
    monday = date(2027, 2, 1)
    sunday = date(2027, 2, 7)
    slots = generate_slots(spark, source, first_day=monday, last_day=sunday)
    assert sorted_values(slots, "slot_start") == [
        at("2027-02-01T09:00"),
        at("2027-02-01T09:30"),
    ]
    with pytest.raises(ValueError, match="before it starts"):
        generate_slots(spark, source, first_day=sunday, last_day=monday)
