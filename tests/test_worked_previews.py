"""Test booking and assignment previews and the sign-in flag against hand-computed results."""

from hireloom.jobs.booking.requests import precheck_booking_requests
from hireloom.jobs.duplicates.applications import repoint_screener_assignments
from hireloom.jobs.migration.reshaping import SIGN_IN_FLAG, add_vendor_sign_in_flag
from hireloom.model.tables import INITIAL_STATUS, MASTERS
from tests.support import assert_rows, at, collect_by_key, make_keyed_row

NINE = at("2026-01-05T09:00")
TEN = at("2026-01-05T10:00")


def test_requests_are_checked_independently_against_existing_screenings(spark, build):
    booking = {
        "candidate_id": "p",
        "application_id": "a",
        "vendor_id": "v",
        "room_id": "r",
    }
    booking |= {"scheduled_at": NINE, "slot_key": "taken"}
    free_slot = {"scheduled_at": TEN, "slot_key": "free"}
    request_overrides = [
        {"scheduled_at": at("2026-01-05T09:00:59")},
        {"application_id": "b", "slot_key": "free"},
        free_slot,
        free_slot,
        free_slot | {"slot_key": " "},
        free_slot | {"candidate_id": "lost", "room_id": "lost"},
        free_slot | {"room_id": "lost"},
    ]
    source = build(
        profiles_database=[make_keyed_row("p", candidate_id="CD1")],
        rooms=[make_keyed_row("r")],
        screenings=[
            make_keyed_row("dated", created_at=NINE, **booking),
            make_keyed_row("undated", **booking),
        ],
        booking_requests=[
            booking | fields | {"request_id": i}
            for i, fields in enumerate(request_overrides)
        ],
    )
    assert_rows(
        precheck_booking_requests(spark, source),
        (0, None, "undated", True, True),
        (1, None, None, False, True),
        (2, None, None, False, False),
        (3, None, None, False, False),
        (4, "MISSING_REQUIRED_BOOKING_REFS", None, False, False),
        (5, "CANDIDATE_NOT_FOUND", None, False, False),
        (6, "ROOM_NOT_FOUND", None, False, False),
    )


def test_assignments_are_repointed_to_surviving_application_and_deduplicated(
    spark, build
):
    duplicate_key = {"profiles_database_id": "p", "openings_id": "o", "vendor_id": "v"}
    columns = ("screener_id", "application_id", "role", "assigned_at")
    assignments = [
        ("m", "active", "screener", TEN),
        ("m", "idle", "screener", NINE),
        ("m", "idle", "form_filler", None),
        ("m", "lost", "screener", TEN),
    ]
    source = build(
        applications_id=[
            make_keyed_row("active", **duplicate_key),
            make_keyed_row("idle", status=INITIAL_STATUS, **duplicate_key),
        ],
        screener_assignments=[
            dict(zip(columns, row, strict=True)) for row in assignments
        ],
    )
    assert_rows(
        repoint_screener_assignments(spark, source),
        ("m", "active", "screener", NINE, 2, 1),
        ("m", "active", "form_filler", None, 1, 1),
        ("m", "lost", "screener", TEN, 1, 0),
    )


def test_only_vendors_get_the_sign_in_flag(run, build):
    source = build(
        master_records=[
            make_keyed_row("v", kind="vendor", name="V"),
            make_keyed_row("u", kind="user"),
        ]
    )
    migration_run = run(add_vendor_sign_in_flag, source)
    assert_rows(migration_run.result, ("v", "V", False))
    assert collect_by_key(migration_run.after[MASTERS], "id", SIGN_IN_FLAG) == {
        "v": False,
        "u": None,
    }
