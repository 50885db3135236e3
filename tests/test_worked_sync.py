"""Test change feed jobs against hand-computed results. Valid and malformed payloads are synthetic."""

import json

import pytest

from hireloom.functions.times import DEFAULT_RUN_TIME
from hireloom.jobs.migration.reshaping import pack_screening_reports
from hireloom.jobs.sync.feeds import PROFILE_FEED, SCREENING_FEED
from hireloom.jobs.sync.loading import load_profile_changes
from hireloom.jobs.sync.monitoring import (
    application_status_history,
    reconcile_profiles,
    sync_feed_health,
)
from hireloom.jobs.sync.upserts import (
    quarantine_table_name,
    sync_upsert_openings,
    sync_upsert_profiles,
    sync_upsert_screenings,
)
from hireloom.model.tables import (
    APPLICATIONS,
    OPENINGS,
    PROFILES,
    SCREENINGS,
    SLOT_OVERRIDES,
)
from hireloom.streaming.upserts import stream_application_upserts, stream_slot_overrides
from tests.support import assert_rows, at, collect_by_key, make_keyed_row, sorted_values

D1, D2, D3, D4 = (at(f"2026-01-0{day}") for day in range(1, 5))
NINE = at("2026-03-16T09:00")
TEN = at("2026-03-16T10:00")


def make_json_injection(**fields):
    """Return a string that is valid JSON only when embedded in an array inside an object."""
    return json.dumps(fields) + '],"z":[1'


def feed(table, *versions):
    """Build change rows from (airtable_id, modified_at, payload) tuples, with IDs starting at 1."""
    return [
        {
            "change_id": change_id,
            "source_table": table,
            "airtable_id": airtable_id,
            "modified_at": modified_at,
        }
        | {
            "received_at": D4,
            "payload": payload if isinstance(payload, str) else json.dumps(payload),
        }
        for change_id, (airtable_id, modified_at, payload) in enumerate(
            versions, start=1
        )
    ]


@pytest.fixture
def applications(build):
    changes = feed(
        APPLICATIONS,
        ("La1", D3, {"status": "Lost"}),
        ("La1", D3, {"status": " Won ", "profile_link": "Lp", "vendor_link": "Llost"}),
        ("La1", D1, {"status": "hold"}),
        ("La2", D2, {"status": "Tied"}),
        ("La3", D1, {"status": " "}),
        ("Lnew", D1, {"opening_link": "Lo"}),
        ("La2", D4, make_json_injection(status="Forged")),
        ("La1", D2, {"status": "HOLD "}),
    )
    existing_fields = {"status": "Old", "vendor_id": "v"}
    return build(
        applications_id=[
            make_keyed_row(key, **existing_fields, updated_at=D2)
            for key in ("a1", "a2")
        ]
        + [make_keyed_row("a3", **existing_fields)],
        profiles_database=[make_keyed_row("p")],
        openings=[make_keyed_row("o")],
        sync_changes=[*changes, changes[1]],
    )


def test_stream_application_upserts(run, applications):
    assert_rows(
        run(stream_application_upserts, applications).result,
        ("La1", "a1", "Won", "p", None, None, D3, 2),
        ("La2", "a2", "Old", None, None, "v", D2, None),
        ("La3", "a3", " ", None, None, None, D1, 5),
        ("Lnew", None, None, None, "o", None, D1, 6),
    )


def test_application_status_history(spark, applications):
    assert_rows(
        application_status_history(spark, applications),
        ("La1", 1, "hold", D1, D3, 2),
        ("La1", 2, "won", D3, None, 1),
        ("La2", 1, "tied", D2, None, 1),
        ("La3", 1, None, D1, None, 1),
        ("Lnew", 1, None, D1, None, 1),
    )


def test_sync_feed_health(spark, applications):
    expected = (APPLICATIONS, D4.date(), 9, 8, 1, 5, 2, 3 * 86_400)
    assert_rows(sync_feed_health(spark, applications), expected)


def test_invalid_timestamp_or_unknown_room_does_not_release_slot(run, build):
    booking = {
        "status": "Booked",
        "scheduled_at": NINE,
        "room_id": "r",
        "updated_at": D1,
    }
    reschedule_payload = {
        "status": "Moved",
        "scheduled_at": "2026-03-16T10:00:00Z",
        "room_link": "Lr",
    }
    source = build(
        rooms=[make_keyed_row("r")],
        screenings=[
            make_keyed_row(key, **booking)
            for key in ("vague", "astray", "moved", "dropped")
        ],
        sync_changes=feed(
            SCREENINGS,
            ("Lvague", D2, reschedule_payload | {"scheduled_at": "tbd"}),
            ("Lastray", D2, reschedule_payload | {"room_link": "Llost"}),
            ("Lmoved", D2, reschedule_payload),
            (
                "Lmoved",
                D3,
                reschedule_payload | {"scheduled_at": "2026-02-30T10:00:00Z"},
            ),
            ("Ldropped", D2, {"status": "Cancelled"}),
        ),
    )
    sync_run = run(sync_upsert_screenings, source)
    assert_rows(
        sync_run.result.drop("airtable_id", "created_at"),
        ("kept", "vague", "Booked", NINE, "r", D1),
        ("kept", "astray", "Booked", NINE, "r", D1),
        ("updated", "moved", "Moved", TEN, "r", D2),
        ("updated", "dropped", "Cancelled", None, None, D2),
    )
    reasons = collect_by_key(
        sync_run.after[quarantine_table_name(SCREENING_FEED)], "change_id", "reason"
    )
    assert reasons == {
        1: "invalid_scheduled_at",
        2: "invalid_room_link",
        4: "invalid_scheduled_at",
    }


def test_only_explicit_no_clears_opening_exclusivity(run, build):
    keys = ("silent", "nulled", "mistyped", "opened", "outdated")
    source = build(
        openings=[
            make_keyed_row(key, status="Old", is_exclusive=True, updated_at=D2)
            for key in keys
        ],
        sync_changes=feed(
            OPENINGS,
            ("Lsilent", D3, {"status": "New"}),
            ("Lnulled", D3, {"status": "New", "is_exclusive": None}),
            ("Lmistyped", D3, {"status": "New", "is_exclusive": "nope"}),
            ("Lopened", D3, {"is_exclusive": "No"}),
            ("Lopened", D4, {"status": "New"}),
            ("Loutdated", D1, {"is_exclusive": "No"}),
            ("Loutdated", D3, {"status": "New"}),
            ("Lfresh", D1, {"is_exclusive": "Yes"}),
            ("Lfresh", D2, {"status": "New"}),
        ),
    )
    assert_rows(
        run(sync_upsert_openings, source).result.drop("stored_id", "created_at"),
        ("Lsilent", "updated", "New", True, D3),
        ("Lnulled", "updated", "New", True, D3),
        ("Lmistyped", "kept", "Old", True, D2),
        ("Lopened", "updated", "New", False, D4),
        ("Loutdated", "updated", "New", True, D3),
        ("Lfresh", "inserted", "New", True, D2),
    )


def test_stream_slot_overrides(run, build):
    existing_fields = {"date_time": NINE, "status": "cancelled", "updated_at": D2}
    payload = {
        "room_link": "Lr",
        "date_time": "2026-03-16T10:00:00Z",
        "status": "reopened",
    }
    source = build(
        rooms=[
            make_keyed_row(
                "r",
                slot_overrides=[
                    {"airtable_id": x, **existing_fields} for x in ("x1", "x2")
                ],
            )
        ],
        sync_changes=feed(
            SLOT_OVERRIDES,
            ("x1", D4, payload),
            ("x2", D2, payload),
            ("x2", D3, payload | {"status": "Reopened"}),
            ("x3", D1, {"status": "cancelled"}),
            ("x4", D1, payload | {"room_link": "Llost"}),
            ("x1", D3, payload | {"status": "cancelled"}),
        ),
    )
    assert_rows(
        run(stream_slot_overrides, source).result,
        ("x1", "updated", "r", TEN, "reopened", DEFAULT_RUN_TIME),
        ("x2", "kept", "r", NINE, "cancelled", D2),
        ("x3", "inserted", None, None, "cancelled", DEFAULT_RUN_TIME),
    )


def test_reconcile_profiles(spark, build):
    latest_payload = {
        "candidate_name": "IRA",
        "notice_period": 30,
        "opening_links": ["Lo1", "Lz"],
    }
    source = build(
        profiles_database=[make_keyed_row("p", candidate_id="C1", candidate_name="Ira")]
        + [make_keyed_row("same"), make_keyed_row("unsent")],
        openings=[make_keyed_row("o1"), make_keyed_row("o2")],
        applications_id=[
            make_keyed_row(
                f"a{i}", profiles_database_id=profile_id, openings_id=opening_id
            )
            for i, (profile_id, opening_id) in enumerate(
                [
                    ("p", "o1"),
                    ("p", "o2"),
                    ("p", "lost"),
                    ("same", "o1"),
                    ("same", "o1"),
                ]
            )
        ],
        sync_changes=feed(
            PROFILES,
            ("Lp", D2, {"candidate_id": "C1"}),
            ("Lp", D2, latest_payload),
            ("Lsame", D1, {"opening_links": ["Lo1", None, "Lo1"]}),
            ("Lunsent", D1, make_json_injection()),
            ("Lnew", D1, {}),
        ),
    )
    assert_rows(
        reconcile_profiles(spark, source),
        ("Lp", "candidate_id", "null_upstream", None, "C1"),
        ("Lp", "candidate_name", "changed", "IRA", "Ira"),
        ("Lp", "notice_period", "null_stored", "30", None),
        ("Lp", "opening_links", "elements", "Lz", "Lo2"),
        ("Lsame", "opening_links", "repeats_only", "", ""),
        ("Lunsent", "*", "only_stored", None, None),
        ("Lnew", "*", "only_upstream", None, None),
    )


def test_json_injection_is_treated_as_invalid_json(spark, run, build):
    source = build(
        profiles_database=[make_keyed_row("p", candidate_name="Good")],
        screenings=[make_keyed_row("s", question_wise_assessment='1],"z":[2')],
        sync_changes=feed(
            PROFILES, ("Lp", D1, make_json_injection(candidate_name="Bad"))
        ),
    )
    loaded_df = run(load_profile_changes, source).result
    assert_rows(loaded_df.select("candidate_name", "errors"), (None, ["payload"]))
    synced_tables = run(sync_upsert_profiles, source).after
    assert sorted_values(synced_tables[PROFILES], "candidate_name") == ["Good"]
    assert sorted_values(
        synced_tables[quarantine_table_name(PROFILE_FEED)], "change_id"
    ) == [1]
    (report,) = sorted_values(pack_screening_reports(spark, source), "report_json")
    assert json.loads(report) == {"question_wise_assessment": '1],"z":[2'}
