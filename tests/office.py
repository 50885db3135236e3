"""A synthetic test database small enough to compute every expected result by hand.

A row's upstream ID is its ID prefixed with "L". The key "lost" marks a dangling foreign key.
"""

from __future__ import annotations

from decimal import Decimal

from tests.support import at, make_keyed_row

JANUARY = at("2026-01-31T23:59:59.999999")
FEBRUARY = at("2026-02-01")
MONDAY_NINE = at("2026-03-16T09:00:30")


def _master(row_id, kind, name, **values):
    return make_keyed_row(row_id, kind=kind, name=name) | values


def _applied(row_id, profile_id, opening_id, vendor_id, status, created_at, **values):
    foreign_keys = {
        "profiles_database_id": profile_id,
        "openings_id": opening_id,
        "vendor_id": vendor_id,
    }
    return make_keyed_row(
        row_id, **foreign_keys, status=status, created_at=created_at, **values
    )


def _screening(row_id, application_id, candidate_id, scheduled_at, **values):
    foreign_keys = {
        "application_id": application_id,
        "candidate_id": candidate_id,
        "room_id": "r1",
    }
    return make_keyed_row(row_id, **foreign_keys, scheduled_at=scheduled_at, **values)


def _room(row_id, name, weekday, open_minutes, **values):
    hours = {
        "daily_start_time": 9 * 3600,
        "daily_end_time": 9 * 3600 + 60 * open_minutes,
    }
    schedule = {
        "days_of_week": [weekday],
        "slot_duration_minutes": 30,
        "is_active": True,
    }
    return make_keyed_row(row_id, room_name=name, **hours, **schedule) | values


def _override(link, time, status, updated_at):
    slot_time = at(f"2026-03-17T{time}")
    return {
        "airtable_id": link,
        "date_time": slot_time,
        "status": status,
        "updated_at": updated_at,
    }


def _rating(
    row_id,
    profile_link,
    application_link,
    skill_id,
    rating=None,
    justification=None,
    **values,
):
    foreign_keys = {
        "candidate_id": profile_link,
        "application_id": application_link,
        "skill_id": skill_id,
    }
    assessment = {
        "overall_rating": rating,
        "skills_violation_justification": justification,
    }
    return {"id": row_id, **foreign_keys, **assessment, **values}


TABLES = {
    "master_records": [
        _master("v1", "vendor", "Acme", status=" Active ", poc_mail_id="a@example.com"),
        _master("v2", "vendor", "Bolt", status="Inactive"),
        _master("loc1", "location", "Pune"),
        _master("loc2", "location", "agra"),
        _master("loc3", "location", "Pune"),
        _master("loc4", "location", " "),
        _master("loc5", "location", "Goa", airtable_id=None),
        _master("sc1", "screener", "Ana", status="Active"),
        _master("sc2", "screener", "ana", status="ACTIVE"),
        _master("sc3", "screener", "Lsc1", status="Active\t"),
        _master("u1", "user", "zed", parent_id="sc1", category="admin"),
        _master("u2", "user", "zed", parent_id="sc1", category="admin"),
        _master("u3", "user", None, parent_id="sc1"),
        _master("u4", "user", "solo"),
        _master("c1", "client", "Corp"),
        _master(
            "d1", "department", "Data", document_ids=["doc1", None, "lost", "doc1"]
        ),
        _master("doc1", "document", "Passport"),
        _master("k1", "skill", "SQL"),
        _master("k2", "skill", "Go"),
    ],
    "openings": [
        make_keyed_row(
            "o1",
            opening_id=10,
            job_title="Analyst",
            status="Open",
            sync_status="synced",
        )
        | {"client_id": "c1", "client_department_id": "d1", "is_exclusive": True}
        | {"vendor_links": ["Lv1", "Lv1", "Llost"]}
        | {"location_links": ["Lloc1", "Lloc3", "Lloc2", None]}
        | {"required_skills": [("k2", 1), ("k1", 2), ("lost", 3), (None, 4)]},
        make_keyed_row("o2", opening_id=9, client_id="v1", client_department_id="lost")
        | {"vendor_links": ["Lv1"], "sync_status": "SYNCED"},
        make_keyed_row(
            "o3", opening_id=10, job_title="Boss", status="Open", client_id="c1"
        )
        | {"is_exclusive": True},
    ],
    "profiles_database": [
        make_keyed_row(
            "p1",
            candidate_id="C1",
            candidate_name="Ira",
            location_id="loc1",
            vendors_id="v1",
        )
        | {
            "candidate_contact": "98-76.0",
            "created_at": FEBRUARY,
            "communication_rating": 6,
        }
        | {"candidate_type": "", "screening_report": "fine", "sync_status": ""},
        make_keyed_row("p2", candidate_id="C1", vendors_id="lost", vendor_id="v2")
        | {"candidate_contact": "9876", "confidence_rating": 5, "edited_psr": ""},
        make_keyed_row("p3", candidate_id="c1", candidate_name="Uma", vendor_id="v2")
        | {"candidate_contact": "09876", "created_at": JANUARY},
        make_keyed_row("p4", candidate_id="C1", candidate_name="Old", vendors_id="v2")
        | {"candidate_contact": "n/a"},
    ],
    "applications_id": [
        _applied("a1", "p1", "o1", "v1", "New", FEBRUARY, transcript="talk")
        | {"compliance_violations": " late ", "compliance_violations_remarks": " "}
        | {"form_filled_by": "ANA", "form_filled_by_id": "sc2"},
        _applied("a2", "p1", "o1", "v1", " SELECTED ", JANUARY, candidate_type="bench")
        | {"client_l2_screening_at": FEBRUARY},
        _applied(
            "a3", "p1", "o2", "v2", None, None, compliance_violations_remarks="see file"
        ),
        _applied("a4", "p2", "lost", "v1", "New", FEBRUARY, compliance_violations="  "),
        _applied("a5", None, "o1", None, "", None, form_filled_by=" Ana"),
        _applied("a6", "p3", "o1", "v2", "New", FEBRUARY),
    ],
    "screenings": [
        _screening("s1", "a1", "p1", MONDAY_NINE, vendor_id="v2", screener_id="sc1")
        | {
            "status": " Completed",
            "slot_key": "",
            "event_id": "e",
            "meeting_link": "m1",
        }
        | {"interview_breadth_rating": Decimal(2), "candidate_name": " IRA"},
        _screening(
            "s2", "a1", "p2", MONDAY_NINE, vendor_id="v1", screener_assigned="ana"
        )
        | {"status": "pending", "slot_key": "", "event_id": "E", "slotkey": " "}
        | {
            "interview_breadth_rating": Decimal(3),
            "interview_depth_rating": Decimal(4),
        },
        _screening("s3", "a4", "lost", None, legacy_date=at("2026-03-16T09:30"))
        | {"screener_assigned": "Lsc1", "slotkey": "old"},
        _screening("s4", "lost", None, at("2026-03-16T09:10"), legacy_date=JANUARY)
        | {"screener_id": "v1", "screener_assigned": "Ana", "vendor_id": "lost"},
    ],
    "rooms": [
        _room("r1", "Blue", "Mon", 70, vendor_links=["Lv2", None]),
        _room("r2", "Red", "Tue", 90, vendor_links=["Llost"])
        | {
            "slot_overrides": [
                _override("x1", "09:00", "reopened", FEBRUARY),
                _override("x2", "09:00", "cancelled", None),
                _override("x3", "09:30", "reopened", JANUARY),
                _override("x4", "09:30", "cancelled", JANUARY),
            ]
        },
        _room("r3", "Off", "Mon", 60, is_active=False, vendor_links=[]),
    ],
    "screener_assignments": [
        {"screener_id": "sc1", "application_id": "a1", "role": "screener"},
        {"screener_id": "sc1", "application_id": "a1", "role": "form_filler"},
        {"screener_id": "sc2", "application_id": "lost", "role": "Boss"},
    ],
    "candidate_skill_map": [
        _rating(1, "Lp1", "La1", "k1", 4, " copied ", self_rating=7),
        _rating(2, "Lp1", None, "k2", 0, "no application", self_rating=11),
        _rating(3, "Lp3", "Llost", "k1", 2),
        _rating(4, "Lp3", "La6", "k2", 2, " "),
        _rating(5, "Lp4", "La5", "lost", None, "odd"),
        _rating(6, "Lp4", None, "k1"),
    ],
    "assessment_sessions": [
        {"id": "t1", "opening_id": 10, "candidate_id": "x"},
        {"id": "t2", "opening_id": 77, "candidate_id": "x", "status": "Done"},
    ],
}
