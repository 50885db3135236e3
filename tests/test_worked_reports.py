"""Test feeds and reports against hand-computed results for the office database."""

from datetime import date

from hireloom.jobs.booking.slots import available_slots, room_utilization, visible_rooms
from hireloom.jobs.reports.candidates import (
    application_list,
    application_violations,
    candidate_profiles,
)
from hireloom.jobs.reports.openings import opening_catalog, visible_openings
from hireloom.jobs.reports.screeners import (
    lookup_lists,
    screener_directory,
    screener_workload,
)
from hireloom.jobs.reports.screenings import screening_list, screening_opening
from hireloom.jobs.reports.vendors import (
    candidates_by_vendor,
    recruiting_dashboard,
    vendor_funnel,
    vendor_meetings,
)
from hireloom.jobs.skills.matching import shortlist_applicants
from tests.office import FEBRUARY, JANUARY, MONDAY_NINE
from tests.support import assert_rows, at


def test_candidate_profiles(on_office):
    null_vendor = (None, None, None)
    empty_arrays = ([], [], [])
    assert_rows(
        on_office(candidate_profiles).drop("notice_period", "cv_link"),
        ("p1", "C1", "Ira", "Pune", "Acme", "Lv1", "a@example.com")
        + ([9, 10], ["10-Analyst"], ["Passport"]),
        ("p2", "C1", None, None, *null_vendor, *empty_arrays),
        ("p3", "c1", "Uma", None, *null_vendor, [10], ["10-Analyst"], ["Passport"]),
        ("p4", "C1", "Old", None, "Bolt", "Lv2", None, *empty_arrays),
    )


def test_application_list(on_office):
    assert_rows(
        on_office(application_list).drop("notice_period"),
        ("a1", "New", FEBRUARY, "C1", "Ira", "Pune", 10, "Analyst"),
        ("a2", " SELECTED ", JANUARY, "C1", "Ira", "Pune", 10, "Analyst"),
        ("a3", None, None, "C1", "Ira", "Pune", 9, None),
        ("a4", "New", FEBRUARY, "C1", None, None, None, None),
        ("a5", "", None, None, None, None, 10, "Analyst"),
        ("a6", "New", FEBRUARY, "c1", "Uma", None, 10, "Analyst"),
    )


def test_application_violations(on_office):
    assert_rows(
        on_office(application_violations),
        ("compliance", "a1", "a1", "Ira", "late", None),
        ("compliance", "a3", "a3", "Ira", None, "see file"),
        ("skill", "1", "a1", "Ira", "SQL", "copied"),
        ("skill", "5", "a5", None, None, "odd"),
    )


def test_opening_catalog(on_office):
    unset_cols = ("job_group", "max_ctc_lpa", "partner_recruitment_fee_pct")
    assert_rows(
        on_office(opening_catalog).drop(*unset_cols),
        ("o1", 10, "Analyst", "Open", "Corp", "Data", ["Pune", "agra"], True),
        ("o2", 9, None, None, None, None, [], False),
        ("o3", 10, "Boss", "Open", "Corp", None, [], True),
    )


def test_visible_openings(on_office):
    assert_rows(
        on_office(visible_openings),
        ("v1", "o1", 10, "Analyst", "Data", ["Pune", "agra"], True),
        ("v1", "o2", 9, None, None, [], False),
        ("v2", "o2", 9, None, None, [], False),
    )


def test_lookup_lists(on_office):
    assert_rows(
        on_office(lookup_lists),
        ("locations", "Lloc2", "agra", 1),
        ("locations", "Lloc1", "Pune", 2),
        ("locations", "Lloc3", "Pune", 3),
        ("screeners", "Lsc1", "Ana", 1),
        ("screeners", "Lsc2", "ana", 2),
    )


def test_screener_directory(on_office):
    assert_rows(
        on_office(screener_directory),
        ("sc1", "Lsc1", "Ana", "Active", 3, ["zed", "zed"], ["admin"]),
        ("sc2", "Lsc2", "ana", "ACTIVE", 0, [], []),
        ("sc3", "Lsc3", "Lsc1", "Active\t", 0, [], []),
    )


def test_screener_workload(on_office):
    assert_rows(
        on_office(screener_workload),
        ("sc1", "Ana", 2, 1, 3, 1, 2.5, 4.0, None),
        ("sc2", "ana", 1, 1, 0, 0, None, None, None),
        ("sc3", "Lsc1", 0, 0, 0, 0, None, None, None),
    )


def test_screening_opening(on_office):
    assert_rows(
        on_office(screening_opening),
        ("Ls1", "10", "Analyst"),
        ("Ls2", "10", "Analyst"),
        ("Ls3", None, None),
        ("Ls4", None, None),
    )


def test_screening_list(on_office):
    def make_skills(sql_ratings, go_ratings):
        field_names = (
            "skill_id",
            "skill_name",
            "level_id",
            "self_rating",
            "overall_rating",
        )
        entries = [
            ("k1", "SQL", 2, *sql_ratings),
            ("k2", "Go", 1, *go_ratings),
            ("lost", None, 3, None, None),
        ]
        return [dict(zip(field_names, entry, strict=True)) for entry in entries]

    unrated = (None, None)
    assert_rows(
        on_office(screening_list),
        (
            "s1",
            MONDAY_NINE,
            " Completed",
            "Ira",
            "Bolt",
            10,
            "Analyst",
            make_skills((7, 4), (11, 0)),
        ),
        (
            "s2",
            MONDAY_NINE,
            "pending",
            None,
            "Acme",
            10,
            "Analyst",
            make_skills(unrated, unrated),
        ),
        ("s3", None, None, None, None, None, None, []),
        ("s4", at("2026-03-16T09:10"), None, None, None, None, None, []),
    )


def test_candidates_by_vendor(on_office):
    assert_rows(
        on_office(candidates_by_vendor),
        ("v1", "p1", "Acme", "Ira", True, 2, 1, FEBRUARY),
        ("v1", "p2", "Acme", None, False, 1, 1, FEBRUARY),
        ("v2", "p1", "Bolt", "Ira", False, 1, 1, None),
        ("v2", "p3", "Bolt", "Uma", False, 1, 1, FEBRUARY),
        ("v2", "p4", "Bolt", "Old", True, 0, 0, None),
    )


def test_vendor_meetings(on_office):
    assert_rows(
        on_office(vendor_meetings),
        ("s1", "v1", "Acme", MONDAY_NINE, " Completed", "m1", "Ira", 10, "Analyst"),
        ("s2", "v1", "Acme", MONDAY_NINE, "pending", None, "Ira", 10, "Analyst"),
        ("s3", "v1", "Acme", None, None, None, None, None, None),
    )


def test_recruiting_dashboard(on_office):
    assert_rows(
        on_office(recruiting_dashboard),
        ("vendor", "d1", "o1", "v1", "Data", 2, 2, 1),
        ("vendor", "d1", "o1", "v2", "Data", 1, 0, 1),
        ("vendor", "d1", "o1", None, "Data", 1, 0, 0),
        ("vendor", "lost", "o2", "v2", None, 1, 0, 1),
        ("vendor", None, "lost", "v1", None, 1, 1, 1),
        ("opening", "d1", "o1", None, "Data", 4, 2, 2),
        ("opening", "lost", "o2", None, None, 1, 0, 1),
        ("opening", None, "lost", None, None, 1, 1, 1),
        ("department", "d1", None, None, "Data", 4, 2, 2),
        ("department", "lost", None, None, None, 1, 0, 1),
        ("department", None, None, None, None, 1, 1, 1),
        ("total", None, None, None, None, 6, 3, 3),
    )


def test_vendor_funnel(on_office):
    assert_rows(
        on_office(vendor_funnel),
        ("v1", date(2026, 1, 1), 1, 1, 1, 1, 1.0),
        ("v1", date(2026, 2, 1), 1, 0, 0, 0, 0.0),
        ("v2", date(2026, 2, 1), 1, 0, 0, 0, 0.0),
        ("v2", None, 1, 0, 0, 0, 0.0),
    )


def test_visible_rooms(on_office):
    assert_rows(
        on_office(visible_rooms),
        ("v2", "r1", "Blue", "exclusive"),
        *((vendor, "r2", "Red", "open") for vendor in ("v1", "v2")),
        *((vendor, "r3", "Off", "open") for vendor in ("v1", "v2")),
    )


def test_available_slots(on_office):
    assert_rows(
        on_office(available_slots),
        ("v2", "r1", at("2026-03-16T09:30"), at("2026-03-16T10:00")),
        *(
            (vendor, "r2", at("2026-03-17T09:00"), at("2026-03-17T09:30"))
            for vendor in ("v1", "v2")
        ),
        *(
            (vendor, "r2", at("2026-03-17T10:00"), at("2026-03-17T10:30"))
            for vendor in ("v1", "v2")
        ),
    )


def test_room_utilization(on_office):
    result_df = on_office(room_utilization)
    assert result_df.count() == 3 * 6
    assert_rows(
        result_df.filter("month_start = '2026-03-01'").drop("month_start"),
        ("r1", 10, 4, 2, 1, 0.2),
        ("r2", 15, 0, 0, 0, 0.0),
        ("r3", 0, 0, 0, 0, None),
    )


def test_shortlist_applicants(on_office):
    assert_rows(on_office(shortlist_applicants, size=1), ("o1", "p3", 1, 2, 4))
    expected = ("o1", "p3", 1, 2, 4), ("o1", "p1", 2, 1, 4)
    assert_rows(on_office(shortlist_applicants, size=5000), *expected)
