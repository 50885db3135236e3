"""Test data quality checks and profiling against hand-computed results for the office database."""

from hashlib import md5

from hireloom.jobs.duplicates.identity import phone_duplicates
from hireloom.jobs.duplicates.masters import master_reference_counts
from hireloom.jobs.duplicates.profiles import ratings_stranded_by_prune
from hireloom.jobs.migration.backfills import backfill_gaps, resolve_screener_names
from hireloom.jobs.sync.monitoring import sync_backlog
from hireloom.jobs.validation.consistency import (
    conflicting_copies,
    exclusivity_breaches,
)
from hireloom.jobs.validation.profiling import (
    column_fill,
    row_counts,
    sample_linked_records,
)
from hireloom.jobs.validation.rules import (
    check_violations,
    duplicate_keys,
    orphan_references,
    uniqueness_report,
)
from hireloom.model.tables import (
    APPLICATIONS,
    ASSIGNMENTS,
    BOOKING_REQUESTS,
    CHANGES,
    CORE_SCHEMAS,
    MASTERS,
    OPENINGS,
    PROFILES,
    RATINGS,
    ROOMS,
    SCREENINGS,
    SESSIONS,
)
from tests.office import MONDAY_NINE
from tests.support import assert_rows, at, collect_by_key


def test_row_counts(on_office):
    counts = collect_by_key(on_office(row_counts), "table_name", "total_rows")
    assert counts == dict.fromkeys(CORE_SCHEMAS, 0) | {
        **{PROFILES: 4, APPLICATIONS: 6, SCREENINGS: 4, ASSIGNMENTS: 3, RATINGS: 6},
        **{OPENINGS: 3, ROOMS: 3, SESSIONS: 2, MASTERS: 19},
    }


def test_empty_values_count_as_filled(on_office):
    selected_cols = [
        "slot_key",
        "vendor_links",
        "is_active",
        "overall_rating",
        "any_compliance_or_report",
    ]
    result_df = on_office(column_fill)
    assert_rows(
        result_df.filter(result_df["column_name"].isin([*selected_cols, "payload"])),
        (SCREENINGS, "slot_key", 4, 2),
        (BOOKING_REQUESTS, "slot_key", 0, 0),
        (OPENINGS, "vendor_links", 3, 2),
        (ROOMS, "vendor_links", 3, 3),
        (ROOMS, "is_active", 3, 3),
        (RATINGS, "overall_rating", 6, 4),
        (PROFILES, "any_compliance_or_report", 4, 1),
        (CHANGES, "payload", 0, 0),
    )


def test_sample_linked_records(on_office):
    rows = {
        "s1": (MONDAY_NINE, "New", "Ira", "Analyst", "Bolt", True),
        "s2": (MONDAY_NINE, "New", None, "Analyst", "Acme", False),
        "s3": (None, "New", None, None, None, False),
        "s4": (at("2026-03-16T09:10"), None, None, None, None, None),
    }
    sampled_keys = sorted(rows, key=lambda key: md5(f"42:{key}".encode()).hexdigest())
    expected = (
        (key, rank, *rows[key]) for rank, key in enumerate(sampled_keys, start=1)
    )
    assert_rows(on_office(sample_linked_records), *expected)


def test_uniqueness_report(on_office):
    assert_rows(
        on_office(uniqueness_report),
        ("application_key", 5, 1, 1, 1, False),
        ("slot_key", 2, 2, 1, 1, False),
        ("event_id", 2, 2, 0, 0, True),
        ("room_time", 3, 1, 1, 1, False),
        ("candidate_code", 4, 0, 1, 2, False),
        ("username", 3, 1, 1, 1, False),
        ("opening_code", 3, 0, 1, 1, False),
        ("assignment_key", 3, 0, 0, 0, True),
        ("candidate_skill", 6, 0, 0, 0, True),
        ("status_code", 0, 0, 0, 0, True),
    )


def test_duplicate_keys(on_office):
    assert_rows(
        on_office(duplicate_keys),
        ("application_key", "p1|o1|v1", 2, "a1"),
        ("slot_key", "", 2, "s1"),
        ("room_time", "r1|2026-03-16 09:00:30.000000", 2, "s1"),
        ("candidate_code", "C1", 3, "p1"),
        ("username", "zed", 2, "u1"),
    )


def test_check_violations(on_office):
    assert_rows(
        on_office(check_violations),
        (PROFILES, "p1", "communication_rating", "range", "6"),
        (PROFILES, "p2", "candidate_name", "not_null", None),
        (APPLICATIONS, "a3", "status", "not_null", None),
        (APPLICATIONS, "a5", "profiles_database_id", "not_null", None),
        (APPLICATIONS, "a5", "vendor_id", "not_null", None),
        (SCREENINGS, "s3", "scheduled_at", "not_null", None),
        (SCREENINGS, "s4", "candidate_id", "not_null", None),
        (OPENINGS, "o2", "job_title", "not_null", None),
        (OPENINGS, "o2", "status", "not_null", None),
        (RATINGS, "2", "overall_rating", "range", "0"),
        (RATINGS, "2", "self_rating", "range", "11"),
        (ASSIGNMENTS, "sc2|lost|Boss", "role", "enum", "Boss"),
        (SESSIONS, "t2", "status", "enum", "Done"),
    )


def test_orphan_references(on_office):
    assert_rows(
        on_office(orphan_references),
        (PROFILES, "p2", "vendors_id", "lost"),
        (APPLICATIONS, "a4", "openings_id", "lost"),
        (SCREENINGS, "s3", "candidate_id", "lost"),
        (SCREENINGS, "s4", "application_id", "lost"),
        (SCREENINGS, "s4", "screener_id", "v1"),
        (SCREENINGS, "s4", "vendor_id", "lost"),
        (OPENINGS, "o2", "client_id", "v1"),
        (OPENINGS, "o2", "client_department_id", "lost"),
        (ASSIGNMENTS, "sc2|lost|Boss", "application_id", "lost"),
        (RATINGS, "3", "application_id", "Llost"),
        (RATINGS, "5", "skill_id", "lost"),
        (SESSIONS, "t2", "opening_id", "77"),
    )


def test_backfill_gaps(on_office):
    cols_without_source = (
        "bench_type",
        "candidate_cost",
        "recruitment_notes",
        "candidate_document",
    )
    assert_rows(
        on_office(backfill_gaps),
        (PROFILES, "vendors_id", 4, 2, 1),
        (APPLICATIONS, "form_filled_by_id", 6, 2, 1),
        (APPLICATIONS, "candidate_type", 6, 3, 2),
        *((APPLICATIONS, column, 6, 0, 0) for column in cols_without_source),
        (SCREENINGS, "scheduled_at", 4, 2, 1),
        (SCREENINGS, "slot_key", 4, 2, 1),
        (SCREENINGS, "screener_id", 4, 3, 2),
        (SCREENINGS, "pre_screening_report", 4, 1, 1),
        (SCREENINGS, "screening_report_link", 4, 0, 0),
        (SCREENINGS, "transcript", 4, 2, 2),
    )


def test_phone_duplicates(on_office):
    assert_rows(on_office(phone_duplicates), ("9876", 2, 1, 2, True, "p1"))


def test_master_reference_counts(on_office):
    unreferenced_ids = [
        "loc2",
        "loc3",
        "loc4",
        "loc5",
        "sc3",
        "u1",
        "u2",
        "u3",
        "u4",
        "doc1",
    ]
    assert_rows(
        on_office(master_reference_counts).drop("kind"),
        ("v1", 1, 3, 2, 0, 0, 1, False),
        ("v2", 1, 2, 1, 0, 0, 0, False),
        ("loc1", 1, 0, 0, 0, 0, 0, False),
        ("sc1", 0, 0, 1, 2, 0, 0, False),
        ("sc2", 0, 1, 0, 1, 0, 0, False),
        ("c1", 0, 0, 0, 0, 0, 2, False),
        ("d1", 0, 0, 0, 0, 0, 1, False),
        ("k1", 0, 0, 0, 0, 3, 0, False),
        ("k2", 0, 0, 0, 0, 2, 0, False),
        *((record_id, 0, 0, 0, 0, 0, 0, True) for record_id in unreferenced_ids),
    )


def test_ratings_stranded_by_prune(on_office):
    assert_rows(
        on_office(ratings_stranded_by_prune),
        (5, "lost", "p4", "C1", "p1", False),
        (6, "k1", "p4", "C1", "p1", True),
    )


def test_resolve_screener_names(on_office):
    assert_rows(
        on_office(resolve_screener_names),
        (APPLICATIONS, "a1", "ANA", 2, "name", "sc1", "sc2", True),
        (APPLICATIONS, "a5", " Ana", 0, "none", None, None, False),
        (SCREENINGS, "s2", "ana", 2, "name", "sc1", "sc1", False),
        (SCREENINGS, "s3", "Lsc1", 2, "upstream_id", "sc1", "sc1", False),
        (SCREENINGS, "s4", "Ana", 2, "name", "sc1", "v1", True),
    )


def test_sync_backlog(on_office):
    assert_rows(
        on_office(sync_backlog),
        (OPENINGS, "o1", "Lo1", "synced", None),
        (PROFILES, "p1", "Lp1", "", None),
    )


def test_conflicting_copies(on_office):
    timestamps = "2026-01-31 23:59:59.999999", "2026-03-16 09:10:00.000000"
    assert_rows(
        on_office(conflicting_copies),
        (PROFILES, "p2", "vendor_id", "v2", "lost", False),
        (SCREENINGS, "s1", "vendor_id", "v2", "v1", False),
        (SCREENINGS, "s1", "candidate_name", " IRA", "Ira", True),
        (SCREENINGS, "s2", "candidate_id", "p2", "p1", False),
        (SCREENINGS, "s2", "slotkey", " ", "", True),
        (SCREENINGS, "s3", "candidate_id", "lost", "p2", False),
        (SCREENINGS, "s4", "legacy_date", *timestamps, False),
    )


def test_exclusivity_breaches(on_office):
    assert_rows(
        on_office(exclusivity_breaches),
        (APPLICATIONS, "a6", "v2", "Bolt", "o1", 1),
        (SCREENINGS, "s2", "v1", "Acme", "r1", 1),
    )
