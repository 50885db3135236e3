"""Tests for onboarding event jobs against hand-computed results."""

from datetime import date

import pytest

from hireloom.jobs.duplicates.applications import merge_duplicate_applications
from hireloom.jobs.onboarding.events import (
    QUARANTINED_EVENTS,
    migrate_onboarding,
    onboarding_progress,
)
from hireloom.model.rules import MILESTONES
from hireloom.model.tables import ONBOARDING_EVENTS, SELECTIONS
from tests.support import (
    assert_rows,
    assert_same_rows,
    at,
    collect_by_key,
    make_keyed_row,
    sorted_values,
    write_database,
)

MARCH, APRIL = date(2026, 3, 1), date(2026, 4, 2)


def make_event(
    event_id, selected_id, event_type, status=None, event_date=None, updated_at=None
):
    event = {
        "id": event_id,
        "selected_id": selected_id,
        "event_type": event_type,
        "notes": f"on {event_id}",
    }
    return event | {
        "status": status,
        "event_date": event_date,
        "updated_at": updated_at and at(updated_at),
    }


def milestones_except(*excluded):
    return sorted(set(MILESTONES) - set(excluded))


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    duplicate_key = {"profiles_database_id": "p", "openings_id": "o", "vendor_id": "v"}
    return write_database(
        tmp_path_factory.mktemp("onboarding"),
        applications_id=[
            *(make_keyed_row(row_id, **duplicate_key) for row_id in "ab"),
            make_keyed_row("waiting", status=" SELECTED "),
            make_keyed_row("rejected", status="Selected\t"),
        ],
        onboarding_events=[
            make_event("e1", "a", "bgv", "Pending", MARCH, "2026-01-02"),
            make_event("e2", "a", "bgv", " COMPLETED", MARCH, "2026-01-02"),
            make_event("e3", "a", "bgv", "Failed", MARCH),
            make_event("e4", "a", "sow_signing", None, MARCH),
            make_event("e5", "b", "bgv", "Pending", APRIL),
            make_event("e6", "rejected", "BGV"),
            make_event("e7", None, "nonsense"),
            make_event("e8", "", "bgv"),
            make_event("e9", "", "bgv"),
        ],
    )


def test_each_event_is_linked_to_a_selection_or_quarantined_unchanged(run, source):
    migration_run = run(migrate_onboarding, source)
    assert collect_by_key(migration_run.result, "id", "outcome", "lost_to") == {
        **dict.fromkeys(("e1", "e3"), ("duplicate", "e2")),
        **dict.fromkeys(("e2", "e4", "e5"), ("kept", None)),
        "e6": ("bad_type", None),
        "e7": ("missing_value", None),
        **dict.fromkeys(("e8", "e9"), ("no_owner", None)),
    }
    after = migration_run.after
    assert sorted_values(after[SELECTIONS], "application_id") == ["a", "b"]
    all_events = after[ONBOARDING_EVENTS].union(
        after[QUARANTINED_EVENTS].drop("reason", "lost_to")
    )
    assert_same_rows(all_events, migration_run.before[ONBOARDING_EVENTS])
    assert (
        sorted_values(run(migrate_onboarding, migration_run.target).result, "outcome")
        == ["kept"] * 3
    )


def test_merging_applications_merges_their_selections(run, source):
    merged = run(
        merge_duplicate_applications, run(migrate_onboarding, source).target
    ).after
    assert sorted_values(merged[SELECTIONS], "application_id") == ["b"]
    assert_rows(
        merged[ONBOARDING_EVENTS].select("id", "selected_id"), ("e4", "b"), ("e5", "b")
    )


def test_progress_is_the_same_before_and_after_the_migration(spark, run, source):
    for database_path in (source, run(migrate_onboarding, source).target):
        assert_rows(
            onboarding_progress(spark, database_path),
            (
                "a",
                "p",
                "o",
                "v",
                1,
                MARCH,
                ["sow_signing"],
                milestones_except("bgv", "sow_signing"),
            ),
            ("b", "p", "o", "v", 0, None, [], milestones_except("bgv")),
            ("waiting", None, None, None, 0, None, [], milestones_except()),
        )
    next_day_progress = onboarding_progress(spark, source, report_date=date(2026, 4, 3))
    assert collect_by_key(next_day_progress, "application_id", "overdue_types")[
        "b"
    ] == ["bgv"]
