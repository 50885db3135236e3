"""Tests for the parameters of the read-only report jobs."""

from datetime import date

import pytest

from hireloom.jobs.booking.slots import available_slots, visible_rooms
from hireloom.jobs.reports.openings import visible_openings
from hireloom.jobs.reports.screenings import pending_screenings, screening_stats_by_day
from hireloom.jobs.reports.vendors import vendor_meetings
from tests.support import assert_same_rows, at, make_keyed_row, sorted_values


@pytest.mark.parametrize(
    "job", [available_slots, visible_rooms, visible_openings, vendor_meetings]
)
def test_vendor_filter_returns_only_matching_rows(run, sample, job):
    unfiltered_df = run(job, sample).result
    vendor_id = unfiltered_df.first()["vendor_id"]
    filtered_df = run(job, sample, vendor_ids=(vendor_id,)).result
    assert_same_rows(
        filtered_df, unfiltered_df.filter(unfiltered_df["vendor_id"] == vendor_id)
    )


def test_daily_counts_use_given_time_zone(run, build):
    source = build(
        screenings=[make_keyed_row("s", scheduled_at=at("2026-01-05T19:00"))]
    )
    counts_df = run(screening_stats_by_day, source, time_zone="Asia/Kolkata").result
    assert sorted_values(counts_df, "screening_date") == [date(2026, 1, 6)]


def test_pending_statuses_are_configurable(run, build):
    source = build(
        screenings=[
            make_keyed_row("held", status=" on hold"),
            make_keyed_row("due", status="Scheduled"),
        ]
    )
    pending_df = run(pending_screenings, source, statuses=("On Hold",)).result
    assert sorted_values(pending_df, "screening_id") == ["held"]
