"""Tests for the writes made by change feed sync jobs. Valid and malformed payloads are synthetic."""

import json

import pytest

from hireloom.jobs.booking.slots import booking_grid
from hireloom.jobs.sync import feeds, loading, upserts
from hireloom.jobs.sync.monitoring import application_status_history, sync_feed_health
from hireloom.model.tables import CHANGES, PROFILES, SLOT_OVERRIDES
from tests.one_by_one import parse_payload
from tests.support import (
    assert_matches_sql_spec,
    assert_same_rows,
    assert_unchanged,
    at,
    collect_by_key,
    make_keyed_row,
    lower_size_limits,
    stored,
    sorted_values,
)


@pytest.mark.parametrize(
    ("job", "feed"),
    [
        (upserts.sync_upsert_profiles, feeds.PROFILE_FEED),
        (upserts.sync_upsert_applications, feeds.APPLICATION_FEED),
    ],
    ids=["profiles", "applications"],
)
def test_upsert_preserves_unsynced_columns_and_is_idempotent(run, messy, job, feed):
    first_run = run(job, messy)
    before_df, after_df = (
        tables[feed.table] for tables in (first_run.before, first_run.after)
    )
    synced_cols = [*feed.columns, "updated_at"]
    assert_same_rows(
        after_df.join(before_df, "id", "left_semi").drop(*synced_cols),
        before_df.drop(*synced_cols),
    )
    assert len(collect_by_key(after_df, "id", "airtable_id")) > before_df.count()
    assert_unchanged(run(job, first_run.target), feed.table)

    malformed_payloads = {
        change["change_id"]: change["payload"]
        for change in stored(messy, CHANGES)
        if change["source_table"] == feed.table and parse_payload(change) is None
    }
    assert (
        collect_by_key(
            first_run.after[upserts.quarantine_table_name(feed)], "change_id", "payload"
        )
        == malformed_payloads
    )


def test_insert_and_upsert_assign_same_id_to_new_profile(run, messy):
    inserted_ids = collect_by_key(
        run(loading.insert_with_defaults, messy).result, "airtable_id", "id"
    )
    upserted_ids = collect_by_key(
        run(upserts.sync_upsert_profiles, messy).after[PROFILES], "airtable_id", "id"
    )
    assert inserted_ids
    assert inserted_ids.items() <= upserted_ids.items()


def test_insert_preserves_existing_rows_and_is_idempotent(run, messy):
    first_run = run(loading.insert_with_defaults, messy)
    existing_df = first_run.after[PROFILES].join(first_run.result, "id", "left_anti")
    assert_same_rows(existing_df, first_run.before[PROFILES])
    assert_unchanged(run(loading.insert_with_defaults, first_run.target), PROFILES)


def test_records_with_type_errors_are_quarantined_with_payload(run, messy):
    load_run = run(loading.load_profile_changes, messy)
    payloads = {
        change["change_id"]: change["payload"] for change in stored(messy, CHANGES)
    }
    invalid_ids = sorted_values(load_run.result.filter("size(errors) > 0"), "change_id")
    quarantined = collect_by_key(
        load_run.after[loading.QUARANTINED_CHANGES], "change_id", "payload"
    )
    assert quarantined == {change_id: payloads[change_id] for change_id in invalid_ids}


def test_rejected_override_preserves_last_valid_version(run, build):
    valid_payload = {
        "room_link": "Lroom",
        "date_time": "2026-01-05T00:00:00Z",
        "status": "cancelled",
    }
    invalid_fields = [
        {"status": "Reopened"},
        {"date_time": "2026-02-30T00:00:00Z"},
        {"room_link": "lost"},
    ]
    payloads = [
        json.dumps(valid_payload | fields) for fields in [{}, *invalid_fields]
    ] + ["{"]
    schedule = {"daily_start_time": 0, "daily_end_time": 60, "slot_duration_minutes": 1}
    source = build(
        rooms=[
            make_keyed_row("room", is_active=True, days_of_week=["Mon"], **schedule)
        ],
        sync_changes=[
            {
                "change_id": change_id,
                "source_table": SLOT_OVERRIDES,
                "airtable_id": "override",
                "modified_at": at(f"2026-01-0{change_id}"),
                "received_at": at("2026-01-09"),
                "payload": payload,
            }
            for change_id, payload in enumerate(payloads, start=1)
        ],
    )
    sync_run = run(upserts.sync_slot_overrides, source)

    quarantine_df = sync_run.after[upserts.quarantine_table_name(feeds.OVERRIDE_FEED)]
    assert collect_by_key(quarantine_df, "change_id", "reason") == {
        2: "invalid_status",
        3: "invalid_date_time",
        4: "invalid_room_link",
        5: "unreadable_payload",
    }
    cancelled_df = run(booking_grid, sync_run.target).result.filter(
        "slot_status = 'cancelled'"
    )
    assert sorted_values(cancelled_df, "slot_start") == [at("2026-01-05")]


def test_sync_slot_overrides_is_idempotent(run, messy):
    second_run = run(
        upserts.sync_slot_overrides, run(upserts.sync_slot_overrides, messy).target
    )
    assert set(sorted_values(second_run.result, "action")) == {"kept"}
    assert_unchanged(second_run, SLOT_OVERRIDES)


@pytest.mark.parametrize("job", [application_status_history, sync_feed_health])
def test_results_match_sql_spec_when_record_versions_are_split(spark, messy, job):
    with lower_size_limits(spark, 5):
        assert_matches_sql_spec(job(spark, messy), job.__name__, messy)
