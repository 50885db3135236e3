"""Test that syncs and merges shuffle little data beyond the rows they change."""

import pytest

from hireloom.jobs.duplicates.applications import (
    application_merge_map,
    merge_applications,
)
from hireloom.jobs.sync.feeds import APPLICATION_FEED
from hireloom.jobs.sync.upserts import write_sync_changes, apply_upserts
from hireloom.model.tables import APPLICATIONS, SCREENINGS
from hireloom.sources.database import Database
from hireloom.sources.release import run_step
from hireloom.sources.scratch import materialize
from tests.support import (
    assert_rows,
    collect_by_key,
    make_keyed_row,
    settings,
    measure_shuffle_bytes,
)
from tests.test_streaming import make_status_change

ROWS = 500
TEXT = "x" * 2000
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def source(build):
    """Build a database of applications with one screening each. The first two are duplicates."""
    common_fields = {"openings_id": "o", "vendor_id": "v", "transcript": TEXT}
    return build(
        applications_id=[
            make_keyed_row(
                f"a{n}", profiles_database_id=f"p{max(n, 1)}", **common_fields
            )
            for n in range(ROWS)
        ],
        screenings=[
            make_keyed_row(f"s{n}", application_id=f"a{n}", transcript=TEXT)
            for n in range(ROWS)
        ],
        sync_changes=[make_status_change(1, "La7", "Selected")],
    )


def test_merge_shuffles_only_duplicates_and_their_child_rows(spark, source):
    tables = Database(spark, source)
    with settings(spark, NO_BROADCASTS):
        merge_map = application_merge_map(tables)
        assert measure_shuffle_bytes(merge_map) < 8 * ROWS
        merged = merge_applications(tables, materialize(merge_map))
        for table in (APPLICATIONS, SCREENINGS):
            assert measure_shuffle_bytes(merged[table]) < 10 * len(TEXT)
    assert_rows(merge_map, ("a0", "a1", 1, 0))
    assert merged[APPLICATIONS].count() == ROWS - 1
    application_by_screening = collect_by_key(
        merged[SCREENINGS], "id", "application_id"
    )
    assert application_by_screening == {f"s{n}": f"a{max(n, 1)}" for n in range(ROWS)}


def test_sync_shuffles_only_updated_rows(spark, source):
    staged_tables = run_step(
        spark, source, None, lambda *args: write_sync_changes(*args, APPLICATION_FEED)
    )
    with settings(spark, NO_BROADCASTS):
        synced_df = apply_upserts(staged_tables, staged_tables, APPLICATION_FEED)
        assert measure_shuffle_bytes(synced_df) < 10 * len(TEXT)
    original_statuses = dict.fromkeys(f"a{n}" for n in range(ROWS))
    assert collect_by_key(synced_df, "id", "status") == original_statuses | {
        "a7": "Selected"
    }
