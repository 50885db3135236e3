"""Tests for schema migration output and idempotency."""

import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from hireloom.errors import IntegrityError
from hireloom.jobs.migration import archives, backfills, keys, reshaping
from hireloom.model.tables import (
    APPLICATIONS,
    FAILED_CHECKS,
    ORPHANS,
    PROFILES,
    RATINGS,
    SCREENINGS,
    SESSIONS,
    UNIQUE_DECLARATIONS,
    primary_key,
)
from hireloom.sources.release import run_step
from tests.support import (
    assert_same_rows,
    assert_unchanged,
    collect_by_key,
    make_keyed_row,
    records,
    stored,
    sorted_values,
)

CORE_TABLES = (PROFILES, APPLICATIONS, SCREENINGS)


def changed_cells(job_run, tables) -> set[tuple]:
    """Return ``(table, id, column)`` for each cell that differs between job input and output."""
    cells = set()
    for table in tables:
        before = {row["id"]: row for row in records(job_run.before[table])}
        after = records(job_run.after[table])
        assert sorted(row["id"] for row in after) == sorted(before)
        assert set(job_run.before[table].columns) <= set(job_run.after[table].columns)
        for row in after:
            old_row = before[row["id"]]
            cells |= {
                (table, row["id"], name)
                for name in row
                if row[name] != old_row.get(name)
            }
    return cells


def reported_cells(result) -> set[tuple]:
    return {
        (row["table_name"], row["id"], row["column_name"]) for row in records(result)
    }


@pytest.mark.parametrize(
    "job", [backfills.core_normalization, backfills.sync_schema_backfill]
)
def test_backfill_writes_reported_cells_and_is_idempotent(run, messy, job):
    first_run = run(job, messy)
    written = {
        cell for cell in changed_cells(first_run, CORE_TABLES) if cell[2] != "source"
    }
    assert written == reported_cells(first_run.result)
    counts = first_run.after[backfills.BACKFILL_COUNTS]
    assert sum(sorted_values(counts, "filled_cells")) == len(written)

    second_run = run(job, first_run.target)
    assert second_run.result.isEmpty()
    assert_unchanged(second_run, *CORE_TABLES)


def test_normalization_reports_gaps_and_violations_and_declares_only_unique_keys(
    run, build
):
    source = build(
        profiles_database=[make_keyed_row("p", communication_rating=9)],
        applications_id=[
            make_keyed_row("a", profiles_database_id="lost", form_filled_by="Nobody")
        ],
        screenings=[
            make_keyed_row("s1", candidate_id="p", slotkey="k"),
            make_keyed_row("s2", slot_key="k"),
        ],
    )
    after = run(backfills.core_normalization, source).after
    assert sorted_values(after[SCREENINGS], "source") == ["screenings"] * 2
    gaps = after[backfills.BACKFILL_COUNTS].filter("unfilled_cells > 0")
    assert collect_by_key(gaps, "column_name", "unfilled_cells") == {
        "form_filled_by_id": 1
    }
    assert collect_by_key(after[ORPHANS], "column_name", "missing_key") == {
        "candidate_id": "lost"
    }
    assert collect_by_key(after[FAILED_CHECKS], "row_key", "bad_value") == {"s1": "9"}
    declared = {"application_key": True, "slot_key": False, "event_id": True}
    assert collect_by_key(after[UNIQUE_DECLARATIONS], "rule", "declared") == declared


def test_sync_schema_backfill_handles_missing_columns_and_cost_overflow(
    spark, run, build, tmp_path
):
    def drop_columns(tables, writer):
        writer.write(PROFILES, tables[PROFILES].drop("edited_psr"))
        writer.write(APPLICATIONS, tables[APPLICATIONS].drop("candidate_cost"))

    source = build(
        profiles_database=[
            make_keyed_row(
                "fits", candidate_cost=Decimal("2.005"), edited_psr="dropped"
            ),
            make_keyed_row("huge", candidate_cost=Decimal("9999999999.995")),
        ],
        applications_id=[
            make_keyed_row(
                "a1",
                profiles_database_id="fits",
                post_screening_report="from application",
            ),
            make_keyed_row("a2", profiles_database_id="huge", form_filled_by_id="lost"),
        ],
        screenings=[make_keyed_row("s", candidate_id="fits", application_id="a1")],
    )
    run_step(spark, source, tmp_path, drop_columns)
    after = run(backfills.sync_schema_backfill, str(tmp_path)).after
    costs = collect_by_key(after[APPLICATIONS], "id", "candidate_cost")
    assert costs == {"a1": Decimal("2.01"), "a2": None}
    assert sorted_values(after[SCREENINGS], "post_screening_report") == [
        "from application"
    ]
    oversized = collect_by_key(after[backfills.OVERSIZED_COSTS], "id", "source_value")
    assert oversized == {"a2": "9999999999.9950"}
    assert sorted_values(after[ORPHANS], "missing_key") == ["lost"]


def test_joining_archive_to_cleaned_table_restores_original(run, messy):
    cleanup_run = run(archives.legacy_column_cleanup, messy)
    for table, legacy_columns in archives.LEGACY_COLUMNS.items():
        cleaned = cleanup_run.after[table]
        assert not set(legacy_columns) & set(cleaned.columns)
        restored = cleaned.join(
            cleanup_run.after[archives.archive_name(table)], ["id", "airtable_id"]
        )
        assert_same_rows(restored, cleanup_run.before[table])


def test_existing_archive_is_not_overwritten(run, messy):
    first_run = run(archives.legacy_column_cleanup, messy)
    second_run = run(archives.legacy_column_cleanup, first_run.target)
    archive = archives.archive_name(SCREENINGS)
    assert second_run.after.path(archive) == first_run.after.path(archive)
    assert_same_rows(second_run.result, first_run.result)


def test_nothing_is_dropped_if_the_archive_is_stale(spark, build, tmp_path):
    def write_stale_archive(tables, writer):
        overrides = {"skill": F.lit(None).cast("string"), "cv_link": F.col("skill")}
        writer.write(
            archives.archive_name(SCREENINGS), tables[SCREENINGS].withColumns(overrides)
        )

    source = build(screenings=[make_keyed_row("s", skill="SQL")])
    run_step(spark, source, tmp_path / "stale", write_stale_archive)
    with pytest.raises(IntegrityError, match="lacks legacy values of screenings"):
        archives.legacy_column_cleanup(spark, tmp_path / "stale", tmp_path / "out")
    assert not (tmp_path / "out" / "tables").exists()


def test_backup_is_complete_never_overwritten_and_verified_only_if_clean(
    spark, run, messy, build
):
    messy_run = run(archives.backup_skill_ratings, messy)
    assert sorted_values(messy_run.after[archives.BACKUP_STATUS], "verified") == [False]
    with pytest.raises(FileExistsError):
        archives.backup_skill_ratings(spark, messy, messy_run.target)
    with pytest.raises(FileExistsError):
        archives.backup_skill_ratings(spark, messy_run.target)
    assert_same_rows(
        messy_run.after[archives.RATINGS_BACKUP], messy_run.before[RATINGS]
    )

    clean_source = build(
        candidate_skill_map=[{"id": 1, "candidate_id": "c", "skill_id": "s"}]
    )
    status = run(archives.backup_skill_ratings, clean_source).after[
        archives.BACKUP_STATUS
    ]
    assert sorted_values(status, "verified") == [True]


def test_add_review_columns_is_idempotent_and_preserves_other_columns(run, messy):
    first_run = run(reshaping.add_review_columns, messy)
    assert {
        column for *_, column in changed_cells(first_run, reshaping.REVIEW_COLUMNS)
    } == {"source"}
    second_run = run(reshaping.add_review_columns, first_run.target)
    assert not any(sorted_values(second_run.result, "added"))
    assert_unchanged(second_run, *reshaping.REVIEW_COLUMNS)


def test_unpivot_drops_the_seven_interview_round_columns(run, messy):
    unpivot_run = run(reshaping.unpivot_interview_rounds, messy)
    before = unpivot_run.before[APPLICATIONS]
    after = unpivot_run.after[APPLICATIONS]
    assert len(before.columns) - len(after.columns) == 7
    assert_same_rows(after, before.select(after.columns))


def test_report_json_round_trip_preserves_all_values(run, database):
    def parse(text):
        return json.loads(text, parse_float=Decimal, object_pairs_hook=list)

    score_columns = [
        "interview_breadth_rating",
        "interview_depth_rating",
        "overall_coverage_pct",
    ]
    json_column = "question_wise_assessment"
    columns = sorted(
        [*score_columns, json_column, "post_screening_report", "screening_report_link"]
    )
    reports = run(reshaping.pack_screening_reports, database).result
    documents = collect_by_key(reports, "id", "members", "report_json")
    screenings = stored(database, SCREENINGS)
    assert len(documents) == len(screenings)
    for row in screenings:
        fields, report_json = documents[row["id"]]
        assert fields == [name for name in columns if row[name] is not None]
        expected = {
            name: parse(row[name]) if name == json_column else row[name]
            for name in fields
        }
        assert (report_json and dict(parse(report_json))) == (expected or None)


def test_invalid_json_assessment_is_serialized_as_string(run, build):
    # The truncated JSON is synthetic test data.
    source = build(
        screenings=[make_keyed_row("s", question_wise_assessment='{"cut": ')]
    )
    [report] = sorted_values(
        run(reshaping.pack_screening_reports, source).result, "report_json"
    )
    assert json.loads(report) == {"question_wise_assessment": '{"cut": '}


def test_views_rename_columns_and_keep_the_rest(spark, run, messy):
    normalization_run = run(backfills.core_normalization, messy)
    reshaping.application_compat_view(spark, normalization_run.target)
    rooms = normalization_run.before["rooms"].withColumnRenamed("room_name", "name")
    assert_same_rows(spark.table(reshaping.ROOMS_VIEW), rooms)
    columns = spark.table(reshaping.APPLICATIONS_VIEW).columns
    assert columns.count("opening_id") == 1
    assert "transcript" in columns


def test_every_link_is_written_to_a_junction_table_or_reported_unresolved(run, messy):
    junction_run = run(keys.build_link_junctions, messy)
    for name in keys.JUNCTIONS:
        resolved = junction_run.result.filter(
            f"junction = '{name}' AND target_id IS NOT NULL"
        )
        pairs = (
            resolved.select("owner_id", "target_id").distinct().toDF(*primary_key(name))
        )
        assert_same_rows(junction_run.after[name], pairs)
    unresolved = junction_run.result.filter("target_id IS NULL").drop("target_id")
    assert_same_rows(junction_run.after[keys.UNRESOLVED_LINKS], unresolved)


def test_rekeying_adds_only_the_resolved_keys(run, messy):
    rekey_run = run(keys.rekey_skill_links, messy)
    resolved_count = rekey_run.result.filter("outcome = 'resolved'").count()
    assert len(changed_cells(rekey_run, [RATINGS, SESSIONS])) == resolved_count


def test_only_backfilled_foreign_keys_change(run, messy):
    backfill_run = run(keys.backfill_foreign_keys, messy)
    expected = reported_cells(backfill_run.result.filter("outcome = 'filled'"))
    assert expected
    assert changed_cells(backfill_run, [APPLICATIONS, SCREENINGS]) == expected


def test_restore_recovers_dropped_columns_and_preserves_archives(run, messy):
    cleanup_run = run(archives.legacy_column_cleanup, messy)
    restored = run(archives.restore_legacy_columns, cleanup_run.target).after
    for table in CORE_TABLES:
        assert sorted(restored[table].dtypes) == sorted(
            cleanup_run.before[table].dtypes
        )
        assert_same_rows(restored[table], cleanup_run.before[table])
        archive = archives.archive_name(table)
        assert restored.path(archive) == cleanup_run.after.path(archive)


def test_restore_fails_if_archive_is_missing_or_has_duplicate_ids(
    spark, run, messy, tmp_path
):
    def duplicate_archive_row(tables, writer):
        archive = archives.archive_name(SCREENINGS)
        writer.write(archive, tables[archive].union(tables[archive].limit(1)))

    cleanup_run = run(archives.legacy_column_cleanup, messy)
    run_step(spark, cleanup_run.target, tmp_path / "bad", duplicate_archive_row)
    for source, expected_error in (
        (messy, "there is no"),
        (tmp_path / "bad", "repeats ids"),
    ):
        with pytest.raises(IntegrityError, match=expected_error):
            archives.restore_legacy_columns(spark, source, tmp_path / "restored")
    assert not (tmp_path / "restored" / "tables").exists()
