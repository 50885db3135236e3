"""Tests for restartable plans, each interrupted before its last step and then resumed."""

import pytest

from hireloom.errors import IntegrityError
from hireloom.jobs.migration.archives import LEGACY_COLUMNS, archive_name
from hireloom.jobs.migration.backfills import sync_schema_backfill
from hireloom.jobs.reports.screenings import screening_list
from hireloom.jobs.sync.upserts import sync_upsert_applications
from hireloom.jobs.validation.deletes import cascade_delete_retired
from hireloom.jobs.validation.rules import duplicate_keys, orphan_references
from hireloom.model.tables import (
    APPLICATION_KEY,
    APPLICATIONS,
    ASSIGNMENT_KEY,
    ASSIGNMENTS,
    DEPARTMENT_DOCUMENTS,
    OPENINGS,
    ORPHANS,
    RATINGS,
    ROOM_VENDORS,
    ROOMS,
    SCREENINGS,
    STATUSES,
    UNIQUE_DECLARATIONS,
)
from hireloom.plans import cutover, duplicate_cleanup, legacy_migration
from hireloom.plans.cutover_report import find_unreconciled_tables
from tests.one_by_one import DOMAINS
from tests.support import (
    Run,
    assert_matches_sql_spec,
    assert_same_rows,
    collect_by_key,
    make_keyed_row,
    records,
    sorted_values,
)


def stop_and_resume(spark, job, source, target, module, last_step) -> Run:
    """Interrupt a plan at ``last_step``, resume it, and assert that no completed stage reruns."""

    def interrupt(*_, **__):
        raise KeyboardInterrupt

    def get_stage_mtimes():
        return {
            path: path.stat().st_mtime_ns for path in (target / "stages").rglob("*")
        }

    with pytest.MonkeyPatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(module, last_step, interrupt)
        job(spark, source, str(target))
    mtimes_before_resume = get_stage_mtimes()
    assert mtimes_before_resume
    assert not (target / "tables").exists()
    result = job(spark, source, str(target))
    assert get_stage_mtimes() == mtimes_before_resume
    return Run(result, source, str(target))


def test_legacy_migration_resumes_and_matches_backfill_then_drop(
    spark, run, messy, tmp_path
):
    job = legacy_migration.legacy_migration
    migration_run = stop_and_resume(
        spark, job, messy, tmp_path, legacy_migration, "_publish_step"
    )
    assert_matches_sql_spec(migration_run.result, job.__name__, messy)

    backfilled = run(sync_schema_backfill, messy).after
    report = migration_run.after[legacy_migration.MIGRATION_REPORT]
    row_counts = collect_by_key(
        report.filter("measure = 'rows'"), "table_name", "count"
    )
    for table, legacy_columns in LEGACY_COLUMNS.items():
        assert_same_rows(
            migration_run.after[table], backfilled[table].drop(*legacy_columns)
        )
        assert (
            row_counts[table]
            == row_counts[archive_name(table)]
            == migration_run.before[table].count()
        )
    assert set(sorted_values(report, "measure")) == {
        "rows",
        "remaining_gaps",
        "orphans",
    }


def test_duplicate_cleanup_resumes_and_declares_only_satisfied_constraints(
    spark, messy, tmp_path
):
    job = duplicate_cleanup.dedupe_and_constrain
    cleanup_run = stop_and_resume(
        spark, job, messy, tmp_path, duplicate_cleanup, "_apply_decisions"
    )
    assert_matches_sql_spec(cleanup_run.result, job.__name__, messy)

    declared = collect_by_key(
        cleanup_run.after[UNIQUE_DECLARATIONS], "rule", "declared"
    )
    assert declared == {"application_key": True, "candidate_code": False}
    assignments = cleanup_run.after[ASSIGNMENTS]
    assert assignments.count() == assignments.select(*ASSIGNMENT_KEY).distinct().count()


def test_cleanup_that_would_orphan_screenings_publishes_nothing(
    spark, messy, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        duplicate_cleanup,
        "prunable_applications",
        lambda tables: tables[APPLICATIONS].select("id"),
    )
    with pytest.raises(IntegrityError, match="orphans rows"):
        duplicate_cleanup.dedupe_and_constrain(spark, messy, tmp_path)
    assert not (tmp_path / "tables").exists()


@pytest.fixture(scope="module")
def cut_over(spark, messy, tmp_path_factory):
    target = tmp_path_factory.mktemp("cutover")
    return stop_and_resume(
        spark, cutover.full_cutover, messy, target, cutover, "_finish"
    )


def test_cutover_deduplicates_keys_and_archives_legacy_columns(run, cut_over):
    assert records(run(duplicate_keys, cut_over.target).result) == []
    for table, legacy_columns in LEGACY_COLUMNS.items():
        assert not set(legacy_columns) & set(cut_over.after[table].columns)
        assert set(legacy_columns) <= set(cut_over.after[archive_name(table)].columns)


def test_cutover_creates_no_orphan_references(run, messy, cut_over):
    missing_keys_before = set(
        sorted_values(run(orphan_references, messy).result, "missing_key")
    )
    assert (
        set(sorted_values(cut_over.after[ORPHANS], "missing_key"))
        <= missing_keys_before
    )


def test_cutover_builds_department_document_junction_table(messy, cut_over):
    assert_matches_sql_spec(
        cut_over.after[DEPARTMENT_DOCUMENTS], DEPARTMENT_DOCUMENTS, messy
    )


def test_cutover_remaps_links_to_merged_locations_and_applications(run, build):
    duplicate_key = dict.fromkeys(APPLICATION_KEY, "same")
    source = build(
        master_records=[
            make_keyed_row(name, kind="location", name=name)
            for name in ("PUNE", "Pune")
        ],
        openings=[make_keyed_row("o", location_links=["LPUNE", None, "LPune"])],
        applications_id=[
            make_keyed_row("a1", **duplicate_key),
            make_keyed_row("a2", **duplicate_key),
        ],
        candidate_skill_map=[
            {"id": 1, "candidate_id": "c", "skill_id": "s", "application_id": "La1"}
        ],
    )
    after = run(cutover.full_cutover, source).after
    assert records(after["opening_locations"]) == [
        {"openings_id": "o", "location_id": "Pune"}
    ]
    assert sorted_values(after[OPENINGS], "location_links") == [
        ["LPune", None, "LPune"]
    ]
    assert sorted_values(after[RATINGS], "application_id") == ["La2"]


def test_cutover_links_every_status_to_its_config_row(cut_over):
    status_configs = collect_by_key(cut_over.after[STATUSES], "id", "domain", "label")
    for table, domain in DOMAINS.items():
        for row in records(cut_over.after[table].filter("trim(status) <> ''")):
            actual_domain, label = status_configs[row["status_config_id"]]
            assert (actual_domain, label.strip(" ").lower()) == (
                domain,
                row["status"].strip(" ").lower(),
            )


def test_cutover_preserves_all_submissions(run, messy, cut_over):
    def get_submissions(tables):
        applications = tables[APPLICATIONS].dropna(subset=list(APPLICATION_KEY))
        return {(row["openings_id"], row["vendor_id"]) for row in records(applications)}

    assert get_submissions(
        run(sync_upsert_applications, messy).after
    ) <= get_submissions(cut_over.after)


def test_cutover_report_matches_published_row_counts_and_reconciles(cut_over):
    report = cut_over.result
    row_counts = collect_by_key(
        report.filter("measure = 'final_rows'"), "table_name", "row_count"
    )
    assert row_counts == {table: cut_over.after[table].count() for table in row_counts}
    assert find_unreconciled_tables(report).isEmpty()
    incomplete_report = report.filter("subject <> 'pruned'")
    assert sorted_values(find_unreconciled_tables(incomplete_report), "table_name") == [
        APPLICATIONS
    ]


def test_reports_run_on_the_final_schema(run, cut_over):
    report = run(screening_list, cut_over.target).result
    assert sorted_values(report, "screening_id") == sorted_values(
        cut_over.after[SCREENINGS], "id"
    )


def test_delete_after_cutover_cascades_to_junction_tables(run, cut_over):
    after = run(cascade_delete_retired, cut_over.target).after
    rooms = after[ROOMS].selectExpr("id AS room_id")
    assert after[ROOM_VENDORS].join(rooms, "room_id", "left_anti").isEmpty()
    assert after[ROOM_VENDORS].count() < cut_over.after[ROOM_VENDORS].count()


def test_screenings_with_placeholder_keys_are_not_deduplicated(run, build):
    slot_keys = {
        "s1": "undefined",
        "s2": "undefined",
        "s3": "",
        "s4": "",
        "s5": "real",
        "s6": "real",
    }
    screenings = [
        make_keyed_row(row_id, slot_key=key) for row_id, key in slot_keys.items()
    ]
    screenings.append(make_keyed_row("s7", slotkey="undefined"))
    cutover_run = run(cutover.full_cutover, build(screenings=screenings))
    expected = dict.fromkeys(["s1", "s2", "s3", "s4", "s7"]) | {"s6": "real"}
    assert collect_by_key(cutover_run.after[SCREENINGS], "id", "slot_key") == expected
    cleared_counts = cutover_run.result.filter("measure = 'cleared_placeholders'")
    assert collect_by_key(cleared_counts, "subject", "row_count") == {"slot_key": 5}
