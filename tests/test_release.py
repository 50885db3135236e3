"""Publishing is atomic, never overwrites a target, and cleans up only its own files."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from hireloom.errors import IntegrityError
from hireloom.plans.legacy_migration import legacy_migration
from hireloom.plans.stages import run_plan
from hireloom.sources import files
from hireloom.sources.database import MANIFEST, Database, DeclaredTables, is_published
from hireloom.sources.release import run_step
from hireloom.sources.scratch import materialize, scratch_scope, get_scratch_root
from tests.support import (
    assert_matches_sql_spec,
    make_keyed_row,
    records,
    sorted_values,
    write_rows,
)


def drop_names(tables, out):
    out.write("rooms", tables["rooms"].drop("room_name"))


@pytest.fixture
def source(build):
    return build(
        rooms=[make_keyed_row("r1", room_name="Blue")], openings=[make_keyed_row("o1")]
    )


def test_target_exposes_written_and_unmodified_tables(spark, source, tmp_path):
    run_step(spark, source, tmp_path, drop_names)
    published = Database(spark, tmp_path)
    assert "room_name" not in published["rooms"].columns
    assert sorted_values(published["openings"], "id") == ["o1"]
    assert set(published) == set(Database(spark, source))
    declared_df = DeclaredTables(spark, tmp_path)["rooms"].select("id", "room_name")
    assert records(declared_df) == [{"id": "r1", "room_name": None}]
    with pytest.raises(KeyError, match="no table"):
        published["unknown"]


def test_failed_check_publishes_nothing_and_preserves_unrelated_files(
    spark, source, tmp_path
):
    def step(tables, out):
        out.require_empty(out.save("rooms", tables["rooms"]), "there are rooms")

    (tmp_path / "notes.txt").write_text("not ours")
    with pytest.raises(IntegrityError, match="there are rooms"):
        run_step(spark, source, tmp_path, step)
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_failed_write_rolls_back_other_tables(spark, source, tmp_path):
    def step(tables, out):
        out.write("openings", tables["openings"])
        out.write("rooms", tables["rooms"].selectExpr("CAST(id AS INT)"))

    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        run_step(spark, source, tmp_path, step)
    assert not list(tmp_path.iterdir())


def test_migration_killed_before_manifest_commit_publishes_nothing_and_can_rerun(
    spark, messy, tmp_path, monkeypatch
):
    original_move = files.move_file

    def interrupt_on_final_manifest(spark, path, destination):
        assert Path(urlparse(path).path).is_file(), "only single files may be moved"
        if destination.endswith(f"{tmp_path}/{MANIFEST}"):
            raise KeyboardInterrupt
        original_move(spark, path, destination)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(files, "move_file", interrupt_on_final_manifest)
        patch.setattr(files.TempFolder, "remove", lambda folder: None)
        legacy_migration(spark, messy, tmp_path)
    (orphan_dir,) = tmp_path.glob("tables-*")
    assert (orphan_dir / "screenings.parquet").exists() and not list(
        Database(spark, tmp_path)
    )

    assert_matches_sql_spec(
        legacy_migration(spark, messy, tmp_path), "legacy_migration", messy
    )
    assert orphan_dir.exists() and orphan_dir.name not in Database(
        spark, tmp_path
    ).path("screenings")


def test_tables_are_retained_if_manifest_is_written_despite_error(
    spark, source, tmp_path, monkeypatch
):
    def copy_and_fail(spark, path, destination):
        files.write_text(spark, destination, files.read_text(spark, path))
        raise OSError("timed out")

    monkeypatch.setattr(files, "move_file", copy_and_fail)
    with pytest.raises(OSError, match="timed out"):
        run_step(spark, source, tmp_path, drop_names)
    assert sorted_values(Database(spark, tmp_path)["rooms"], "id") == ["r1"]


def test_first_commit_wins_for_concurrent_runs_on_same_target(spark, source, tmp_path):
    def step_with_concurrent_run(tables, out):
        out.write("rooms", tables["rooms"].limit(0))
        run_step(spark, source, tmp_path, drop_names)

    with pytest.raises(FileExistsError):
        run_step(spark, source, tmp_path, step_with_concurrent_run)
    assert sorted_values(Database(spark, tmp_path)["rooms"], "id") == ["r1"]
    assert len(list(tmp_path.glob("tables-*"))) == 1


def test_published_target_is_never_overwritten(spark, source, tmp_path):
    run_step(spark, source, tmp_path, drop_names)
    with pytest.raises(FileExistsError):
        run_step(spark, source, tmp_path, drop_names)


def test_rejects_target_equal_to_source(spark, source):
    with pytest.raises(ValueError, match="source"):
        run_step(spark, source, f"{source}/", drop_names)


def test_plan_resumes_after_last_completed_stage(spark, source, build, tmp_path):
    calls = []

    def first_step(tables, out):
        calls.append("first")
        drop_names(tables, out)

    def final_step(tables, out):
        calls.append("final")
        out.write("copy", tables["rooms"])
        if len(calls) == 2:
            raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        run_plan(spark, source, tmp_path, {"first": first_step}, final_step)
    assert not is_published(spark, tmp_path)
    for _ in range(2):
        result = run_plan(spark, source, tmp_path, {"first": first_step}, final_step)
    assert calls == ["first", "final", "final"]
    assert "room_name" not in result["copy"].columns
    with pytest.raises(FileExistsError, match="result of a run on"):
        run_plan(spark, build(), tmp_path, {"first": first_step}, final_step)
    write_rows(
        Path(source) / "rooms.parquet",
        "rooms",
        [make_keyed_row("r1"), make_keyed_row("r2")],
    )
    with pytest.raises(FileExistsError, match="has changed"):
        run_plan(spark, source, tmp_path, {"first": first_step}, final_step)


def test_scratch_tables_use_shared_root_and_are_deleted_on_scope_exit(spark):
    with scratch_scope():
        scratch_file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert scratch_file.exists()
        assert scratch_file.is_relative_to(urlparse(get_scratch_root(spark)).path)
    assert not scratch_file.parent.exists()
