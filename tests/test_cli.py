"""Test that the CLI exposes every job and its parameters."""

from datetime import date

import pytest

from hireloom import cli
from hireloom.catalog import discover_jobs, writes_output
from hireloom.sources.database import Database
from tests.support import at, make_keyed_row, sorted_values


def test_every_job_has_a_subcommand():
    parser = cli.build_parser()
    for name, job in discover_jobs().items():
        paths = ["in", "out"] if writes_output(job) else ["in"]
        assert parser.parse_args([name, *paths]).job is job


def test_option_types_are_inferred_from_defaults():
    parse = cli.build_parser().parse_args
    assert parse(["booking_grid", "in", "--last-day", "2026-02-01"]).last_day == date(
        2026, 2, 1
    )
    assert parse(["merge_duplicate_applications", "in", "out", "--strict"]).strict
    options = parse(["full_cutover", "in", "out", "--run-time", "2026-05-01T08:00"])
    assert options.run_time == at("2026-05-01T08:00")
    with pytest.raises(SystemExit):
        parse(["shortlist_applicants", "in", "--size", "many"])


def test_command_publishes_tables_and_writes_result(
    spark, build, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    source = build(
        profiles_database=[
            make_keyed_row(name, candidate_id="X") for name in ("old", "young")
        ]
    )
    target = str(tmp_path / "target")
    result_path = str(tmp_path / "result")
    cli.main(
        [
            "prune_profiles_for_codes",
            source,
            target,
            "--codes",
            "X",
            "--result",
            result_path,
        ]
    )
    assert sorted_values(Database(spark, target)["profiles_database"], "id") == [
        "young"
    ]
    assert sorted_values(spark.read.parquet(result_path), "keep_rank") == [1]
