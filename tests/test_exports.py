"""Test that exports are lossless and imports quarantine bad records. The files are synthetic."""

import gzip
from datetime import date
from decimal import Decimal
from shutil import copytree

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from hireloom.functions.times import DEFAULT_RUN_TIME
from hireloom.jobs.sync.imports import (
    AUDIT_REPORT,
    IMPORT_QUARANTINE,
    audit_exports,
    import_exports,
)
from hireloom.model.tables import (
    APPLICATIONS,
    ASSIGNMENTS,
    OPENINGS,
    PROFILES,
    RATINGS,
    ROOMS,
    SCHEMAS,
    SCREENINGS,
)
from hireloom.sources.exports import FORMATS, export_table, load_table
from tests.support import (
    assert_rows,
    assert_same_rows,
    at,
    collect_by_key,
    records,
    settings,
    sorted_values,
)

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        " a ",
        "\t",
        "a,b",
        "a\nb",
        "a\r\nb",
        "\r",
        '"',
        '""',
        ' "a" ',
        "\\",
        '\\"',
    ),
    *("\\N", "null", "#comment", "\x00", "\ufeffmark", "é😀\u2028", "long " * 60_000),
]


@pytest.mark.parametrize("file_format", FORMATS)
def test_round_trip_preserves_all_values(spark, tmp_path, file_format):
    schema = """text string, amount decimal(38,10), instant timestamp, day date, share float,
        flag boolean, big long, entries array<struct<name string, at timestamp>>"""
    timestamp = at("2026-03-08T05:30:00.000001")
    amount = Decimal("1234567890123456789012345678.0123456789")
    values = (amount, timestamp, date(2024, 2, 29), 0.1, False, 2**63 - 1)
    rows = [(text, *values, [(text, timestamp), None]) for text in EDGE_CASE_TEXTS]
    df = spark.createDataFrame([*rows, (None,) * 8, (None,) * 7 + ([],)], schema)

    export_table(df, f"{tmp_path}/export", file_format)
    loaded = load_table(spark, f"{tmp_path}/export", df.schema, file_format)
    assert records(loaded.rejects) == []
    assert loaded.rows.dtypes == df.dtypes
    assert_same_rows(loaded.rows, df)


@pytest.mark.parametrize(
    ("file_format", "content"),
    [
        ("csv", "id,size,tags\ngood,1,[1]\nbad,many,[x\n,2,\nlong,3,,extra\n"),
        (
            "json",
            '{"id":"good","size":1}\n{"id":"bad","size":"many","tags":["x"]}\n{"size":2}\n{"id":',
        ),
    ],
    ids=["csv", "json"],
)
def test_invalid_records_are_rejected_with_errors(
    spark, tmp_path, file_format, content
):
    (tmp_path / "export").write_text(content)
    schema = StructType.fromDDL("id string, size int, tags array<int>")
    loaded = load_table(
        spark, f"{tmp_path}/export", schema, file_format, required=["id"]
    )
    assert sorted_values(loaded.rows, "id") == ["good"]
    missing, malformed, mistyped = sorted(
        records(loaded.rejects), key=lambda row: row["errors"]
    )
    assert (missing["errors"], malformed["errors"][0]) == (["id"], "record")
    assert mistyped["errors"] == ["size", "tags"]
    assert "many" in mistyped["record"]


def test_export_rejects_unknown_format(spark, tmp_path):
    with pytest.raises(ValueError, match="unknown format"):
        export_table(spark.range(1), str(tmp_path), "xlsx")


def test_imports_directory_of_external_exports(spark, run, tmp_path):
    exports = {
        "rooms.csv": "colour,daily_end_time,id,created_at\nred,+60 ,r1,2026-01-01 09:00\n"
        "blue,60\t,r2,\nteal,1.0,r3,\ngrey,,,\n",
        "screener_assignments.tsv": 'role\tapplication_id\tscreener_id\n""\ta,1\t"s\n1"\n',
        "openings.json": '{"id":"o1","airtable_id":"L1","max_ctc_lpa":12.50,"updated_at":null}\n\n'
        '{"id":"o2","airtable_id":"L2","created_at":"2026-01-01T05:30:00+05:30"}\n'
        '{"id":"o3","airtable_id":"L3","max_ctc_lpa":1.005}\n{"id":"o4","airtable_id":"L4"} tail\n',
        "notes.txt": "no table",
    }
    for name, content in exports.items():
        (tmp_path / name).write_text(content)
    import_run = run(import_exports, str(tmp_path))
    tables = import_run.after

    assert_rows(
        import_run.result.drop("export_name", "skipped", "omitted_columns"),
        (None,) * 5,
        (ROOMS, "csv", 1, 3, ["colour"]),
        (ASSIGNMENTS, "tsv", 1, 0, []),
        (OPENINGS, "json", 2, 2, []),
    )
    assert collect_by_key(import_run.result, "table_name", "omitted_columns")[
        ASSIGNMENTS
    ] == ["assigned_at"]
    assert tables[ROOMS].schema == StructType.fromDDL(SCHEMAS[ROOMS])
    rooms = tables[ROOMS].select("id", "daily_end_time", "created_at")
    assert_rows(rooms, ("r1", 60, at("2026-01-01T09:00")))
    assert_rows(tables[ASSIGNMENTS], ("s\n1", "a,1", "", None))
    assert_rows(
        tables[OPENINGS].select("id", "max_ctc_lpa", "created_at", "updated_at"),
        ("o1", Decimal("12.5"), DEFAULT_RUN_TIME, None),
        ("o2", None, at("2026-01-01"), DEFAULT_RUN_TIME),
    )
    assert_rows(
        tables[IMPORT_QUARANTINE].drop("record", "reasons"),
        *[(ROOMS, ["daily_end_time"])] * 2,
        (ROOMS, ["id"]),
        (OPENINGS, ["max_ctc_lpa"]),
        (OPENINGS, ["record"]),
    )


def test_file_with_quoted_newlines_is_loaded_in_parallel(spark, tmp_path):
    lines = ["id,note", *(f'{n},"a\n{n},b"' for n in range(5000))]
    (tmp_path / "export").write_text("\n".join(lines))
    schema = StructType.fromDDL("id int, note string")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "15k"}):
        loaded = load_table(spark, f"{tmp_path}/export", schema, "csv")
    assert len(loaded.rows.inputFiles()) > 3
    assert collect_by_key(loaded.rows, "id", "note") == {
        n: f"a\n{n},b" for n in range(5000)
    }


@pytest.fixture(scope="module")
def unfitting(tmp_path_factory):
    """Write exports containing values that a plain cast would silently alter."""
    export_dir = tmp_path_factory.mktemp("unfitting")
    screenings = b"id,airtable_id,created_at\ns1,L1,09:30\ns2,L2,2026\ns3,L3,2026-01-05\ns4\ns5,,\n"
    (export_dir / "screenings.csv.gz").write_bytes(gzip.compress(screenings))
    (export_dir / "profiles_database.jsonl").write_text(
        '{"id":"p1","airtable_id":"L1","candidate_cost":1e-7,"is_draft":"perhaps"}\n'
        '{"id":"p2","airtable_id":"L2","notice_period":1.10,"communication_rating":3.0,'
        '"comments":{"z":[1.50],"a":"2"}}\n'
    )
    ratings = {"id": [1, 2], "candidate_id": ["L1", "L2"], "skill_id": ["k", "k"]}
    ratings = pa.table(ratings | {"self_rating": [3.7, 3.0]})
    pq.write_table(ratings, export_dir / "candidate_skill_map.parquet")
    costs = {
        "id": ["a1", "a2"],
        "airtable_id": ["L1", "L2"],
        "candidate_cost": [1.23456789, 1e10],
    }
    pq.write_table(pa.table(costs), export_dir / "applications_id.parquet")
    for name in ("rooms.xlsx", "notes.csv", "_SUCCESS"):
        (export_dir / name).write_text("anything")
    return export_dir


def test_import_quarantines_lossy_or_invalid_values_and_reports_every_export(
    run, unfitting
):
    import_run = run(import_exports, str(unfitting))
    assert_rows(
        import_run.after[IMPORT_QUARANTINE].drop("record"),
        *[(SCREENINGS, ["created_at"], ["incomplete_time"])] * 2,
        (SCREENINGS, ["record"], ["unreadable"]),
        (SCREENINGS, ["airtable_id"], ["missing"]),
        (PROFILES, ["is_draft", "candidate_cost"], ["unreadable", "rounded"]),
        (RATINGS, ["self_rating"], ["rounded"]),
        *[
            (APPLICATIONS, ["candidate_cost"], [reason])
            for reason in ("rounded", "out_of_range")
        ],
    )
    profiles = import_run.after[PROFILES].select(
        "notice_period", "communication_rating", "comments"
    )
    assert_rows(profiles, ("1.10", 3, '{"z":[1.50],"a":"2"}'))
    assert collect_by_key(
        import_run.result, "export_name", "skipped", "loaded_records"
    ) == {
        **dict.fromkeys(("screenings.csv.gz", "profiles_database.jsonl"), (None, 1)),
        "candidate_skill_map.parquet": (None, 1),
        "applications_id.parquet": (None, 0),
        "rooms.xlsx": ("unknown_format", None),
        "notes.csv": ("unknown_table", None),
    }


def test_audit_reports_conversion_issues_and_skipped_exports(run, unfitting, tmp_path):
    copytree(unfitting, tmp_path, dirs_exist_ok=True)
    for name in ("openings.parquet", "status_config.json.gz"):
        (tmp_path / name).write_text("not what its name says")
    (tmp_path / "screener_assignments.tsv").write_text(
        "role\tapplication_id\tscreener_id\tassigned_at\nscreener\ta1\tm1\t 9:30\n"
    )
    audit_run = run(audit_exports, str(tmp_path))
    assert_rows(
        audit_run.result,
        ("screenings.csv.gz", "s1", "created_at", "incomplete_time", "09:30"),
        ("screenings.csv.gz", "s2", "created_at", "incomplete_time", "2026"),
        ("screenings.csv.gz", None, None, "unreadable", "s4"),
        (
            "screener_assignments.tsv",
            "m1|a1|screener",
            "assigned_at",
            "incomplete_time",
            " 9:30",
        ),
        ("profiles_database.jsonl", "p1", "candidate_cost", "rounded", "1e-7"),
        ("profiles_database.jsonl", "p1", "is_draft", "unreadable", "perhaps"),
        ("profiles_database.jsonl", "p2", "notice_period", "number_as_text", "1.10"),
        ("candidate_skill_map.parquet", "1", "self_rating", "rounded", None),
        ("applications_id.parquet", "a1", "candidate_cost", "rounded", None),
        ("applications_id.parquet", "a2", "candidate_cost", "out_of_range", None),
        ("rooms.xlsx", None, None, "unknown_format", None),
        ("notes.csv", None, None, "unknown_table", None),
        ("openings.parquet", None, None, "unreadable_export", None),
        ("status_config.json.gz", None, None, "unreadable_export", None),
    )
    count_columns = ("records", "findings", "refused_records")
    report = collect_by_key(
        audit_run.after[AUDIT_REPORT], "export_name", *count_columns
    )
    assert len(report) == 9 and report["rooms.xlsx"] == (None, 1, None)
    assert report["screenings.csv.gz"] == (5, 3, 4)
    assert report["profiles_database.jsonl"] == (2, 3, 1)
