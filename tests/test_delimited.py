"""Test that CSV parsing returns the same records for any input split. The files are synthetic."""

import csv
import gzip
from collections import Counter
from random import Random

import pytest

from hireloom.errors import UnreadableExportError
from hireloom.sources.delimited import read_delimited
from tests.support import assert_rows, records, settings


def override_split_size(spark, split_bytes):
    return settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": str(split_bytes),
            "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
        },
    )


@pytest.mark.parametrize(("separator", "line_end"), [(",", "\r\n"), ("\t", "\n")])
def test_file_with_quoted_newlines_is_read_in_parallel(
    spark, tmp_path, separator, line_end
):
    rng = Random(1)
    tokens = [
        "a",
        "é",
        " ",
        '"',
        "\n",
        "\r\n",
        separator,
        f"x{separator}y{separator}z\n",
    ]
    rows = [
        [str(n), *("".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in "bc")]
        for n in range(2000)
    ]
    # This cell spans several splits, and each of its lines looks like a record.
    rows[900][1] = f"1{separator}2{separator}3\n" * 3000
    with open(tmp_path / "export", "w", newline="") as file:
        csv.writer(file, delimiter=separator, lineterminator=line_end).writerows(
            ["abc", *rows]
        )

    with override_split_size(spark, 3001):
        header, parsed_df = read_delimited(spark, f"{tmp_path}/export", separator)
    assert header == ["a", "b", "c"] and len(parsed_df.inputFiles()) > 20
    assert Counter(tuple(row["cells"]) for row in records(parsed_df)) == Counter(
        map(tuple, rows)
    )


@pytest.mark.parametrize("split_bytes", [7, 1 << 20])
def test_malformed_records_do_not_affect_valid_records(spark, tmp_path, split_bytes):
    lines = [
        b"\xef\xbb\xbfa,b",
        b'1,5" disk',
        b"",
        b'"2"x,y',
        b"3,\xff",
        b"4",
        b',""',
        b'5,"x\ny"',
    ]
    (tmp_path / "export").write_bytes(b"\n".join([*lines, b'6,"open', b"7,end"]))
    with override_split_size(spark, split_bytes):
        header, parsed_df = read_delimited(spark, f"{tmp_path}/export", ",")
    assert header == ["a", "b"]
    valid_df = parsed_df.select("cells").dropna()
    assert_rows(valid_df, (["1", '5" disk'],), ([None, ""],), (["5", "x\ny"],))
    rejected_df = parsed_df.filter("cells IS NULL").selectExpr(
        "explode(split(record, '\n'))"
    )
    assert_rows(rejected_df, ('"2"x,y',), ("3,�",), ("4",), ('6,"open',), ("7,end",))


def test_directory_of_plain_and_gzipped_files_requires_matching_headers(
    spark, tmp_path
):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "2.csv.gz").write_bytes(gzip.compress(b'"a","b"\n3,"4\n"\n'))
    parsed_df = read_delimited(spark, str(tmp_path), ",").records
    assert_rows(parsed_df.select("cells"), (["1", "2"],), (["3", "4\n"],))
    (tmp_path / "3.csv").write_text("b,a\n5,6\n")
    with pytest.raises(UnreadableExportError, match="header"):
        read_delimited(spark, str(tmp_path), ",")
