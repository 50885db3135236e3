"""A table's uncompressed size is the same whether taken from Parquet footers or a scan."""

from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hireloom.sources.sizes import fits_broadcast, measure_uncompressed_bytes

# Includes a long repeated string, which Parquet dictionary encoding stores only once.
TEXTS = ["größe " * 20_000, None, "", "short"] * 100
TEXT_BYTES = sum(len(text.encode()) for text in TEXTS if text)
TABLE = pa.table({"id": range(400), "text": TEXTS, "unset": pa.nulls(400, pa.string())})


def measure_size_and_job_count(df, *columns):
    context = df.sparkSession.sparkContext
    tag = uuid4().hex
    context.addJobTag(tag)
    try:
        size = measure_uncompressed_bytes(df, columns)
    finally:
        context.removeJobTag(tag)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    return size, len(context._jsc.sc().statusTracker().getJobIdsForTag(tag))


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("sizes") / "a name with spaces")
    spark.createDataFrame(TABLE).repartition(3).write.parquet(folder)
    return spark.read.parquet(folder)


def test_repeated_strings_are_sized_from_footers_without_spark_job(written):
    assert measure_size_and_job_count(written, "id", "text", "unset") == (
        TEXT_BYTES + 400 * 48,
        0,
    )


def test_broadcast_check_counts_only_selected_columns(written):
    assert fits_broadcast(written, "id", "unset") and not fits_broadcast(
        written, "id", "text"
    )


def test_falls_back_to_scan_for_transformed_dataframe(written):
    doubled_df = written.selectExpr("repeat(text, 2) AS text")
    assert measure_size_and_job_count(doubled_df, "text") == (
        2 * TEXT_BYTES + 400 * 16,
        1,
    )


@pytest.mark.parametrize("statistics", [True, False])
def test_size_includes_all_row_groups_written_by_pyarrow(spark, tmp_path, statistics):
    pq.write_table(
        TABLE, tmp_path / "t.parquet", row_group_size=150, write_statistics=statistics
    )
    df = spark.read.parquet(str(tmp_path))
    assert measure_uncompressed_bytes(df, ["text"]) == TEXT_BYTES + 400 * 16


@pytest.mark.parametrize(
    ("text", "how"),
    [("abc", {"format": "json"}), ("abc", {"partitionBy": "text"}), ("", {})],
    ids=["no footer", "a partition column", "a size of 0"],
)
def test_falls_back_to_scan_without_reliable_footer_statistics(
    spark, tmp_path, text, how
):
    spark.range(10).selectExpr("id", f"'{text}' AS text").write.save(
        str(tmp_path / "t"), **how
    )
    df = spark.read.load(str(tmp_path / "t"), how.get("format"))
    assert measure_size_and_job_count(df, "text") == (10 * (len(text) + 16), 1)
