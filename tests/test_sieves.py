"""Bloom filters give no false negatives and few false positives, regardless of key count."""

import pytest
from pyspark.sql import functions as F

from hireloom.operators import sieves
from hireloom.operators.joins import sifted
from hireloom.session import BLOOM_FILTER_KEYS_SETTING
from hireloom.sources.scratch import materialize
from hireloom.sources.sizes import estimate_bytes, fits_broadcast
from tests.support import measure_bytes_read, records, settings

ROWS = 24_000


def make_wide_rows(spark, num_partitions):
    text = F.concat(*(F.sha2(F.concat_ws(" ", "id", F.lit(n)), 512) for n in range(4)))
    key = F.expr("nullif(id, 0) AS key")
    return spark.range(ROWS, numPartitions=num_partitions).select(
        key, text.alias("text")
    )


def every_fourth_key(spark):
    return spark.range(0, ROWS, 4).selectExpr("nullif(id, 0) AS id")


@pytest.mark.parametrize("layout", ["many files", "one file", "no files"])
def test_keys_over_filter_capacity_are_sharded_with_few_false_positives(
    spark, monkeypatch, layout
):
    df = make_wide_rows(spark, 1 if layout == "one file" else 24)
    df = df if layout == "no files" else materialize(df)
    filter_word_counts = []

    def filter_spy(*args, **kwargs):
        filter_word_counts.append(args[3])
        return sifted(*args, **kwargs)

    monkeypatch.setattr(sieves, "sifted", filter_spy)
    with settings(spark, {BLOOM_FILTER_KEYS_SETTING: "1500"}):
        splits = sieves.split_by_bloom_filter(df, "key", every_fourth_key(spark))
    passed_keys, rejected_keys = (
        [row["key"] or 0 for row in records(split.select("key"))] for split in splits
    )
    assert sorted(passed_keys + rejected_keys) == list(range(ROWS))
    assert all(key % 4 for key in rejected_keys)
    assert len(passed_keys) < 1.05 * ROWS / 4
    assert len(filter_word_counts) == 4 and max(filter_word_counts) < 1500


def test_each_file_is_read_once_across_shards(spark):
    df = materialize(make_wide_rows(spark, 24))
    with settings(spark, {BLOOM_FILTER_KEYS_SETTING: "1500"}):
        keys_df = every_fourth_key(spark)
        bytes_read = measure_bytes_read(
            spark, lambda: sieves.bloom_filter_rows(df, "key", keys_df)
        )
    assert 0.9 < bytes_read / estimate_bytes(df) < 1.5


@pytest.mark.parametrize(
    "types", [("int", "long"), ("long", "short"), ("string", "long")]
)
def test_equal_keys_of_different_types_pass_bloom_filter(spark, types):
    df = spark.range(ROWS).select(F.col("id").cast(types[0]).alias("key"))
    keys_df = spark.range(0, ROWS, 4).select(F.col("id").cast(types[1]))
    passed_keys = {
        int(row["key"]) for row in records(sieves.bloom_filter_rows(df, "key", keys_df))
    }
    assert passed_keys >= set(range(0, ROWS, 4)) and len(passed_keys) < 1.05 * ROWS / 4


def test_empty_key_set_returns_no_rows(spark):
    assert sieves.bloom_filter_rows(
        make_wide_rows(spark, 2), "key", spark.range(0)
    ).isEmpty()


def test_broadcast_check_uses_uncompressed_size(spark):
    df = materialize(spark.range(200).withColumn("text", F.repeat(F.lit("x"), 100_000)))
    assert estimate_bytes(df) < 1 << 20
    assert not fits_broadcast(df) and fits_broadcast(df.filter("id < 10"))
