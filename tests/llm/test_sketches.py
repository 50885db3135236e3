"""Tests for bottom-k sketch estimates against exact shingle sets."""

import math
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from hireloom.llm.jobs import fingerprint_documents
from hireloom.llm.shingles import shingle_set
from hireloom.llm.sketches import (
    sketch_to_json,
    containment,
    distinct_shingles,
    merge_sketches,
    merged,
    resemblance,
    compute_sketch,
)
from hireloom.operators.frames import select_columns
from tests.llm.corpora import EDGE_CASE_ROWS, documents, words
from tests.support import assert_rows, collect_by_key, records

WORDS = words(Random(0), 20_000)


def stretch(start, num_shingles):
    """Return a text with `num_shingles` five-word shingles, beginning at `WORDS[start]`."""
    return " ".join(WORDS[start : start + num_shingles + 4])


def compare(spark, pairs, k=128):
    rows = [(n, *pair) for n, pair in enumerate(pairs)]
    texts = spark.createDataFrame(rows, "n int, a string, b string")
    sketches = select_columns(
        texts, "n", a=compute_sketch("a", k), b=compute_sketch("b", k)
    )
    metrics = {
        "resemblance": resemblance("a", "b", k),
        "containment": containment("a", "b", k),
        "own": distinct_shingles("a", k),
        "union": distinct_shingles(merged("a", "b", k), k),
    }
    estimates = collect_by_key(select_columns(sketches, "n", **metrics), "n", *metrics)
    return [estimates[n] for n in range(len(pairs))]


def test_estimates_are_exact_for_small_sets(spark):
    pairs = [
        (stretch(0, 40), stretch(10, 90)),
        ("Two  WORDS", "two words"),
        (None, ""),
        (None, "word"),
        ("word", None),
    ]
    assert compare(spark, pairs) == [
        (0.3, 0.75, 40, 100),
        (1, 1, 1, 1),
        (1, 1, 0, 0),
        (0, 1, 0, 1),
        (0, 0, 1, 1),
    ]


def test_estimates_are_within_tolerance_for_large_sets(spark):
    shifts = range(0, 6001, 1000)
    estimates = compare(
        spark, [(stretch(0, 6000), stretch(shift, 9000)) for shift in shifts], k=512
    )
    for shift, (jaccard, containment_ratio, left_size, union_size) in zip(
        shifts, estimates, strict=True
    ):
        assert jaccard == pytest.approx((6000 - shift) / (9000 + shift), abs=0.06)
        assert containment_ratio == pytest.approx((6000 - shift) / 6000, abs=0.08)
        assert (left_size, union_size) == pytest.approx((6000, 9000 + shift), rel=0.15)


def test_containment_in_much_larger_text_is_null(spark):
    assert compare(spark, [(stretch(0, 1), stretch(0, 19_000))], k=8)[0][1] is None


def test_merged_chunk_sketches_equal_full_text_sketch(spark):
    chunks = [(1, stretch(start, 500)) for start in range(0, 5000, 500)]
    rows = [
        *chunks,
        chunks[0],
        (2, stretch(0, 5000)),
        (3, None),
        (None, "no id"),
        (None, ""),
    ]
    sketches = documents(spark, rows).withColumn("sketch", compute_sketch("text"))
    actual = collect_by_key(merge_sketches(sketches, ["doc_id"]), "doc_id", "sketch")
    assert actual[1] == actual[2] == sorted(set(actual[2]))
    assert {key: len(sketch) for key, sketch in actual.items()} == {
        1: 128,
        2: 128,
        3: 0,
        None: 1,
    }


def test_edge_case_fingerprints_depend_only_on_words(spark):
    sketches = documents(spark, EDGE_CASE_ROWS).withColumn(
        "sketch", compute_sketch("text")
    )
    actual = records(
        select_columns(sketches, "text", fingerprint=sketch_to_json("sketch"))
    )
    pairs = {((row["text"] or "").strip(), row["fingerprint"]) for row in actual}
    assert len(actual) == len(EDGE_CASE_ROWS)
    assert (
        len(pairs) == len(dict(pairs)) == len({fingerprint for _, fingerprint in pairs})
    )
    assert dict(pairs)[""] == "[]"


def test_empty_input_returns_no_sketches(spark):
    sketches = documents(spark, []).withColumn("sketch", compute_sketch(F.col("text")))
    assert merge_sketches(sketches, ["source"]).isEmpty()


def test_sketch_equals_k_smallest_shingle_hashes(spark):
    tokens = Random(1).choices(WORDS[:3], k=900)
    shingles = {" ".join(tokens[start : start + 5]) for start in range(len(tokens) - 4)}
    hashes = sorted(shingle_set(shingle.encode(), 5).item() for shingle in shingles)
    assert len(set(hashes)) == len(shingles) > 128
    sketches = documents(spark, [(1, " ".join(tokens))]).select(compute_sketch("text"))
    assert sketches.first()[0] == hashes[:128]


@pytest.mark.parametrize(
    "rows", [[*EDGE_CASE_ROWS, (1, stretch(0, 40)), (2, stretch(10, 40))], []]
)
def test_job_computes_similarity_to_next_row_for_edge_cases(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    sorted_rows = sorted(
        rows, key=lambda row: (-math.inf if row[0] is None else row[0], row[1] or "")
    )
    shingle_sets = [
        set(shingle_set((text or "").encode(), 5)) for _, text in sorted_rows
    ]
    similarities = [
        len(a & b) / len(a | b) if a | b else 1.0
        for a, b in pairwise(shingle_sets + shingle_sets[:1])
    ]
    actual = fingerprint_documents(spark, str(tmp_path)).select("doc_id", "near_next")
    assert_rows(
        actual, *zip((doc_id for doc_id, _ in sorted_rows), similarities, strict=True)
    )
