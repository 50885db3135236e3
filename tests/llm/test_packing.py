"""Tests for minimum bin slack against brute force, and packed sequences against their sources."""

import zlib
from collections import Counter, defaultdict
from itertools import combinations
from math import ceil
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hireloom.llm.jobs import WORD_VOCABULARY_FILE, pack_documents
from hireloom.llm.packing import (
    assemble_sequences,
    split_into_chunks,
    assign_chunks_to_sequences,
    plan_bins,
)
from hireloom.llm.tokenizing import tokenize, vocabulary_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    packed,
    random_text,
)
from tests.support import assert_same_rows, records, stored


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=11))
def test_each_bin_minimizes_slack_and_includes_longest_chunk(lengths):
    remaining = Counter(lengths)
    for pattern, num_bins in plan_bins(Counter(lengths), 30):
        for _ in range(num_bins):
            *others, longest = sorted(remaining.elements())
            subsets = (
                c for size in range(len(others) + 1) for c in combinations(others, size)
            )
            max_fill = max(
                total for total in (longest + sum(c) for c in subsets) if total <= 30
            )
            assert pattern <= remaining and longest in pattern
            assert sum(pattern.elements()) == max_fill
            remaining -= pattern
    assert not remaining


def test_uses_fewer_bins_than_first_fit_decreasing():
    assert sum(num_bins for _, num_bins in plan_bins({5: 1, 4: 2, 3: 1, 2: 2}, 10)) == 2


def test_plan_size_does_not_grow_with_corpus_size():
    rng = Random(0)
    histogram = {length: rng.randrange(10**9, 10**10) for length in range(1, 257)}
    assert len(list(plan_bins(histogram, 256))) < 4 * 256


def split_into_pieces(rows, capacity):
    for doc_id, text in rows:
        ids = reference_token_ids(text, 1)
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield dict(
                doc_id=doc_id,
                piece=chunk_index,
                start=start,
                length=len(chunk),
                ids=packed(chunk),
            )


def check_contiguous_sequences(assignments, capacity):
    sequences = defaultdict(list)
    for row in sorted(assignments, key=lambda row: row["offset"]):
        chunks = sequences[row["sequence_id"]]
        assert row["offset"] == sum(chunk["length"] for chunk in chunks)
        assert row["offset"] + row["length"] <= capacity
        chunks.append(row)
    assert sorted(sequences) == list(range(len(sequences)))
    return sequences


def test_packs_every_chunk_without_overlap(spark):
    rows = [
        *((doc_id, random_text(doc_id, doc_id)) for doc_id in range(60)),
        *((doc_id, "a length that very many share") for doc_id in range(100, 400)),
        (400, "a " * 63),
        (401, "a " * 64),
        *EDGE_CASE_ROWS,
    ]
    tokens = tokenize(
        documents(spark, rows), vocabulary_path(WORD_VOCABULARY_FILE), end_id=1
    )
    extra_columns = dict.fromkeys(["row", "rank", "copies", "offset"], F.lit("extra"))
    assignments = assign_chunks_to_sequences(
        split_into_chunks(tokens, 64).withColumns(extra_columns), 64
    )
    assert_same_rows(
        assignments.drop("sequence_id", *extra_columns),
        list(split_into_pieces(rows, 64)),
    )

    sequences = check_contiguous_sequences(records(assignments), 64)
    expected = [
        {
            "sequence_id": sequence_id,
            "ids": b"".join(chunk["ids"] for chunk in chunks),
            "doc_ids": [chunk["doc_id"] for chunk in chunks],
            "offsets": [chunk["offset"] for chunk in chunks],
        }
        for sequence_id, chunks in sequences.items()
    ]
    assert_same_rows(assemble_sequences(assignments), expected)


def test_empty_input_returns_no_sequences(spark):
    tokens = tokenize(
        documents(spark, []), vocabulary_path(WORD_VOCABULARY_FILE), end_id=1
    )
    assert assign_chunks_to_sequences(split_into_chunks(tokens)).isEmpty()


def test_rejects_chunk_longer_than_capacity(spark):
    with pytest.raises(ValueError, match="between 1 and 8"):
        assign_chunks_to_sequences(
            spark.sql("SELECT 1 AS doc_id, 0 AS piece, 9 AS length"), 8
        )


def test_job_sequence_count_is_near_optimal(spark, sample):
    assignments = pack_documents(spark, sample)
    rows = [(row["doc_id"], row["text"]) for row in stored(sample, "documents")]
    expected = list(split_into_pieces(rows, 4096))
    for chunk in expected:
        chunk["ids_crc32"] = zlib.crc32(chunk.pop("ids"))
    assert_same_rows(assignments.drop("sequence_id", "offset"), expected)
    lower_bound = ceil(sum(chunk["length"] for chunk in expected) / 4096)
    assert (
        len(check_contiguous_sequences(records(assignments), 4096)) <= lower_bound + 1
    )
