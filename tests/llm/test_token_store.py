"""Test the wavelet matrix against NumPy arrays and token store shards against source documents."""

import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from hireloom.llm.jobs import WORD_VOCABULARY_FILE, store_tokens
from hireloom.llm.token_store import TokenStore, write_token_store
from hireloom.llm.tokenizing import vocabulary_path
from hireloom.llm.wavelet import WaveletMatrix
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    packed,
    random_text,
)
from tests.support import assert_same_rows, collect_by_key, stored

ROWS = [
    *((doc_id, random_text(doc_id, 3 * doc_id)) for doc_id in range(40, 0, -1)),
    *EDGE_CASE_ROWS,
]


@pytest.mark.parametrize("length", [0, 1, 63, 64, 511, 512, 513, 70_000])
@pytest.mark.parametrize("ids_below", [1, 2, 5, 50_000, 2**32])
def test_wavelet_matrix_queries_match_numpy(length, ids_below):
    ids = np.random.default_rng(length).integers(
        ids_below, size=length, dtype=np.uint32
    )
    matrix = WaveletMatrix.of(ids)
    assert np.array_equal(matrix.unpacked(), ids)
    assert np.array_equal(matrix.access(np.arange(length)), ids)
    start, end = length // 3, length // 2
    for token in {-1, 0, 1, ids_below - 1, ids_below, *ids[:3].tolist()}:
        assert np.array_equal(matrix.occurrences(token), np.flatnonzero(ids == token))
        assert matrix.count(token) == np.sum(ids == token)
        assert matrix.count(token, start, end) == np.sum(ids[start:end] == token)


def test_wavelet_matrix_size_is_bounded_by_id_bit_width():
    matrix = WaveletMatrix.of(np.arange(100_000) % 1000)
    assert sum(len(plane.packed) for plane in matrix.planes) <= 10 * (100_000 // 8 + 64)


def write(spark, rows, output_dir):
    vocabulary = vocabulary_path(WORD_VOCABULARY_FILE)
    return write_token_store(
        documents(spark, rows), str(output_dir), vocabulary, 2, shard_tokens=500
    )


def expected_store_entries(rows):
    start = 0
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    ):
        ids = reference_token_ids(text, 2)
        yield doc_id, start, ids
        start += len(ids)


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("tokens") / "store"
    write(spark, ROWS, store_dir)
    assert len(list(store_dir.glob("*.zstd.parquet"))) > 10
    return TokenStore(spark, str(store_dir))


@pytest.fixture(scope="module")
def tokens():
    return [
        {"position": start + offset, "doc_id": doc_id, "offset": offset, "token": token}
        for doc_id, start, ids in expected_store_entries(ROWS)
        for offset, token in enumerate(ids)
    ]


def test_documents_are_stored_in_doc_id_order(store):
    expected = [
        {"doc_id": doc_id, "start": start, "n_tokens": len(ids), "ids": packed(ids)}
        for doc_id, start, ids in expected_store_entries(ROWS)
    ]
    assert_same_rows(store.documents(), expected)


def test_counts_returns_token_frequencies(store, tokens):
    counts = Counter(row["token"] for row in tokens)
    query_ids = [2, 2, 49_000, 10**6, *(token for token, _ in counts.most_common(3))]
    assert collect_by_key(store.counts(query_ids), "token", "occurrences") == {
        t: counts[t] for t in query_ids
    }


def test_occurrences_returns_token_positions(store, tokens):
    token = tokens[500]["token"]
    columns = ("position", "doc_id", "offset")
    expected = [
        {name: row[name] for name in columns} for row in tokens if row["token"] == token
    ]
    assert_same_rows(store.occurrences(token), expected)


def test_tokens_at_ignores_duplicate_and_invalid_positions(spark, store, tokens):
    valid_positions = [*range(0, len(tokens) - 1, 97), len(tokens) - 1]
    query_rows = [
        (position,) for position in [*valid_positions, 0, -1, len(tokens), None]
    ]
    actual_df = store.tokens_at(spark.createDataFrame(query_rows, "position long"))
    assert_same_rows(actual_df, [tokens[position] for position in valid_positions])


def test_empty_input_creates_empty_store_that_cannot_be_overwritten(spark, tmp_path):
    assert write(spark, [], tmp_path / "store").documents().isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        write(spark, ROWS[:1], tmp_path / "store")


def test_store_tokens_job_round_trip(spark, sample):
    rows = [(row["doc_id"], row["text"]) for row in stored(sample, "documents")]
    expected = [
        dict(
            doc_id=doc_id,
            start=start,
            n_tokens=len(ids),
            ids_crc32=zlib.crc32(packed(ids)),
        )
        for doc_id, start, ids in expected_store_entries(rows)
    ]
    assert_same_rows(store_tokens(spark, sample), expected)
