"""Test that segmented encoding matches full-text encoding by the tokenizers library."""

import json
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hireloom.llm import segments
from hireloom.llm.jobs import WORD_VOCABULARY_FILE
from hireloom.llm.tokenizing import encode_batches, tokenize, vocabulary_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    packed,
    random_text,
)
from tests.support import assert_same_rows

EDGE_CASE_FRAGMENTS = [
    *"aZ9 \n\t.,'|<éÉİß×÷Σж語🙂́̌ \u0085 　\x1c",
    *("'s", "'ll", "  ", "word", "<|endoftext|>", "<|ENDOFTEXT|>"),
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"), max_size=25
).map("".join)


def encode_texts(texts, name):
    batch = pa.record_batch(
        {"doc_id": range(len(texts)), "text": pa.array(texts, pa.string())}
    )
    batches = encode_batches([batch], vocabulary_path(name), end_id=7)
    return [
        ids for encoded_batch in batches for ids in encoded_batch["ids"].to_pylist()
    ]


@pytest.mark.parametrize("name", [WORD_VOCABULARY_FILE, "byte_bpe_50k.json"])
@settings(max_examples=300, deadline=None, database=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=6))
def test_segmentation_preserves_token_ids(name, texts):
    assert encode_texts(texts, name) == [
        packed(reference_token_ids(text, 7, name)) for text in texts
    ]


def test_unrecognized_tokenizer_config_falls_back_to_full_text(tmp_path):
    spec = json.loads(
        Path(vocabulary_path("byte_bpe_50k.json")).read_text(encoding="utf-8")
    )
    spec["pre_tokenizer"]["add_prefix_space"] = True
    path = tmp_path / "prefixed.json"
    path.write_text(json.dumps(spec))
    text = "one,two\nthree"
    assert encode_texts([text], str(path)) == [
        packed(reference_token_ids(text, 7, str(path)))
    ]


def test_segment_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(segments, "_REMEMBERED_BYTES", 2000)
    for seed in (1, 2, 1, 3, 2):
        text = random_text(seed, 200)
        assert encode_texts([text], WORD_VOCABULARY_FILE) == [
            packed(reference_token_ids(text, 7))
        ]


def test_edge_case_rows_match_reference_encoding(spark):
    tokens_df = tokenize(
        documents(spark, EDGE_CASE_ROWS),
        vocabulary_path(WORD_VOCABULARY_FILE),
        end_id=1,
    )
    expected = [
        {"doc_id": doc_id, "ids": packed(reference_token_ids(text, 1))}
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(tokens_df, expected)


def test_invalid_utf8_bytes_are_replaced(spark):
    # The text is deliberately corrupted for this test.
    docs_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    tokens_df = tokenize(docs_df, vocabulary_path(WORD_VOCABULARY_FILE), end_id=1)
    assert tokens_df.first()["ids"] == packed(reference_token_ids("a�b", 1))
