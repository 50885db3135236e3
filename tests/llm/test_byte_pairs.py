"""Test that byte-level BPE encoding matches tiktoken and that decoding restores the text."""

import unicodedata
from functools import cache
from itertools import pairwise
from random import Random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from hireloom.llm.byte_pairs import (
    SPLIT_PATTERN,
    Vocabulary,
    decode_byte_pairs,
    encode_byte_pairs,
    load_vocabulary,
    read_ranks,
)
from hireloom.llm.jobs import BYTE_BPE_RANKS_FILE, round_trip_byte_bpe
from hireloom.llm.tokenizing import vocabulary_path
from tests.llm.corpora import EDGE_CASE_ROWS, checksum, documents, packed
from tests.support import assert_rows, records, stored

RANKS = vocabulary_path(BYTE_BPE_RANKS_FILE)
BYTES = {bytes([byte]): byte for byte in range(256)}


@cache
def library(path=RANKS):
    ranks = read_ranks(path)
    return tiktoken.Encoding(
        path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def reference_token_ids(text, path=RANKS):
    return packed(library(path).encode_ordinary(text or ""))


def assert_matches_reference(texts, path=RANKS):
    ids = load_vocabulary(path).encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [reference_token_ids(text, path) for text in texts]
    assert load_vocabulary(path).decode(ids).to_pylist() == [
        text.encode() for text in texts
    ]


def naive_bpe_encode(word, ranks):
    parts = [word] if word in ranks else [bytes([byte]) for byte in word]
    while merges := [
        (ranks[a + b], index)
        for index, (a, b) in enumerate(pairwise(parts))
        if a + b in ranks
    ]:
        _, index = min(merges)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return packed([ranks[part] for part in parts])


@settings(max_examples=60, deadline=None)
@given(
    st.lists(st.text("aelst' \n\t.=01é日🙂\x1c\x85\xa0 \x00", max_size=80), max_size=20)
)
def test_arbitrary_texts_match_tiktoken(texts):
    assert_matches_reference(texts)


@pytest.mark.parametrize("name", ["byte_bpe_50k.tiktoken", BYTE_BPE_RANKS_FILE])
def test_single_and_concatenated_tokens_match_tiktoken(name):
    path = vocabulary_path(name)
    tokens = [token.decode(errors="ignore") for token in read_ranks(path)]
    rng = Random(1)
    concatenated = ["".join(rng.choices(tokens, k=20)) for _ in range(2000)]
    assert_matches_reference([*tokens, *concatenated, "<|endoftext|>"], path)


def test_all_assigned_unicode_characters_match_tiktoken():
    characters = map(chr, range(0x110000))
    assigned = [
        c for c in characters if unicodedata.category(c) not in ("Cn", "Co", "Cs")
    ]
    assert_matches_reference([f"{c}'s  {c}" for c in assigned])


@pytest.mark.parametrize("seed", range(40))
def test_shuffled_merge_ranks_match_naive_bpe(seed):
    rng = Random(seed)
    tokens = sorted({bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(30)})
    ranks = BYTES | {
        token: 300 + n for n, token in enumerate(rng.sample(tokens, len(tokens)))
    }
    words = ["".join(rng.choices("aab", k=rng.randint(1, 40))) for _ in range(150)]
    ids = Vocabulary(ranks).encode(pa.array(words))
    assert ids.to_pylist() == [naive_bpe_encode(word.encode(), ranks) for word in words]


def test_round_trips_very_long_words():
    letters = "".join(Random(1).choices("etaoinshr", k=1_000_000))
    assert_matches_reference(
        [letters[:20_000], "." * 20_001, "ha" * 10_000, " " * 5_000 + "x"]
    )
    vocabulary = load_vocabulary(RANKS)
    texts = pa.array([letters, "a" * 1_000_001])
    assert vocabulary.decode(vocabulary.encode(texts)) == texts.cast(pa.binary())


@pytest.mark.parametrize("ids", [packed([256]), packed([301]), b"\x01\x00"])
def test_decode_rejects_invalid_token_ids(ids):
    with pytest.raises(ValueError, match="id"):
        Vocabulary(BYTES | {b"ab": 300}).decode(pa.array([ids]))


def test_vocabulary_must_contain_every_byte():
    with pytest.raises(ValueError, match="every byte"):
        Vocabulary({b"a": 0}).encode(pa.array(["a"]))


@pytest.mark.parametrize("block_bytes", [1, 1 << 20])
def test_round_trips_edge_cases_at_any_block_size(spark, block_bytes):
    encoded = encode_byte_pairs(
        documents(spark, EDGE_CASE_ROWS), RANKS, block_bytes=block_bytes
    )
    expected = (
        (doc_id, reference_token_ids(text), (text or "").encode())
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert_rows(
        encoded.withColumn("decoded", decode_byte_pairs("ids", RANKS)), *expected
    )


def test_decodes_null_ids_and_partial_utf8_characters(spark):
    first_byte = "𓀀".encode()[:1]
    ids = spark.createDataFrame(
        [(None,), (packed([read_ranks(RANKS)[first_byte]]),)], "ids binary"
    )
    assert_rows(ids.select(decode_byte_pairs("ids", RANKS)), (b"",), (first_byte,))


def test_empty_input_returns_no_rows(spark):
    assert records(encode_byte_pairs(documents(spark, []), RANKS)) == []


def test_job_matches_tiktoken_on_sample_data(spark, sample):
    expected = [
        (
            row["doc_id"],
            len(ids) // 4,
            checksum(ids),
            checksum((row["text"] or "").encode()),
        )
        for row in stored(sample, "documents")
        for ids in [reference_token_ids(row["text"])]
    ]
    assert_rows(round_trip_byte_bpe(spark, sample), *expected)
