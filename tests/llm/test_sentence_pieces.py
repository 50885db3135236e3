"""Tests for streaming Viterbi against the sentencepiece library, and for lossless round trips."""

import struct
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from hireloom.llm.jobs import SENTENCEPIECE_MODEL_FILE, encode_sentence_pieces
from hireloom.llm.sentence_pieces import (
    SentencePieceModel,
    decode_documents,
    encode_documents,
)
from hireloom.llm.tokenizing import vocabulary_path
from hireloom.llm.viterbi import StreamingViterbi, UnigramLattice
from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_text
from tests.support import assert_rows, assert_same_rows, collect_by_key, stored

NORMAL, UNKNOWN, USER_DEFINED, UNUSED = 1, 2, 4, 5
UNIGRAM, BYTE_PAIRS = 1, 2
PARTS = [*"abcd \n=.é語🙂𓀀▁", "    ", "====", "the", "ing", "<s>", "<0x41>"]
TEXTS = st.lists(
    st.sampled_from(PARTS) | st.characters(codec="utf-8"), max_size=40
).map("".join)


def write_model(path, algorithm=UNIGRAM, special_pieces=(), special_type=USER_DEFINED):
    """Write a model file with synthetic pieces and scores and no byte fallback pieces."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    rng = Random(0)
    texts = {"".join(rng.choices("▁abcd", k=rng.randint(1, 4))) for _ in range(150)}
    texts -= set(special_pieces)
    pieces = [
        encode_piece(text, -rng.randrange(2000, 9000) / 1024, NORMAL)
        for text in sorted(texts)
    ]
    pieces += [encode_piece(text, 0, special_type) for text in special_pieces]
    trainer_spec = encode_field(2, bytes([0x18, algorithm]))
    path.write_bytes(
        b"".join([encode_piece("<unk>", 0, UNKNOWN), *pieces, trainer_spec])
    )
    return str(path)


@pytest.fixture(scope="module", params=["merges", "unigram"])
def models(request, tmp_path_factory):
    path = vocabulary_path(SENTENCEPIECE_MODEL_FILE)
    if request.param == "unigram":
        path = write_model(tmp_path_factory.mktemp("model") / "unigram.model")
    return SentencePieceModel(path), SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=vocabulary_path(SENTENCEPIECE_MODEL_FILE))


@settings(max_examples=300, deadline=None, database=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_encode_and_decode_match_library(models, texts):
    model, library = models
    ids = model.encode(pa.array(texts))
    assert ids.to_pylist() == [library.encode(text) for text in texts]
    assert model.decode(ids).to_pylist() == [
        library.decode(token_ids) or "" for token_ids in ids.to_pylist()
    ]


@pytest.mark.parametrize("algorithm", [UNIGRAM, BYTE_PAIRS], ids=["unigram", "merges"])
def test_user_defined_piece_ids_match_library(tmp_path, algorithm):
    # These synthetic symbols contain one another and overlap normal pieces.
    user_symbols = ["<turn>", "<turn>語", "<turn><turn>", "[.*]", "dab", "c"]
    path = write_model(tmp_path / "marks.model", algorithm, user_symbols)
    model = SentencePieceModel(path)
    library = SentencePieceProcessor(model_file=path)
    rng = Random(1)
    texts = [
        "".join(rng.choices([*"abcd 語<", *user_symbols], k=n % 20))
        for n in range(2000)
    ]
    ids = model.encode(pa.array(texts))
    for text, actual in zip(texts, ids.to_pylist(), strict=True):
        # "<turn>" and "<turn><turn>" give the same total score in either order.
        normalize = sorted if algorithm == UNIGRAM and "<turn>" * 3 in text else list
        assert normalize(actual) == normalize(library.encode(text))
    assert model.decode(ids).to_pylist() == [
        library.decode(token_ids) or "" for token_ids in ids.to_pylist()
    ]
    assert set(map(library.piece_to_id, user_symbols)) <= set(ids.flatten().to_pylist())


def test_rejects_model_with_unused_pieces(tmp_path):
    with pytest.raises(ValueError, match="unused pieces, such as 'ab'"):
        SentencePieceModel(
            write_model(tmp_path / "unused.model", BYTE_PAIRS, ["ab"], UNUSED)
        )


def test_viterbi_prefers_optimal_path_over_greedy_path():
    stream = StreamingViterbi(
        UnigramLattice({"a": -3, "b": -3, "c": -9, "ab": -1, "bc": -2})
    )
    assert stream.feed("ab") == []
    assert stream.feed("c") + stream.finish() == ["a", "bc"]


def test_streaming_matches_batch_with_bounded_commit_lag(models):
    lattice = models[0].lattice
    text = random_text(1, 600).replace(" ", "")
    batch_pieces = StreamingViterbi(lattice).finish(text)
    stream = StreamingViterbi(lattice)
    pieces = []
    chars_committed = 0
    for chars_read, character in enumerate(text, 1):
        committed = stream.feed(character)
        pieces += committed
        chars_committed += sum(map(len, committed))
        assert chars_read - chars_committed <= 3 * lattice.window
    assert pieces + stream.finish() == batch_pieces


def test_edge_case_rows_round_trip(spark, library):
    path = vocabulary_path(SENTENCEPIECE_MODEL_FILE)
    encoded = encode_documents(documents(spark, EDGE_CASE_ROWS), path)
    expected = [
        {"doc_id": doc_id, "text": text or ""} for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows(
        encoded,
        *((row["doc_id"], library.encode(row["text"]), True) for row in expected)
    )
    assert_same_rows(decode_documents(encoded, path), expected)
    assert encode_documents(documents(spark, []), path).isEmpty()


def test_flags_text_that_fails_round_trip(spark):
    encoded = encode_documents(
        documents(spark, [(1, "a▁b")]), vocabulary_path(SENTENCEPIECE_MODEL_FILE)
    )
    assert collect_by_key(encoded, "doc_id", "round_trip") == {1: False}


def test_decode_handles_null_control_and_invalid_ids(spark, library):
    word_id = library.piece_to_id("▁word")
    invalid_byte_id = library.piece_to_id("<0xFF>")
    rows = [
        (1, None),
        (2, [1, word_id, 2]),
        (3, [word_id, None, 10**6]),
        (4, [invalid_byte_id]),
    ]
    encoded = spark.createDataFrame(rows, "doc_id long, ids array<int>")
    decoded = decode_documents(encoded, vocabulary_path(SENTENCEPIECE_MODEL_FILE))
    assert collect_by_key(decoded, "doc_id", "text") == {
        1: "",
        2: "word",
        3: "word ⁇  ⁇ ",
        4: "�",
    }


def test_job_token_ids_match_library(spark, sample, library):
    actual = collect_by_key(
        encode_sentence_pieces(spark, sample), "doc_id", "ids", "round_trip"
    )
    rows = stored(sample, "documents")
    assert actual == {
        row["doc_id"]: (library.encode(row["text"]), True) for row in rows
    }


@pytest.mark.parametrize("seed", range(30))
def test_viterbi_finds_highest_scoring_segmentation(seed):
    rng = Random(seed)
    pieces = [
        "a",
        "b",
        *("".join(rng.choices("ab", k=rng.randint(2, 4))) for _ in range(9)),
    ]
    scores = {piece: -rng.uniform(1, 5) for piece in pieces}

    def score_segmentations(text):
        prefixes = [piece for piece in scores if text.startswith(piece)]
        return [
            scores[prefix] + suffix_score
            for prefix in prefixes
            for suffix_score in score_segmentations(text[len(prefix) :])
        ] or [0]

    text = "".join(rng.choices("ab", k=16))
    path = StreamingViterbi(UnigramLattice(scores)).finish(text)
    assert "".join(path) == text and sum(map(scores.get, path)) == pytest.approx(
        max(score_segmentations(text))
    )
