"""Tokenize documents using a vocabulary file from the ``tokenizers`` library.

Token ids are serialized as one binary value per document, in little-endian uint32. Trainers can
memory-map this layout, and Spark can slice, concatenate and checksum it natively.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterable, Iterator
from functools import cache, lru_cache, partial
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from hireloom.llm.arrays import iter_bounded_batches, pack_binary_array
from hireloom.llm.corpus import select_id_and_text
from hireloom.llm.runtime import ship_package
from hireloom.llm.segments import SegmentEncoder

ID_TYPE = np.dtype("<u4")

# Normalizer and pre-tokenizer configs, as serialized in vocabulary files, that never merge a word
# with the whitespace or punctuation that follows it.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_CHARACTER_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False},
)

_OTHER, _VISIBLE, _LETTER = range(3)
_MAX_WHITESPACE_CODE_POINT = 0x3000


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file. ``directory`` defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize(docs: DataFrame, vocabulary: str, end_id: int) -> DataFrame:
    """Return each row's ``doc_id`` and token ``ids``, terminated by ``end_id``.

    ``vocabulary`` must be a path readable by every executor. Null or empty text produces only
    ``end_id``. Duplicate rows and rows with a null id are encoded like any other row.
    """
    ship_package(docs.sparkSession)
    return select_id_and_text(docs).mapInArrow(
        lambda batches: encode_batches(batches, vocabulary, end_id),
        "doc_id long, ids binary",
    )


def encode_batches(
    batches: Iterable[pa.RecordBatch], vocabulary: str, end_id: int
) -> Iterator[pa.RecordBatch]:
    """Encode ``(doc_id, text)`` batches into ``(doc_id, ids)`` batches within a task."""
    encoder = _get_encoder(vocabulary)
    for batch in iter_bounded_batches(batches):
        token_lists = encoder.encode(batch["text"])
        offsets = token_lists.offsets.to_numpy()
        ids = np.insert(token_lists.values.to_numpy(), offsets[1:], end_id).astype(
            ID_TYPE
        )
        packed = pack_binary_array(ids, offsets + np.arange(len(offsets)))
        yield pa.record_batch({"doc_id": batch["doc_id"], "ids": packed})


@lru_cache(maxsize=1)
def _get_encoder(vocabulary: str) -> SegmentEncoder:
    """Return the per-worker encoder, whose cache is reused across tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_segments(segments: list[str]) -> Iterator[list[int]]:
        encodings = tokenizer.encode_batch_fast(segments, add_special_tokens=False)
        return (encoding.ids for encoding in encodings)

    split_conditions = _build_split_conditions(json.loads(tokenizer.to_str()))
    return SegmentEncoder(
        partial(_find_word_ends, needs=split_conditions), encode_segments
    )


def _splits_into_words(config: dict) -> bool:
    """Return whether the tokenizer is known to encode each word independently of its context."""

    def matches_any(step: dict, known_steps: tuple[dict, ...]) -> bool:
        return any(
            all(step.get(key) == value for key, value in known.items())
            for known in known_steps
        )

    steps = []
    for component in ("normalizer", "pre_tokenizer"):
        if step := config[component]:
            steps += step.get("normalizers") or step.get("pretokenizers") or [step]
    context_options = ("lstrip", "rstrip", "single_word", "normalized")
    return (
        any(matches_any(step, _WORD_PRE_TOKENIZERS) for step in steps)
        and all(
            matches_any(step, _WORD_PRE_TOKENIZERS + _CHARACTER_NORMALIZERS)
            for step in steps
        )
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in context_options
        )
    )


def _build_split_conditions(config: dict) -> np.ndarray:
    """Map each byte to the minimum class the preceding character needs for a split between them."""
    min_classes = np.full(256, _LETTER + 1, np.uint8)
    if _splits_into_words(config):
        added_token_chars = "".join(
            token["content"] for token in config["added_tokens"]
        )
        for character in set(" \n" + punctuation) - set(added_token_chars):
            min_classes[ord(character)] = _VISIBLE if character.isspace() else _LETTER
    return min_classes


@cache
def _build_character_class_table() -> np.ndarray:
    """Build a conservative character class lookup, keyed by the two bytes ending at a character."""
    char_classes = np.full((256, 256), _VISIBLE, np.uint8)
    for character in map(chr, range(_MAX_WHITESPACE_CODE_POINT + 1)):
        *leading_bytes, last_byte = character.encode()
        previous_byte = leading_bytes[-1] if leading_bytes else slice(None)
        if character.isspace():
            char_classes[previous_byte, last_byte] = _OTHER
        elif (
            len(leading_bytes) < 2
            and unicodedata.normalize("NFC", character).lower().isalpha()
        ):
            char_classes[previous_byte, last_byte] = _LETTER
    return char_classes


def _find_word_ends(data: np.ndarray, needs: np.ndarray) -> np.ndarray:
    candidates = np.flatnonzero(needs[data[2:]] <= _LETTER)
    char_classes = _build_character_class_table()[
        data[candidates], data[1:][candidates]
    ]
    return candidates[char_classes >= needs[data[2:][candidates]]] + 2
