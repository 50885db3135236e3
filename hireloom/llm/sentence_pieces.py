"""Encode and decode documents with a SentencePiece model using streaming Viterbi.

The ``sentencepiece`` library is only used to read the model file and normalize text. Token IDs
match the library's for both unigram and BPE models, including user-defined pieces such as chat
template markers. Results can differ only when unigram paths have equal scores and rounding breaks
the tie. A model that declares unused pieces raises a `ValueError`.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from io import BytesIO
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from hireloom.functions.columns import coalesce_empty_array
from hireloom.llm.arrays import iter_bounded_batches, each_value, to_utf8_buffer
from hireloom.llm.corpus import select_id_and_text
from hireloom.llm.runtime import ship_package
from hireloom.llm.segments import SegmentEncoder
from hireloom.llm.viterbi import Lattice, MergeLattice, StreamingViterbi, UnigramLattice
from hireloom.operators.frames import select_columns

# How SentencePiece represents a space within a piece, and an unknown piece in decoded text.
_SPACE_MARK = "▁"
_UNKNOWN_TEXT = " ⁇ "
# Protobuf field numbers for a piece and its type, and the enum value of the user-defined type.
_PIECE_FIELD, _KIND_FIELD, _USER_DEFINED = 1, 3, 4
# Score bonus that a unigram model gives a user-defined piece for each byte after the first.
_USER_DEFINED_BONUS = 0.1


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode each row as ``doc_id``, ``ids`` and ``round_trip`` (whether decoding is lossless).

    ``model_path`` must be readable from every executor. Null or empty text produces no token IDs.
    Duplicate rows and rows with a null ``doc_id`` are encoded like any other. A text fails to
    round-trip only if the model normalizes it, lacks byte pieces for it, or treats a U+2581 in it
    as a space. Long texts are encoded without truncation, in linear time and memory.
    """
    ship_package(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(model_path)
        for batch in iter_bounded_batches(batches):
            ids = model.encode(batch["text"])
            round_trip = pc.equal(model.decode(ids), batch["text"])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": ids, "round_trip": round_trip}
            )

    return select_id_and_text(docs).mapInArrow(
        encode, "doc_id long, ids array<int>, round_trip boolean"
    )


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """Return each row's ``doc_id`` and the ``text`` decoded from ``ids`` (empty for a null list).

    Control tokens produce no output, and invalid UTF-8 bytes are replaced with U+FFFD. Null or
    out-of-range token IDs decode as the unknown piece.
    """
    ship_package(encoded.sparkSession)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return load_model(model_path).decode(ids)

    return select_columns(encoded, "doc_id", text=decode(coalesce_empty_array("ids")))


class SentencePieceModel:
    """A loaded SentencePiece model that encodes and decodes Arrow arrays within a task."""

    def __init__(self, path: str) -> None:
        self._file = processor = SentencePieceProcessor(model_file=path)
        self._unknown_id = processor.unk_id()
        self._ids: dict[str, int] = {}
        self._byte_ids: dict[int, int] = {}
        surfaces = []
        for piece_id in range(len(processor)):
            piece = processor.id_to_piece(piece_id)
            if processor.is_unused(piece_id):
                raise ValueError(f"{path} declares unused pieces, such as {piece!r}")
            if processor.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:-1]))
                self._byte_ids[ord(surfaces[-1])] = piece_id
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(
                    _UNKNOWN_TEXT.encode() if processor.is_unknown(piece_id) else b""
                )
            else:
                surfaces.append(piece.replace(_SPACE_MARK, " ").encode())
                self._ids[piece] = piece_id
        self._surfaces = pa.array(surfaces, pa.large_binary())
        # The model may add a dummy space prefix to each text and may strip leading spaces.
        self._silent_at_start = {
            piece_id for piece_id, surface in enumerate(surfaces) if not surface
        }
        if processor.normalize(" a") == processor.normalize("a"):
            self._silent_at_start.add(self._ids.get(_SPACE_MARK))
        self._prefixed = set()
        if processor.normalize("a").startswith(_SPACE_MARK):
            self._prefixed = {
                piece_id
                for piece, piece_id in self._ids.items()
                if piece.startswith(_SPACE_MARK)
            }
        scores = {
            piece: processor.get_score(piece_id)
            for piece, piece_id in self._ids.items()
        }
        self.lattice, self._unmerged = _lattice(processor, scores)
        self._unbridged = _find_splittable_byte_pairs(scores)
        self._segments = SegmentEncoder(self._sure_boundaries, self._encode_segments)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token IDs."""
        normalized = [self._file.normalize(text) for text in each_value(texts)]
        ids = self._segments.encode(pa.array(normalized, pa.large_string()))
        return ids if self._byte_ids else self._fuse_unknowns(ids)

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of token IDs to text."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        valid_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)),
            flat_ids,
            self._unknown_id,
        )
        data, byte_offsets = to_utf8_buffer(self._surfaces.take(valid_ids))
        list_offsets = ids.offsets.to_numpy()
        texts = []
        for start, end in pairwise(list_offsets - list_offsets[0]):
            while start < end and valid_ids[start] in self._silent_at_start:
                start += 1
            byte_start = byte_offsets[start] + (
                start < end and valid_ids[start] in self._prefixed
            )
            texts.append(
                data[byte_start : byte_offsets[end]].tobytes().decode(errors="replace")
            )
        return pa.array(texts, pa.string())

    def _sure_boundaries(self, data: np.ndarray) -> np.ndarray:
        """Return positions no piece can span, where all paths converge regardless of context."""
        return np.flatnonzero(self._unbridged[data[:-1], data[1:]]) + 1

    def _encode_segments(self, segments: list[str]) -> Iterator[list[int]]:
        for segment in segments:
            ids = []
            for piece in self._pieces(segment):
                if piece in self._ids:
                    ids.append(self._ids[piece])
                else:
                    ids += [
                        self._byte_ids.get(byte, self._unknown_id)
                        for byte in piece.encode()
                    ]
            yield ids

    def _pieces(self, segment: str) -> Iterator[str]:
        parts = self._unmerged.split(segment) if self._unmerged else [segment]
        for index, part in enumerate(parts):
            yield from (
                [part] if index % 2 else StreamingViterbi(self.lattice).finish(part)
            )

    def _fuse_unknowns(self, ids: pa.ListArray) -> pa.ListArray:
        """Collapse each run of unknown tokens into one, for models without byte fallback."""
        flat_ids = ids.values.to_numpy()
        list_offsets = ids.offsets.to_numpy()
        is_unknown = np.append(flat_ids == self._unknown_id, False)
        is_repeat = is_unknown & np.roll(is_unknown, 1)
        is_repeat[list_offsets] = False
        new_offsets = pa.array(
            list_offsets - np.cumsum(is_repeat)[list_offsets], pa.int32()
        )
        return pa.ListArray.from_arrays(new_offsets, flat_ids[~is_repeat[:-1]])


@lru_cache(maxsize=1)
def load_model(path: str) -> SentencePieceModel:
    """Load the model once per worker, so its segment cache is reused across tasks."""
    return SentencePieceModel(path)


def _lattice(
    processor: SentencePieceProcessor, scores: dict[str, float]
) -> tuple[Lattice, re.Pattern | None]:
    """Build the model's lattice and an optional regex for pieces to split out before the search.

    A unigram model scores user-defined pieces with a bonus. A BPE model matches them first
    (leftmost-longest) and never merges them with adjacent pieces.
    """
    user_defined = _read_user_defined_pieces(processor)
    if _is_unigram(processor):
        bonuses = {
            piece: _USER_DEFINED_BONUS * (len(piece.encode()) - 1)
            for piece in user_defined
        }
        return UnigramLattice(scores | bonuses), None
    pattern = "|".join(map(re.escape, sorted(user_defined, key=len, reverse=True)))
    return MergeLattice(scores), re.compile(f"({pattern})") if user_defined else None


def _read_user_defined_pieces(processor: SentencePieceProcessor) -> list[str]:
    """Read user-defined pieces from the model proto, since the library does not identify them."""
    fields = _fields(processor.serialized_model_proto())
    piece_types = (
        dict(_fields(piece)).get(_KIND_FIELD)
        for field_number, piece in fields
        if field_number == _PIECE_FIELD
    )
    return [
        processor.id_to_piece(piece_id)
        for piece_id, piece_type in enumerate(piece_types)
        if piece_type == _USER_DEFINED
    ]


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    stream = BytesIO(message)
    fixed_sizes = {1: 8, 5: 4}

    def read_varint() -> int:
        has_more, low_bits = divmod(ord(stream.read(1)), 128)
        return low_bits + 128 * read_varint() if has_more else low_bits

    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        yield field_number, (
            stream.read(fixed_sizes.get(wire_type) or read_varint())
            if wire_type
            else read_varint()
        )


def _is_unigram(processor: SentencePieceProcessor) -> bool:
    """Detect a unigram model by its n-best support; the library does not expose the model type."""
    try:
        processor.nbest_encode_as_ids("a", 2)
    except RuntimeError:
        return False
    return True


def _find_splittable_byte_pairs(pieces: dict[str, float]) -> np.ndarray:
    """Build a mask of byte pairs that occur in no piece and whose second byte starts a character."""
    is_splittable = np.ones((256, 256), bool)
    is_splittable[:, 0x80:0xC0] = False
    for pair in {pair for piece in pieces for pair in pairwise(piece.encode())}:
        is_splittable[pair] = False
    return is_splittable
