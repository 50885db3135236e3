"""Byte-level BPE encoding and decoding using a ``.tiktoken`` rank file.

Each task processes its partition in large blocks. It applies the merges once to a block's distinct
words, then reassembles the documents from the result. A word's token ids do not depend on the
block, so no shuffle is needed. Token ids use the same binary format as `hireloom.llm.tokenizing`
and can be packed the same way.
"""

from __future__ import annotations

from base64 import b64decode
from collections.abc import Iterator, Mapping
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.functions.columns import ColumnOrName
from hireloom.llm.arrays import (
    iter_bounded_slices,
    each_value,
    pack_binary_array,
    to_utf8_buffer,
)
from hireloom.llm.corpus import select_id_and_text
from hireloom.llm.merge_replay import MergeTable
from hireloom.llm.runtime import ship_package
from hireloom.llm.tokenizing import ID_TYPE

# Standard pre-tokenization pattern for byte-level BPE. Matches English contractions; runs of
# letters, digits or other symbols, each with an optional leading space; and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Maximum bytes of text per merge pass. Limits task memory use without affecting results.
BLOCK_BYTES = 8 << 20


class Vocabulary:
    """A BPE vocabulary from a rank file that encodes texts to token ids and decodes them."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._ranks = ranks
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )

    @cached_property
    def _merges(self) -> MergeTable:
        return MergeTable(self._ranks)

    def encode(self, texts: pa.Array, pattern: str = SPLIT_PATTERN) -> pa.BinaryArray:
        """Encode each text as packed token ids, using ``pattern`` to pre-tokenize it into words."""
        pretokenize = regex.compile(pattern).findall
        words = [pa.array(pretokenize(text), pa.binary()) for text in each_value(texts)]
        word_offsets = np.cumsum([0, *map(len, words)])
        words = (
            pa.chunked_array(words, pa.binary()).combine_chunks().dictionary_encode()
        )
        ids = self._encode_words(words.dictionary).take(words.indices)
        token_offsets = ids.offsets.to_numpy()[word_offsets]
        return pack_binary_array(ids.values.to_numpy().view(ID_TYPE), token_offsets)

    def decode(self, packed_ids: pa.Array) -> pa.BinaryArray:
        """Decode each sequence of packed token ids to bytes."""
        data, offsets = to_utf8_buffer(packed_ids)
        if (offsets % ID_TYPE.itemsize).any():
            raise ValueError("packed ids take four bytes each")
        ids = data.view(ID_TYPE)
        if (
            ids.max(initial=0) >= len(self._tokens)
            or (tokens := self._tokens.take(ids)).null_count
        ):
            raise ValueError("an id is not in the vocabulary")
        token_bytes, token_offsets = to_utf8_buffer(tokens)
        return pack_binary_array(
            token_bytes, token_offsets[offsets // ID_TYPE.itemsize]
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        ids, offsets = self._merges.replay(*to_utf8_buffer(words))
        merged_ids = pa.ListArray.from_arrays(offsets, ids)
        # A word in the vocabulary encodes to its own id, even if no merge sequence produces it.
        vocab_ids = pc.index_in(words, self._tokens)
        single_token_ids = pa.ListArray.from_arrays(
            np.arange(len(words) + 1), vocab_ids
        )
        return pc.if_else(vocab_ids.is_valid(), single_token_ids, merged_ids)


def encode_byte_pairs(
    docs: DataFrame,
    ranks_path: str,
    pattern: str = SPLIT_PATTERN,
    block_bytes: int = BLOCK_BYTES,
    decoded: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id`` and token ``ids``, matching ``tiktoken`` without special tokens.

    ``ranks_path`` must be readable by every executor. Null or empty text produces no ids. Duplicate
    rows and rows with a null id are encoded like any other. A text larger than ``block_bytes`` gets
    its own block, and encoding time is roughly linear in word length, even for very long words.

    If ``decoded`` is true, the ids are also decoded into a ``decoded`` column. This avoids the
    second Python worker per core that `decode_byte_pairs` would need.
    """
    ship_package(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary(ranks_path)
        for batch in batches:
            doc_ids = batch["doc_id"]
            for block in iter_bounded_slices(batch["text"], block_bytes):
                ids = vocabulary.encode(block, pattern)
                columns = {"doc_id": doc_ids[: len(block)], "ids": ids}
                if decoded:
                    columns["decoded"] = vocabulary.decode(ids)
                yield pa.record_batch(columns)
                doc_ids = doc_ids[len(block) :]

    schema = "doc_id long, ids binary" + (", decoded binary" if decoded else "")
    return select_id_and_text(docs).mapInArrow(encode, schema)


def decode_byte_pairs(ids: ColumnOrName, ranks_path: str) -> Column:
    """Decode packed token ids to bytes. Null decodes to empty bytes; an unknown id fails the job.

    The result is binary because a slice of a document's ids may end in the middle of a character.
    """
    ship_package()

    @F.arrow_udf("binary")
    def decode(packed_ids: pa.Array) -> pa.Array:
        chunks = map(
            load_vocabulary(ranks_path).decode, iter_bounded_slices(packed_ids)
        )
        return pa.concat_arrays([pa.array([], pa.binary()), *chunks])

    return decode(F.coalesce(ids, F.lit(b"")))


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a token-to-rank mapping from a file with one base64 token and its rank per line."""
    fields = Path(path).read_bytes().split()
    return dict(zip(map(b64decode, fields[::2]), map(int, fields[1::2]), strict=True))


@lru_cache(maxsize=1)
def load_vocabulary(path: str) -> Vocabulary:
    """Load the vocabulary from a rank file, caching it per worker across tasks."""
    return Vocabulary(read_ranks(path))
