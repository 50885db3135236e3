"""Detect and collapse consecutively repeated word sequences, as produced by looping generators.

A run is a maximal repetition: a span that contains its smallest period at least twice and cannot be
extended in either direction. Every run has a period that is the longest Lyndon word starting at its
position, under either the word ordering or its reverse (Bannai et al., "The runs theorem", 2017).
This gives two candidates per word. Each is extended right using the document's suffix tree, and
left using the suffix tree of the reversed document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import compress, count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from hireloom.functions.columns import ColumnOrName
from hireloom.llm.arrays import iter_bounded_slices
from hireloom.llm.corpus import (
    unique_column_name,
    select_id_and_text,
    replace_texts,
    sanitize_text,
)
from hireloom.llm.runtime import ship_package
from hireloom.llm.suffix_tree import SuffixTree
from hireloom.operators.frames import select_columns

MIN_WORDS = 12

# Short documents are batched up to this size. Batching does not affect the results.
_SUFFIX_TREE_BATCH_BYTES = 64 << 10
_WORD_WITH_SPACE_PATTERN = re.compile(rb"\s*\S+|\s+")
_RUN_TYPE = pa.struct(dict.fromkeys(("start", "length", "period"), pa.int64()))
_RESULT_TYPE = pa.struct({"runs": pa.list_(_RUN_TYPE), "shortened": pa.string()})

Run = tuple[int, int, int]


def find_runs(docs_df: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Return each row's ``doc_id``, ``runs`` of at least ``min_words``, and ``collapsed`` text.

    Words are split on ASCII whitespace and compared exactly. Each run has a ``start`` (zero-based
    word index), ``length`` and ``period``; runs are sorted by start, then period. Collapsing removes
    every word after a run's first period, along with its leading whitespace.

    Null or empty text has no runs and collapses to an empty string. Duplicate rows and rows with a
    null id are preserved. Each text is searched in full, in linear time and memory (about 500 bytes
    per word). No shuffle is required.
    """
    detected_df = select_id_and_text(docs_df).withColumn(
        "found", _detect_runs_column("text", min_words)
    )
    return select_columns(
        detected_df,
        "doc_id",
        "found.runs",
        collapsed=F.coalesce("found.shortened", "text"),
    )


def collapse_runs(docs_df: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Collapse the runs in each text as described in `find_runs`. Other rows are unchanged."""
    result_col = unique_column_name(docs_df, "found")
    detected_df = docs_df.withColumn(
        result_col, _detect_runs_column(sanitize_text(), min_words)
    )
    return replace_texts(detected_df, F.col(result_col)["shortened"]).drop(result_col)


def find_runs_in_texts(
    texts: list[bytes], min_words: int = MIN_WORDS
) -> list[list[Run]]:
    """Return the ``(start, length, period)`` of every run in each text.

    Each word is encoded as the position of its first occurrence in its own text, and texts are
    delimited by unique sentinels, so their suffix trees share only the root.
    """
    symbols, offsets = [0], [1]
    for text in texts:
        symbols += map({}.setdefault, text.split(), count(len(symbols)))
        symbols.append(len(symbols))
        offsets.append(len(symbols))
    runs = _find_symbol_runs(symbols, min_words)
    run_ranges = pairwise(runs[:, 0].searchsorted(offsets).tolist())
    return [
        [
            (start - offset, length, period)
            for start, length, period in runs[low:high].tolist()
        ]
        for offset, (low, high) in zip(offsets, run_ranges, strict=False)
    ]


def _detect_runs_column(text: ColumnOrName, min_words: int) -> Column:
    """Build a struct column of ``runs`` and the ``shortened`` text (null if there are no runs)."""
    ship_package()

    def iter_results(texts: pa.Array) -> Iterator[tuple]:
        for batch in iter_bounded_slices(
            texts.cast(pa.large_binary()), _SUFFIX_TREE_BATCH_BYTES
        ):
            contents = batch.to_pylist()
            for content, runs in zip(
                contents, find_runs_in_texts(contents, min_words), strict=True
            ):
                yield runs, _collapse_text(content, runs) if runs else None

    @F.arrow_udf(from_arrow_type(_RESULT_TYPE))
    def detect_runs_udf(texts: pa.Array) -> pa.Array:
        return pa.array(iter_results(texts), _RESULT_TYPE)

    # Mark as nondeterministic so that filtering on the result does not evaluate the UDF twice.
    return detect_runs_udf.asNondeterministic()(text)


def _find_symbol_runs(symbols: list[int], min_words: int) -> np.ndarray:
    """Return one ``(start, length, period)`` row per run, sorted by start and period."""
    size = len(symbols)
    forward_tree = SuffixTree(symbols)
    backward_tree = SuffixTree(symbols[::-1])
    run_arrays = []
    for ranks in (forward_tree.visits, -forward_tree.visits):
        ends = np.array(_find_lyndon_ends(ranks.tolist()))
        roots = np.flatnonzero(ends[1:] < size) + 1
        ends = ends[roots]
        periods = ends - roots
        left_extensions = backward_tree.common_extensions(size - roots, size - ends)
        lengths = (
            left_extensions + periods + forward_tree.common_extensions(roots, ends)
        )
        # A run has a Lyndon root in every period. Keep only the first to avoid duplicates.
        is_run = (lengths >= np.maximum(2 * periods, min_words)) & (
            left_extensions < periods
        )
        run_arrays.append(
            np.column_stack(
                [field[is_run] for field in (roots - left_extensions, lengths, periods)]
            )
        )
    runs = np.concatenate(run_arrays)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _find_lyndon_ends(ranks: list[int]) -> list[int]:
    """Return where the longest Lyndon word at each position ends: the next lower-ranked suffix."""
    size = len(ranks)
    ends = [size] * size
    for position in range(size - 2, -1, -1):
        rank, end = ranks[position], position + 1
        while end < size and ranks[end] > rank:
            end = ends[end]
        ends[position] = end
    return ends


def _collapse_text(text: bytes, runs: list[Run]) -> bytes:
    words = _WORD_WITH_SPACE_PATTERN.findall(text)
    keep_mask = bytearray([True]) * len(words)
    for start, length, period in runs:
        keep_mask[start + period : start + length] = bytes(length - period)
    return b"".join(compress(words, keep_mask))
