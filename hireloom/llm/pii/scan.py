"""Detect and mask PII in a corpus by combining regex matches with tagger predictions."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.functions.columns import ColumnOrName
from hireloom.llm.arrays import iter_bounded_slices
from hireloom.llm.corpus import unique_column_name, replace_texts, sanitize_text
from hireloom.llm.pii.examples import (
    MAX_EXCERPTS,
    generate_labelled_examples,
    sample_excerpts,
)
from hireloom.llm.pii.patterns import Span, sort_spans, find_pattern_spans
from hireloom.llm.pii.tagger import Tagger
from hireloom.llm.runtime import ship_package

NUM_TRAINING_EXAMPLES = 6000

_TAGGING_BATCH_BYTES = 1 << 21
_FINDING_SCHEMA = (
    "struct<kind string, start long, end long, by_pattern boolean, by_tagger boolean>"
)


class Finding(NamedTuple):
    """A detected PII span, with flags for which detectors reported that exact span."""

    kind: str
    start: int
    end: int
    by_pattern: bool
    by_tagger: bool


def train_tagger(docs_df: DataFrame, max_excerpts: int = MAX_EXCERPTS) -> Tagger:
    """Train a tagger on up to ``max_excerpts`` short excerpts of an unlabelled corpus.

    If the corpus is empty, only synthetic text is used. To train on manually labelled spans, call
    `Tagger.fit` instead.
    """
    return Tagger.fit(
        generate_labelled_examples(
            sample_excerpts(docs_df, max_excerpts), NUM_TRAINING_EXAMPLES
        )
    )


def find_pii(tagger: Tagger, text: ColumnOrName = "text") -> Column:
    """Return an array column of `Finding` structs sorted by start; empty for null or empty text.

    All regex matches are included, even when different kinds overlap. Tagger spans are added only
    if they do not overlap a regex match. The result depends only on the row's text.
    """
    ship_package()
    field_types = [pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.bool_()]
    result_type = pa.list_(pa.struct(zip(Finding._fields, field_types, strict=True)))

    @F.arrow_udf(f"array<{_FINDING_SCHEMA}>")
    def find_pii_udf(texts: pa.Array) -> pa.Array:
        return pa.array([findings for _, findings in _scan(tagger, texts)], result_type)

    # Mark as nondeterministic so Spark does not rerun inference for each reference to the result.
    return find_pii_udf.asNondeterministic()(sanitize_text(text))


def mask_pii(docs_df: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace the PII in each row's text with placeholders such as ``[EMAIL]``.

    Null text and text without findings are unchanged. If an ``n_chars`` column exists, it is
    updated for modified texts. All other columns are preserved.
    """
    ship_package(docs_df.sparkSession)

    @F.arrow_udf("string")
    def mask_pii_udf(texts: pa.Array) -> pa.Array:
        results = _scan(tagger, texts)
        return pa.array(
            [_mask_spans(*result) if result[1] else None for result in results],
            pa.string(),
        )

    masked_col = unique_column_name(docs_df, "masked")
    masked_df = docs_df.withColumn(
        masked_col, mask_pii_udf.asNondeterministic()(sanitize_text())
    )
    return replace_texts(masked_df, F.col(masked_col)).drop(masked_col)


def _scan(tagger: Tagger, texts: pa.Array) -> Iterator[tuple[str, list[Finding]]]:
    for arrow_batch in iter_bounded_slices(texts, _TAGGING_BATCH_BYTES):
        batch = arrow_batch.to_pylist()
        for text, tagger_spans in zip(batch, tagger.tag(batch), strict=True):
            yield text, _merge_findings(
                len(text), set(find_pattern_spans(text)), set(tagger_spans)
            )


def _merge_findings(
    text_length: int, pattern_spans: set[Span], tagger_spans: set[Span]
) -> list[Finding]:
    covered = np.zeros(text_length, bool)
    for span in pattern_spans:
        covered[span.start : span.end] = True
    extra_spans = {
        span for span in tagger_spans if not covered[span.start : span.end].any()
    }
    spans = sort_spans(pattern_spans | extra_spans)
    return [
        Finding(*span, span in pattern_spans, span in tagger_spans) for span in spans
    ]


def _mask_spans(text: str, spans: Sequence[Span | Finding]) -> str:
    """Mask the spans, then repeat for any new regex matches exposed by the replacements."""
    while spans:
        parts, cursor = [], 0
        for span in spans:
            if span.start >= cursor:
                parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
            cursor = max(cursor, span.end)
        text = "".join([*parts, text[cursor:]])
        spans = find_pattern_spans(text)
    return text
