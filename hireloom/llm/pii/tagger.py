"""Tag PII in texts of any length by running the BiLSTM-CRF over overlapping sliding windows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from hireloom.llm.pii.network import (
    OUTSIDE_TAG,
    BiLstmCrf,
    decode_tags,
    runs,
    compute_tag_marginals,
    train,
)
from hireloom.llm.pii.patterns import PII_KINDS, Span, is_plausible

TRAINING_STEPS = 400
TRAINING_WINDOW = 80
MIN_CONFIDENCE = 0.8

# Only each window's central scores are used, so they have at least a margin of context on each side.
_WINDOW_STRIDE = 208
_WINDOW_MARGIN = 24
_WINDOWS_PER_BATCH = 768

# Input is normalized to lowercase ASCII, with one symbol for all digits and one for whitespace.
_PAD_SYMBOL = ord(" ")
_SYMBOL_TABLE = (
    bytes(
        ord(
            "0"
            if character.isdigit()
            else character.lower() if character > " " else " "
        )
        for character in map(chr, range(128))
    )
    + b"x"
)


class LabelledText(NamedTuple):
    """A text annotated with all of its PII spans."""

    text: str
    spans: Sequence[Span]


@dataclass(frozen=True)
class Tagger:
    """A trained sequence tagger that detects PII from character patterns and surrounding context.

    A span is reported, regardless of format, if the mean CRF marginal probability of its
    characters' tags is at least ``min_confidence``.
    """

    network: BiLstmCrf
    min_confidence: float = MIN_CONFIDENCE

    @classmethod
    def fit(
        cls,
        examples: Iterable[LabelledText],
        steps: int = TRAINING_STEPS,
        seed: int = 0,
    ) -> Tagger:
        """Train on labelled spans. The weights are deterministic for the same examples and seed."""
        symbols, tags = [], []
        for text, spans in examples:
            padded = text + " " * (-len(text) % TRAINING_WINDOW)
            symbols.append(_encode_symbols(padded))
            tags.append(np.full(len(padded), OUTSIDE_TAG, np.uint8))
            for kind, start, end in spans:
                tags[-1][start:end] = 1 + PII_KINDS.index(kind)
        if not sum(map(len, symbols)):
            raise ValueError("there is no text to learn from")
        rng = np.random.default_rng(seed)
        network = BiLstmCrf.random(len(_SYMBOL_TABLE), 1 + len(PII_KINDS), rng)
        windows = (
            np.concatenate(arrays).reshape(-1, TRAINING_WINDOW).T
            for arrays in (symbols, tags)
        )
        train(network, *windows, steps, rng)
        return cls(network)

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the predicted PII spans that pass validation for each text.

        The central scores of a text's windows are concatenated, and the CRF decodes a single best
        path over the whole text, so spans are never split or duplicated at window boundaries.
        Uses about 100 bytes of memory per character of the longest text.
        """
        if not texts:
            return []
        windows = [_sliding_windows(_encode_symbols(text)) for text in texts]
        scores = self._middle_scores(np.concatenate(windows))
        results, start = [], 0
        for text, text_windows in zip(texts, windows, strict=True):
            spans = (
                _trim_span(text, *s)
                for s in self._decode(scores[:, start : start + len(text)])
            )
            results.append([span for span in spans if _is_standalone_value(text, span)])
            start += len(text_windows) * _WINDOW_STRIDE
        return results

    def _decode(self, scores: np.ndarray) -> Iterator[Span]:
        tags = decode_tags(scores, self.network.transitions)
        for start, end in runs(tags):
            context = slice(max(start - _WINDOW_MARGIN, 0), end + _WINDOW_MARGIN)
            marginals = compute_tag_marginals(
                scores[:, context], self.network.transitions, tags[context]
            )
            if (
                marginals[start - context.start : end - context.start].mean()
                >= self.min_confidence
            ):
                yield Span(PII_KINDS[tags[start] - 1], start, end)

    def _middle_scores(self, windows: np.ndarray) -> np.ndarray:
        scores = np.empty(
            (1 + len(PII_KINDS), len(windows), _WINDOW_STRIDE), np.float32
        )
        for batch_start in range(0, len(windows), _WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            emissions = self.network.emissions(windows[batch].T)
            scores[:, batch] = emissions[_WINDOW_MARGIN:-_WINDOW_MARGIN].transpose(
                1, 2, 0
            )
        return scores.reshape(len(scores), -1)


def _encode_symbols(text: str) -> np.ndarray:
    """Encode each code point as a symbol id. All non-ASCII characters map to the letter ``x``."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return np.frombuffer(_SYMBOL_TABLE, np.uint8).take(code_points, mode="clip")


def _sliding_windows(symbols: np.ndarray) -> np.ndarray:
    num_windows = len(symbols) // _WINDOW_STRIDE + 1
    padded = np.full(
        num_windows * _WINDOW_STRIDE + 2 * _WINDOW_MARGIN, _PAD_SYMBOL, np.uint8
    )
    padded[_WINDOW_MARGIN : _WINDOW_MARGIN + len(symbols)] = symbols
    return np.ndarray(
        (num_windows, _WINDOW_STRIDE + 2 * _WINDOW_MARGIN),
        np.uint8,
        padded,
        strides=(_WINDOW_STRIDE, 1),
    )


def _trim_span(text: str, kind: str, start: int, end: int) -> Span:
    """Trim surrounding whitespace and punctuation from a span, keeping a leading ``+`` or ``(``."""
    while start < end and not (text[start].isalnum() or text[start] in "+("):
        start += 1
    while start < end and not text[end - 1].isalnum():
        end -= 1
    return Span(kind, start, end)


def _is_standalone_value(text: str, span: Span) -> bool:
    """Check that the span is a plausible value and not part of a longer word or number."""
    adjacent_chars = (
        text[max(span.start - 1, 0) : span.start] + text[span.end : span.end + 1]
    )
    value = text[span.start : span.end]
    return not any(map(str.isalnum, adjacent_chars)) and is_plausible(span.kind, value)
