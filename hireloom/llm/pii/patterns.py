"""Regex detection of PII in standard formats, and validation of tagger predictions in others."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")


class Span(NamedTuple):
    """A text span in code point offsets, with an exclusive end."""

    kind: str
    start: int
    end: int


# Standard PII formats. Lookbehinds and possessive quantifiers keep matching linear on long runs of
# letters or digits; they do not change what is matched.
_EMAIL_PATTERN = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NEXT_EMAIL_PATTERN = re.compile(r"(?<![A-Za-z0-9._%+-])" + _EMAIL_PATTERN.pattern)
_NUMERIC_PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

_DIGITS_PATTERN = re.compile(r"[0-9]+")
_WORD_PATTERN = re.compile(r"\w+")
_LUHN_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that pass validation, sorted by start."""
    spans = (
        [Span("email", *match.span()) for match in _find_emails(text)]
        if "@" in text
        else []
    )
    if any(digit in text for digit in "0123456789"):
        for kind, pattern in _NUMERIC_PATTERNS.items():
            matches = pattern.finditer(text)
            spans += [
                Span(kind, *match.span())
                for match in matches
                if _is_valid_match(kind, match[0])
            ]
    return sort_spans(spans)


def is_plausible(kind: str, value: str) -> bool:
    """Check that a value has the structure and check digits of its kind, regardless of format."""
    if kind == "email":
        return len(_WORD_PATTERN.findall(value)) >= 3 and "/" not in value
    return _is_valid_match(kind, value)


def sort_spans(spans: Iterable[Span]) -> list[Span]:
    """Sort spans by start offset, breaking ties in `PII_KINDS` order."""
    return sorted(spans, key=lambda span: (span.start, PII_KINDS.index(span.kind)))


def luhn_checksum(digits: str) -> int:
    """Compute the Luhn checksum, which is a multiple of ten for a valid card number."""
    return sum(map(int, digits[::-2])) + sum(
        _LUHN_DOUBLED[int(digit)] for digit in digits[-2::-2]
    )


def _find_emails(text: str) -> Iterator[re.Match]:
    position = 0
    while match := _EMAIL_PATTERN.match(text, position) or _NEXT_EMAIL_PATTERN.search(
        text, position
    ):
        yield match
        position = match.end()


def _is_valid_match(kind: str, value: str) -> bool:
    digit_groups = _DIGITS_PATTERN.findall(value)
    digits = "".join(digit_groups)
    if kind == "ip":
        return len(digit_groups) == 4 and all(
            float(octet) <= 255 for octet in digit_groups
        )
    if kind == "card":
        return 12 <= len(digits) <= 19 and luhn_checksum(digits) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15
