"""Normalization of user-entered text. Trimming removes spaces only, so tabs stay significant."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hireloom.functions.columns import ColumnOrName


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim surrounding spaces, returning null if the result is empty."""
    trimmed = F.trim(text)
    return F.when(trimmed != "", trimmed)


def is_blank(text: ColumnOrName) -> Column:
    """Return whether the text is null, empty or only spaces."""
    return trim_to_null(text).isNull()


def trimmed_unless_blank(text: ColumnOrName) -> Column:
    """Trim surrounding spaces, leaving blank text unchanged."""
    return F.coalesce(trim_to_null(text), text)


def normalize_label(text: ColumnOrName) -> Column:
    """Trim and lowercase a label for comparison; null if blank."""
    return F.lower(trim_to_null(text))


def strip_zero_fraction(text: ColumnOrName) -> Column:
    """Strip the trailing ``.0`` left by a round trip through a numeric column."""
    return F.regexp_replace(text, r"\.0+\z", "")


def phone_key(contact: ColumnOrName) -> Column:
    """Extract the digits of a phone number, keeping leading zeros; null if there are none."""
    return F.nullif(
        F.regexp_replace(strip_zero_fraction(contact), "[^0-9]", ""), F.lit("")
    )


def split_list(text: ColumnOrName, separator: str = "[,;]") -> Column:
    """Split a delimited string into trimmed, non-empty items, preserving their order."""
    items = F.transform(F.split(text, separator), lambda item: F.trim(item))
    return F.array_remove(items, "")


def words(text: ColumnOrName) -> Column:
    """Tokenize text into lowercase words, keeping terms like ``c++``, ``c#`` and ``node.js``."""
    word_pattern = r"[\p{L}\p{M}\p{N}]++"
    return F.regexp_extract_all(
        F.lower(text), F.lit(rf"{word_pattern}(?:\.{word_pattern})*+[+#]*+"), 0
    )
