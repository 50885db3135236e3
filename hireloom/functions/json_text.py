"""Strict, lossless handling of JSON strings.

By default, Spark's parser accepts single quotes, ignores content after the first value and
reformats numbers (a phone number sent as ``9990001111.0`` becomes ``9.990001111E9``).
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F

from hireloom.functions.columns import ColumnOrName, any_not_null, as_column

# Options for Spark's JSON and CSV writers that preserve microsecond precision in timestamps.
MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL = f"seal_{uuid4().hex}"
_NUMBER_MARKER = f"number_{uuid4().hex}:"

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_VALUE_END_PATTERN = r"\s*+[,}\]]"
_NEXT_NUMBER_PATTERN = rf'\G((?:[^"0-9-]++|{_STRING_PATTERN})*+)({_NUMBER_PATTERN})(?={_VALUE_END_PATTERN})'
_SURROGATE_PATTERN = r"\\u[dD][89a-fA-F]"
_SURROGATE_PAIR_PATTERN = r"\\u[dD][89abAB]..\\u[dD][c-fC-F]"
_LONE_SURROGATE_PATTERN = rf"\A(?:[^\\]++|{_SURROGATE_PAIR_PATTERN}|(?!{_SURROGATE_PATTERN})\\.)*+{_SURROGATE_PATTERN}"


def _parse_with_sentinel(
    text: ColumnOrName, value_type: str, sentinel_json: str
) -> Column:
    """Return ``[value, sentinel]``, or null unless the text is exactly one complete JSON value.

    The text is parsed inside an array that ends with the sentinel. Input that closes the array
    early or opens another displaces the sentinel from the second position. The sentinel is random,
    so the input cannot forge it.
    """
    wrapped = F.concat(F.lit(f'{{"{_SENTINEL}":['), text, F.lit(f",{sentinel_json}]}}"))
    values = F.from_json(
        wrapped, f"{_SENTINEL} array<{value_type}>", _STRICT_JSON_OPTIONS
    )[_SENTINEL]

    def has_sentinel(elements: Column) -> Column:
        second = (
            F.get(elements, 1)
            if value_type == "string"
            else F.get(elements, 1)[_SENTINEL]
        )
        return (F.size(elements) == 2) & (second == _SENTINEL)

    # Filter a single-element array to validate the result without parsing the text twice.
    return F.get(F.filter(F.array(values), has_sentinel), 0)


def _parse_struct(text: ColumnOrName, fields_ddl: str) -> Column:
    sentinel_json = json.dumps({_SENTINEL: _SENTINEL})
    parsed = _parse_with_sentinel(
        text, f"struct<{fields_ddl}, {_SENTINEL} string>", sentinel_json
    )
    return F.transform(parsed, lambda value: value.dropFields(_SENTINEL))[0]


def is_json(text: ColumnOrName) -> Column:
    """Return whether the text is exactly one complete JSON value."""
    return _parse_with_sentinel(text, "string", json.dumps(_SENTINEL)).isNotNull()


def is_json_object(text: ColumnOrName) -> Column:
    """Return whether the text is exactly one complete JSON object."""
    return _parse_struct(text, "any_member string").isNotNull()


def parse_object(text: ColumnOrName, field_types: Mapping[str, str]) -> Column:
    """Parse the given fields into a struct; null unless the text is one complete JSON object.

    ``field_types`` maps each name to ``string`` or ``array<string>``. Numbers and booleans are read
    as their JSON text. A field is null if it is missing, or is not an array where one is expected.
    """
    fields_ddl = ", ".join(
        f"`{name}` {data_type}" for name, data_type in field_types.items()
    )
    return _parse_struct(_quote_numbers(as_column(text)), fields_ddl)


def _quote_numbers(text: Column, marker: str = "") -> Column:
    quoted = F.regexp_replace(text, _NEXT_NUMBER_PATTERN, f'$1"{marker}$2"')
    return F.when(text.rlike(f"[0-9]{_VALUE_END_PATTERN}"), quoted).otherwise(text)


def mark_numbers(text: ColumnOrName) -> Column:
    """Rewrite numbers in a JSON array or object as marked strings so parsing cannot reformat them.

    Text with an escaped lone surrogate, which parsing would turn into ``?``, is replaced with an
    empty string so that it fails to parse.
    """
    text = as_column(text)
    has_lone_surrogate = text.contains("\\u") & text.rlike(_LONE_SURROGATE_PATTERN)
    return F.when(has_lone_surrogate, "").otherwise(
        _quote_numbers(text, _NUMBER_MARKER)
    )


def is_marked_number(value: Column) -> Column:
    """Return whether a parsed value was a number before `mark_numbers`."""
    return value.startswith(_NUMBER_MARKER)


def unmark_numbers(value: Column) -> Column:
    """Undo `mark_numbers` on a parsed value, restoring the original text of every number."""
    nested_unmarked = F.regexp_replace(value, f'"{_NUMBER_MARKER}([^"]*)"', "$1")
    return (
        F.when(is_marked_number(value), F.substr(value, F.lit(len(_NUMBER_MARKER) + 1)))
        .when(value.contains(_NUMBER_MARKER), nested_unmarked)
        .otherwise(value)
    )


def parse_json_map(text: ColumnOrName) -> Column:
    """Parse a JSON object into a map of strings; null if it is malformed or has duplicate keys."""

    def has_unique_keys(json_map: Column) -> Column:
        return F.size(F.array_distinct(F.map_keys(json_map))) == F.size(json_map)

    parsed = _parse_with_sentinel(
        text, "map<string, string>", json.dumps({_SENTINEL: _SENTINEL})
    )
    return F.get(F.filter(F.slice(parsed, 1, 1), has_unique_keys), 0)


def parse_json_array(text: ColumnOrName) -> Column:
    """Parse the text into an array of strings; null unless it is one complete JSON array."""
    is_array = as_column(text).rlike(r"\A\s*\[") & is_json(text)
    return F.when(is_array, F.from_json(text, "array<string>", _STRICT_JSON_OPTIONS))


def json_string(text: ColumnOrName) -> Column:
    """Encode the text as a quoted and escaped JSON string; null stays null."""
    array_json = F.to_json(F.array(text))
    return F.when(
        any_not_null(text), F.substring(array_json, 2, F.length(array_json) - 2)
    )


def json_object(fields: Mapping[str, Column]) -> Column:
    """Build a JSON object from JSON-encoded fields, omitting nulls; null if all are null."""
    pairs = [
        F.concat(F.lit(f"{json.dumps(name)}:"), value) for name, value in fields.items()
    ]
    return F.nullif(
        F.concat(F.lit("{"), F.concat_ws(",", *pairs), F.lit("}")), F.lit("{}")
    )
