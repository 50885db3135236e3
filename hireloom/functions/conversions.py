"""Conversion of source values to a declared type, with detection of lossy casts.

Spark's casts silently round, truncate and fill in the current date. Each conversion here returns a
struct of the ``value`` and its ``findings``, a bitmask of `ConversionIssue` flags that also covers
nested array elements and struct fields. Null converts to null with no issues.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from enum import IntFlag, auto
from functools import partial, reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    MapType,
    NullType,
    NumericType,
    ShortType,
    StringType,
    StructType,
    TimestampType,
)

from hireloom.functions import json_text
from hireloom.functions.columns import (
    named,
    coalesce_empty_array,
    coalesce_zero,
    bind_once,
)
from hireloom.functions.times import format_utc_timestamp


class ConversionIssue(IntFlag):
    """Issues detected while converting a value. If several apply, reports show the first."""

    OUT_OF_RANGE = auto()
    ROUNDED = auto()
    NUMBER_AS_TEXT = auto()
    INCOMPLETE_TIME = auto()
    UNDECLARED_MEMBER = auto()
    UNREADABLE = auto()
    # An integer given as a string in decimal or scientific notation, such as "3.0" or "1e2".
    NOT_PLAIN_DIGITS = auto()

    def any_in(self, issues: Column) -> Column:
        """Return whether any of these flags is set in the ``issues`` bitmask."""
        return issues.bitwiseAND(int(self)) != 0

    def first_in(self, issues: Column) -> Column:
        """Return the lowercase name of the first of these flags set in ``issues``, or null."""
        return F.coalesce(
            *(F.when(flag.any_in(issues), flag.name.lower()) for flag in self)
        )


_NUMBER_PATTERN = r"\A[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]{1,4})?\z"
_NON_FINITE_PATTERN = r"(?i)\A(?:[+-]?inf(?:inity)?|nan)\z"
# A full date, optionally followed by hour and minute, seconds, fraction and a fixed UTC offset.
_TIMESTAMP_PATTERN = (
    r"\A([+-]?[0-9]{4,6}-[0-9]{1,2}-[0-9]{1,2})"
    r"(?:[T ]([0-9]{1,2}:[0-9]{2})(?:(:[0-9]{2})(\.[0-9]+)?)?"
    r" ?(Z|UTC|GMT|[+-][0-9]{2}(?::?[0-9]{2}){0,2})?)?\z"
)
_PARTIAL_TIMESTAMP_PATTERN = (
    r"\A(?:[0-9]{4}(?:-[0-9]{1,2})?|T?[0-9]{1,2}:[0-9]{2}[0-9:.Z+ -]*)\z"
)
_INTEGER_BITS = {ByteType: 8, ShortType: 16, IntegerType: 32, LongType: 64}
_MAX_DECIMAL_PRECISION = 38


def convert_text(
    text: Column, data_type: DataType, is_number: Column | bool = False
) -> Column:
    """Convert a string to ``data_type``. ``is_number`` flags values the export typed as numeric.

    Surrounding spaces are ignored unless the target type is string, and timestamps without an
    offset are read as UTC. Arrays, maps and structs are parsed as JSON.
    """
    trimmed = F.trim(text)
    match data_type:
        case StringType():
            return _conversion_result(text, F.lit(0))
        case ArrayType() | MapType() | StructType():
            return convert_json_value(json_text.mark_numbers(text), data_type)
        case IntegralType() | DecimalType():
            value, issues = _convert_exact_number(trimmed, data_type, F.lit(is_number))
        case FloatType() | DoubleType():
            value, issues = _convert_float(trimmed, data_type)
        case TimestampType() | DateType():
            value, issues = _convert_datetime(trimmed, data_type)
        case BooleanType():
            value = trimmed.try_cast(data_type)
            issues = _first_issue({ConversionIssue.UNREADABLE: value.isNull()})
        case _:
            raise TypeError(f"no exact conversion to {data_type.simpleString()}")
    return _conversion_result(value, F.when(text.isNull(), 0).otherwise(issues))


def convert_json_value(json_value: Column, data_type: DataType) -> Column:
    """Convert a JSON value that was preprocessed with `json_text.mark_numbers`.

    If the target type is string, numbers keep their original formatting and arrays and objects
    remain JSON.
    """
    is_number = json_text.is_marked_number(json_value)
    text = json_text.unmark_numbers(json_value)
    match data_type:
        case StringType():
            return _conversion_result(
                text, _first_issue({ConversionIssue.NUMBER_AS_TEXT: is_number})
            )
        case ArrayType(elementType=element_type):
            parsed = json_text.parse_json_array(json_value)
            convert = partial(
                _list, convert=lambda x: convert_json_value(x, element_type)
            )
        case MapType(valueType=element_type):
            parsed = json_text.parse_json_map(json_value)
            convert = partial(
                _convert_map, convert=lambda x: convert_json_value(x, element_type)
            )
        case StructType():
            parsed, convert = json_text.parse_json_map(json_value), partial(
                _convert_json_fields, data_type
            )
        case _:
            return convert_text(text, data_type, is_number)

    def convert_if_parsed(parsed_value: Column) -> Column:
        unreadable = _conversion_result(
            F.lit(None), F.lit(int(ConversionIssue.UNREADABLE))
        )
        return F.when(
            json_value.isNotNull() & parsed_value.isNull(), unreadable
        ).otherwise(convert(parsed_value))

    return bind_once(parsed, convert_if_parsed)


def convert_typed_value(
    value: Column, source_type: DataType, data_type: DataType
) -> Column:
    """Convert a value from ``source_type`` to ``data_type`` via its lossless string form."""
    if (
        source_type.simpleString() == data_type.simpleString()
        or source_type == NullType()
    ):
        return _conversion_result(value.cast(data_type), F.lit(0))
    match source_type, data_type:
        case ArrayType(elementType=from_type), ArrayType(elementType=to_type):
            return _list(value, lambda x: convert_typed_value(x, from_type, to_type))
        case StructType(), StructType():
            from_type = {
                field.name: (value[field.name], field.dataType) for field in source_type
            }
            missing_field = F.lit(None), NullType()
            fields = {
                field.name: convert_typed_value(
                    *from_type.pop(field.name, missing_field), field.dataType
                )
                for field in data_type
            }
            extra_field_flags = F.array(
                F.lit(False), *(extra.isNotNull() for extra, _ in from_type.values())
            )
            return _build_struct_result(
                value, fields, has_others=F.array_max(extra_field_flags)
            )
        case BinaryType(), _:
            text = F.try_validate_utf8(value.cast("string"))
            unreadable = _conversion_result(
                F.lit(None),
                _first_issue({ConversionIssue.UNREADABLE: value.isNotNull()}),
            )
            return F.when(text.isNull(), unreadable).otherwise(
                convert_text(text, data_type)
            )
    return convert_text(
        _to_lossless_string(value, source_type),
        data_type,
        isinstance(source_type, NumericType),
    )


def _conversion_result(value: Column, issues: Column) -> Column:
    return F.struct(*named(value=value, findings=issues))


def _first_issue(conditions: Mapping[ConversionIssue, Column]) -> Column:
    """Return the flag of the first issue whose condition is true, or 0 if there is none."""
    return F.coalesce(
        *(F.when(condition, int(issue)) for issue, condition in conditions.items()),
        F.lit(0),
    )


def _to_lossless_string(value: Column, source_type: DataType) -> Column:
    match source_type:
        case FloatType() | DoubleType():
            # Cast whole numbers via decimal: the shortest form of a large one omits its last digits.
            integral_value = F.when(
                value == F.rint(value), value.try_cast("decimal(38,0)")
            )
            return F.coalesce(integral_value.cast("string"), value.cast("string"))
        case TimestampType():
            return format_utc_timestamp(value, micros=True)
        case ArrayType() | MapType() | StructType():
            return F.to_json(value, json_text.MICROSECOND_TIMESTAMP_OPTIONS)
    return value.cast("string")


def _mantissa_digits(number: Column) -> Column:
    return F.regexp_replace(number, "[eE].*|[^0-9]", "")


def _significant_digits(number: Column) -> Column:
    return F.btrim(_mantissa_digits(number), F.lit("0"))


def _decimal_places(number: Column) -> Column:
    """Return the decimal place of the last non-zero digit, or null if the number is zero."""
    fraction_length = F.length(F.regexp_extract(number, r"\.([0-9]*)", 1))
    exponent = coalesce_zero(F.regexp_extract(number, "[eE](.*)", 1).try_cast("int"))
    last_nonzero_pos = F.nullif(
        F.length(F.rtrim(_mantissa_digits(number), F.lit("0"))), F.lit(0)
    )
    return (
        fraction_length
        - exponent
        - (F.length(_mantissa_digits(number)) - last_nonzero_pos)
    )


def _convert_exact_number(
    text: Column, data_type: DataType, is_number: Column
) -> tuple[Column, Column]:
    if isinstance(data_type, DecimalType):
        scale = data_type.scale
        integer_digits = data_type.precision - data_type.scale
        max_value = f"{'9' * integer_digits}.{'9' * scale}"
        limits, has_float_notation = (f"-{max_value}", max_value), F.lit(False)
    else:
        bound = 1 << (_INTEGER_BITS[type(data_type)] - 1)
        scale, integer_digits, limits = (
            0,
            len(str(bound)),
            (str(-bound), str(bound - 1)),
        )
        has_float_notation = ~is_number & text.rlike("[.eE]")
    wide_type = DecimalType(
        _MAX_DECIMAL_PRECISION, _MAX_DECIMAL_PRECISION - integer_digits
    )
    number = F.when(text.rlike(_NUMBER_PATTERN), text.try_cast(wide_type))
    in_range = number.between(*(F.lit(limit).cast(wide_type) for limit in limits))
    return number.try_cast(data_type), _first_issue(
        {
            ConversionIssue.UNREADABLE: ~text.rlike(
                f"{_NUMBER_PATTERN}|{_NON_FINITE_PATTERN}"
            ),
            ConversionIssue.OUT_OF_RANGE: ~in_range.eqNullSafe(True),
            ConversionIssue.ROUNDED: text.rlike("[.eE]")
            & (_decimal_places(text) > scale),
            ConversionIssue.NOT_PLAIN_DIGITS: has_float_notation,
        }
    )


def _convert_float(text: Column, data_type: DataType) -> tuple[Column, Column]:
    """Convert to float or double, flagging rounding unless the significant digits round-trip."""
    value = F.when(
        text.rlike(f"{_NUMBER_PATTERN}|{_NON_FINITE_PATTERN}"), text.try_cast(data_type)
    )
    digits = _significant_digits(text)
    same_precision_format = F.format_string(
        "%%.%de", F.greatest(F.length(digits) - 1, F.lit(0))
    )
    shortest = value.cast("string")
    padded = F.printf(same_precision_format, value.cast("double"))
    return value, _first_issue(
        {
            ConversionIssue.UNREADABLE: value.isNull(),
            ConversionIssue.OUT_OF_RANGE: (F.abs(value) == float("inf"))
            & (digits != ""),
            ConversionIssue.ROUNDED: (_significant_digits(shortest) != digits)
            & (_significant_digits(padded) != digits),
        }
    )


def _convert_datetime(text: Column, data_type: DataType) -> tuple[Column, Column]:
    day, hour_minute, second, fraction, offset = (
        F.regexp_extract(text, _TIMESTAMP_PATTERN, n) for n in range(1, 6)
    )
    if isinstance(data_type, DateType):
        value = day.try_cast(data_type)
        truncated_part = F.substring(text, F.length(day) + 1, F.length(text))
    else:
        # Fill in missing parts: append the default to each part, then keep the first token.
        hour_minute, second, offset = (
            F.substring_index(F.trim(F.concat(part, F.lit(f" {default}"))), " ", 1)
            for part, default in (
                (hour_minute, "00:00"),
                (second, ":00"),
                (offset, "Z"),
            )
        )
        normalized = F.concat(
            day, F.lit("T"), hour_minute, second, F.left(fraction, F.lit(7)), offset
        )
        value = F.when(text.rlike(_TIMESTAMP_PATTERN), normalized.try_cast(data_type))
        truncated_part = F.substring(fraction, 8, F.length(text))
    return value, _first_issue(
        {
            ConversionIssue.INCOMPLETE_TIME: text.rlike(_PARTIAL_TIMESTAMP_PATTERN),
            ConversionIssue.UNREADABLE: value.isNull(),
            ConversionIssue.ROUNDED: truncated_part.rlike("[1-9]"),
        }
    )


def _list(entries: Column, convert: Callable[[Column], Column]) -> Column:
    def merge_results(converted: Column) -> Column:
        issues = coalesce_empty_array(converted["findings"])
        return _conversion_result(
            converted["value"],
            F.aggregate(issues, F.lit(0), lambda acc, x: acc.bitwiseOR(x)),
        )

    return bind_once(F.transform(entries, convert), merge_results)


def _convert_map(entries: Column, convert: Callable[[Column], Column]) -> Column:
    def rebuild_map(converted: Column) -> Column:
        return _conversion_result(
            F.map_from_arrays(F.map_keys(entries), converted["value"]),
            converted["findings"],
        )

    return bind_once(_list(F.map_values(entries), convert), rebuild_map)


def _build_struct_result(
    source_value: Column, fields: Mapping[str, Column], has_others: Column
) -> Column:
    def merge_results(converted: Column) -> Column:
        value = F.struct(*(converted[name]["value"].alias(name) for name in fields))
        issues = (converted[name]["findings"] for name in fields)
        undeclared_issue = _first_issue({ConversionIssue.UNDECLARED_MEMBER: has_others})
        return _conversion_result(
            F.when(source_value.isNotNull(), value),
            reduce(Column.bitwiseOR, issues, undeclared_issue),
        )

    return bind_once(F.struct(*named(**fields)), merge_results)


def _convert_json_fields(data_type: StructType, given: Column) -> Column:
    fields = {f.name: convert_json_value(given[f.name], f.dataType) for f in data_type}

    def has_undeclared_value(entry: Column) -> Column:
        return ~entry["key"].isin(data_type.names) & entry["value"].isNotNull()

    return _build_struct_result(
        given, fields, has_others=F.exists(F.map_entries(given), has_undeclared_value)
    )
