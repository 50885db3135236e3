"""Test that type conversions are lossless or report an issue. The invalid values are synthetic."""

from datetime import date
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from hireloom.functions.conversions import (
    ConversionIssue,
    convert_text,
    convert_typed_value,
)
from tests.support import at, records

OUT = ConversionIssue.OUT_OF_RANGE
ROUNDED = ConversionIssue.ROUNDED
UNREADABLE = ConversionIssue.UNREADABLE
INCOMPLETE = ConversionIssue.INCOMPLETE_TIME

TEXTS = {
    "int": {
        **dict.fromkeys(("7", " +007 "), 7),
        "-2147483648": -(2**31),
        **dict.fromkeys(
            ("2147483648", "2147483647.1", "1e10", "9" * 50, "NaN", "-Infinity"), OUT
        ),
        **dict.fromkeys(("3.7", "1e-1", "1." + "0" * 50 + "1"), ROUNDED),
        **dict.fromkeys(("3.0", "1e2"), ConversionIssue.NOT_PLAIN_DIGITS),
        **dict.fromkeys(("", "7\t", "٣", "0x10", "1,000", "."), UNREADABLE),
    },
    "float": {
        **dict.fromkeys(("2.5", "2.500000000000000000000", "25E-1"), 2.5),
        **dict.fromkeys(("3.7", "3.70000005", "3.700000047683716"), 3.700000047683716),
        "0.0": 0.0,
        "-Infinity": float("-inf"),
        "1e39": OUT,
        **dict.fromkeys(("1.23456789", "16777217", "1e-60"), ROUNDED),
        **dict.fromkeys(("1.5f", "0x1p3"), UNREADABLE),
    },
    "timestamp": {
        **dict.fromkeys(("2026-03-08", "2026-3-8 0:00"), at("2026-03-08")),
        "2026-03-08T05:30+05:30": at("2026-03-08"),
        **dict.fromkeys(
            ("2026-03-08 01:00:00+01", "2026-03-08 00:00:00 UTC"), at("2026-03-08")
        ),
        "2026-03-08 02:30:00.000001000": at("2026-03-08T02:30:00.000001"),
        "2026-03-08 02:30:00.0000001": ROUNDED,
        **dict.fromkeys(("09:30", "T09:30:00Z", "2026", "2026-03"), INCOMPLETE),
        **dict.fromkeys(("2026-02-30", "2026-03-08 24:30", "now", ""), UNREADABLE),
    },
    "date": {
        **dict.fromkeys(("2024-02-29", "2024-02-29T00:00:00Z"), date(2024, 2, 29)),
        "2024-02-29 09:30": ROUNDED,
        "2024-02": INCOMPLETE,
        "2024-02-29 or so": UNREADABLE,
    },
    "boolean": {"TRUE": True, "f": False, "2": UNREADABLE},
    "array<struct<name string, level int>>": {
        "[]": [],
        '[{"level":2.0,"spare":null},null]': [{"name": None, "level": 2}, None],
        '[{"level":1},{"level":2.5}]': ROUNDED,
        '[{"name":1.10,"level":1e99}]': OUT | ConversionIssue.NUMBER_AS_TEXT,
        '[{"spare":1}]': ConversionIssue.UNDECLARED_MEMBER,
        **dict.fromkeys(("{}", "[1]", "[] x", '[{"level":1,"level":2}]'), UNREADABLE),
        '[{"name":"\\ud83d\\ude00\\\\ud83d"}]': [{"name": "😀\\ud83d", "level": None}],
        '[{"name":"\\ud83d"}]': UNREADABLE,
    },
    "map<string, int>": {'{"a":1}': [("a", 1)], '{"a":1.5}': ROUNDED},
}

TYPED = [
    ("3.0F", "int", 3),
    ("1073741824F", "int", 2**30),
    ("3.7F", "int", ROUNDED),
    ("double('NaN')", "int", OUT),
    ("3000000000L", "int", OUT),
    ("0.1D", "decimal(5,2)", Decimal("0.1")),
    ("1.23456789D", "decimal(18,4)", ROUNDED),
    ("9999999999.9910BD", "decimal(12,2)", OUT),
    ("16777217", "float", ROUNDED),
    ("9876543210D", "string", "9876543210"),
    ("X'ff'", "string", UNREADABLE),
    ("true", "int", UNREADABLE),
    ("TIMESTAMP_NTZ'2026-03-08 02:30'", "timestamp", at("2026-03-08T02:30")),
    ("DATE'2026-03-08'", "timestamp", at("2026-03-08")),
    ("TIMESTAMP'2026-03-08 00:00:00Z'", "date", date(2026, 3, 8)),
    ("TIMESTAMP'2026-03-08 00:00:01Z'", "date", ROUNDED),
    (
        "array(named_struct('b', 2.0, 'a', 1))",
        "array<struct<a long, b int>>",
        [{"a": 1, "b": 2}],
    ),
    ("array(named_struct('a', 1.5))", "array<struct<a long, b int>>", ROUNDED),
    ("named_struct('c', 1)", "struct<a long>", ConversionIssue.UNDECLARED_MEMBER),
]


def outcome(converted):
    """Return the names of a cell's conversion issues, or its value if there are none."""
    return (
        ConversionIssue(converted["findings"]).name
        if converted["findings"]
        else converted["value"]
    )


def spelt(expected):
    return expected.name if isinstance(expected, ConversionIssue) else expected


def convert_texts(spark, texts, ddl):
    converted = convert_text(F.col("text"), DataType.fromDDL(ddl)).alias("converted")
    df = spark.createDataFrame([(text,) for text in texts], "text string").coalesce(1)
    return {
        row["text"]: outcome(row["converted"])
        for row in records(df.select("*", converted))
    }


@pytest.mark.parametrize("ddl", TEXTS)
def test_converts_text(spark, ddl):
    expected = {None: None} | {
        text: spelt(result) for text, result in TEXTS[ddl].items()
    }
    assert convert_texts(spark, expected, ddl) == expected


def test_converts_typed_values(spark):
    input_df = spark.range(1).selectExpr(
        *(f"{case[0]} AS c{n}" for n, case in enumerate(TYPED))
    )
    converted_columns = [
        convert_typed_value(
            F.col(field.name), field.dataType, DataType.fromDDL(ddl)
        ).alias(field.name)
        for field, (_, ddl, _) in zip(input_df.schema, TYPED, strict=True)
    ]
    (row,) = records(input_df.select(*converted_columns))
    assert list(map(outcome, row.values())) == [
        spelt(expected) for *_, expected in TYPED
    ]


def test_random_decimal_strings_match_exact_arithmetic(spark):
    rng, expected = Random(1), {}
    for _ in range(3000):
        int_part, frac_part = (
            "".join(rng.choices("0099", k=rng.randint(1, 4))) for _ in "wf"
        )
        text = f"{rng.choice(['', '-'])}{int_part}.{frac_part}"
        text += rng.choice(["", f"e{rng.randint(-5, 5)}"])
        number = Decimal(text)
        issue = (
            OUT
            if abs(number) > Decimal("999.99")
            else ROUNDED if number * 100 % 1 else None
        )
        expected[text] = spelt(issue or number)
    assert convert_texts(spark, expected, "decimal(5,2)") == expected
