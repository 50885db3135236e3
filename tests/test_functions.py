"""Edge-case tests for column expressions. Phone numbers and malformed JSON are synthetic."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from hireloom.functions.casts import parse_amount, parse_date, parse_flag, parse_instant
from hireloom.functions.ids import deterministic_uuid
from hireloom.functions.json_text import is_json, is_json_object, parse_object
from hireloom.functions.text import phone_key, split_list, words
from hireloom.functions.times import utc_date, format_utc_timestamp
from hireloom.operators.frames import append_rows, number_as_text
from tests.support import at, records

INVALID_JSON_TEXTS = [
    *(
        None,
        "",
        '{"a":"x"',
        '{"a":"x"} tail',
        '{"a":"x"}{}',
        '{"a":"x"},{}',
        '{"a":"x"}]',
    ),
    *("{'a':'x'}", '{"a":"x",}', '{"a":NaN}', '{"a":01}', "{1:2}", '{"a":"raw\ttab"}'),
    *(
        '{"a":"x"}],"z":[1',
        '1],"z":[2',
        '{"a":"x"},{}],"z":[1',
        '1],"values":[{"a":"x"}',
    ),
    *(
        '{"a":"x"}],"closed":true}',
        '{"a":"x"},{}]}',
        '{"a":"x"},',
        '"open',
        '[{"a":"x"}',
    ),
]


@pytest.fixture
def check(spark):
    """Return a helper asserting that an expression maps each dictionary key to its value."""

    def assert_maps(expression, expected: dict, data_type: str = "string") -> None:
        inputs = spark.createDataFrame(
            [(value,) for value in expected], f"value {data_type}"
        )
        outputs = records(inputs.select(expression("value").alias("output")))
        assert (
            dict(zip(expected, (row["output"] for row in outputs), strict=True))
            == expected
        )

    return assert_maps


def test_phone_key_strips_only_zero_decimal_suffix_and_punctuation(check):
    phones = {
        "5550100.00": "5550100",
        "(0) 555-1": "05551",
        "55.50": "5550",
        "5.0\n": "50",
    }
    check(phone_key, phones | {"n/a": None, "": None, None: None})


def test_number_as_text_formats_numeric_phones_in_plain_notation(spark):
    phones = spark.createDataFrame([(9876543210.0,), (55.5,), (None,)], "phone double")
    actual = records(phones.select(number_as_text(phones, "phone").alias("phone")))
    assert [row["phone"] for row in actual] == ["9876543210", "55.5", None]


def test_split_list_preserves_order_and_duplicates(check):
    check(
        split_list, {" b;a ,,b": ["b", "a", "b"], " ; ": [], "\tc": ["\tc"], None: None}
    )


def test_tokenization_preserves_technical_terms(check):
    check(
        words,
        {"C++, C# and Node.js. Résumé!": ["c++", "c#", "and", "node.js", "résumé"]},
    )


def test_strict_casts_reject_values_a_plain_cast_would_coerce(check):
    check(
        parse_flag,
        {" TRUE ": True, "false": False, "yes": None, "1": None, "true\n": None},
    )
    check(
        parse_amount,
        {"9.5": Decimal("9.5"), "1.234": None, "1e2": None, "1234567": None},
    )
    check(
        parse_date,
        {"2024-02-29": date(2024, 2, 29), "2026-02-29": None, "2026-2-1": None},
    )
    times = {
        "2026-01-05T09:30:00Z": at("2026-01-05T09:30"),
        "2026-01-05T24:00:00Z": None,
    }
    check(
        parse_instant,
        times | {"2026-01-05T09:30:00": None, " 2026-01-05T09:30:00Z": None},
    )


def test_dates_and_timestamps_use_utc_during_session_dst_gap(check):
    in_dst_gap = at("2026-03-08T02:30:00.000500")
    pre_epoch = at("1969-12-31T23:59:59.5")
    check(
        utc_date,
        {in_dst_gap: date(2026, 3, 8), pre_epoch: date(1969, 12, 31)},
        "timestamp",
    )
    expected = {
        in_dst_gap: "2026-03-08 02:30:00.000500",
        pre_epoch: "1969-12-31 23:59:59.500000",
    }
    check(
        lambda timestamp: format_utc_timestamp(timestamp, micros=True),
        expected,
        "timestamp",
    )


def test_json_validation_requires_a_single_complete_value(check):
    invalid = dict.fromkeys(INVALID_JSON_TEXTS, False)
    non_objects = ["[]", "[{}]", "null", '"s"', "7"]
    check(is_json, invalid | dict.fromkeys([*non_objects, " {} "], True))
    check(
        is_json_object,
        invalid | dict.fromkeys(non_objects, False) | {' {"a":[1]}\n': True},
    )


def test_parse_object_preserves_exact_field_text(check):
    check(
        lambda text: parse_object(text, {"a": "string", "list": "array<string>"}),
        dict.fromkeys([*INVALID_JSON_TEXTS, "[]", "7"])
        | {
            '{"a": 9990001111.0 }': {"a": "9990001111.0", "list": None},
            '{"a":true,"list":[1.50,null,"x",-1e3]}': {
                "a": "true",
                "list": ["1.50", None, "x", "-1e3"],
            },
            '{"list":"no list","a":"say \\"1,\\" 2}"}': {
                "a": 'say "1," 2}',
                "list": None,
            },
            '{"a":"' + "\\\\ 1," * 50_000 + '"}': {"a": "\\ 1," * 50_000, "list": None},
            "{}": {"a": None, "list": None},
        },
    )


def test_deterministic_uuid_avoids_key_concatenation_collisions(spark):
    keys = spark.createDataFrame(
        [("a:1:b", "c"), ("a", "b:1:c"), ("", "a"), ("a", "")], ["x", "y"]
    )
    assert keys.select(deterministic_uuid("thing", "x", "y")).distinct().count() == 4


def test_defaults_fill_omitted_columns_but_not_explicit_nulls(spark):
    table = spark.createDataFrame(
        [], "id int, given string, omitted string, other string"
    )
    new_rows = spark.createDataFrame(
        [(1, None, "stray")], "id int, given string, unknown string"
    )
    appended = append_rows(
        table, new_rows, {"given": F.lit("default"), "omitted": F.lit("default")}
    )
    assert records(appended) == [
        {"id": 1, "given": None, "omitted": "default", "other": None}
    ]
