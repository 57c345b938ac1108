"""Edge-case tests for column expressions. The malformed JSON is synthetic test data."""

from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from quotemill.functions import clocks, times
from quotemill.functions.payloads import (
    DOCUMENT_COLUMN,
    PayloadField,
    is_object,
    keys,
    with_parsed_json,
    with_fields,
)
from quotemill.functions.symbols import parse_valid_symbols
from tests.support import collect_column_by_key

JSON_OBJECTS = [
    "{}",
    ' {"a": [1, {"b": null}]}\n',
    '{"a": 1, "a": 2}',
    '{"x": {"a": 1, "a": 2}}',
]
NON_OBJECT_JSON = ["null", "[{}]", "[]", '""', '"text"', "12"]
MALFORMED_JSON = [
    *(
        None,
        "",
        " ",
        "{} x",
        "{}{}",
        "{}]",
        "{}}",
        "{},1",
        "{},1]",
        "{},{}]}",
        '{},"a":1',
    ),
    *(
        '{}],"a":[{}',
        '{"a":1,}',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01}',
        '{"a":"\\x"}',
        '{"a":[1}',
    ),
    *('{"x":tru,"a":1}', '{"a":"\t"}'),
]


def utc_datetime(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


@pytest.fixture
def check(spark):
    """Return a function asserting the values of an expression on ``payload`` or its field ``x``."""

    def assert_evaluates_to(expression, expected: dict) -> None:
        df = spark.createDataFrame(
            [(payload,) for payload in expected], "payload string"
        )
        df = with_fields(with_parsed_json(df), keys("x")).withColumn(
            "result", expression
        )
        assert collect_column_by_key(df, "payload", "result") == expected

    return assert_evaluates_to


def wrap_in_json_field(cases: dict) -> dict:
    return {f'{{"x": {json_text}}}': expected for json_text, expected in cases.items()}


def test_is_object_requires_single_well_formed_json_object(check):
    non_objects = [*NON_OBJECT_JSON, *MALFORMED_JSON]
    check(
        is_object(),
        dict.fromkeys(JSON_OBJECTS, True) | dict.fromkeys(non_objects, False),
    )


def test_parser_accepts_any_well_formed_json_value(check):
    valid_cases = dict.fromkeys([*JSON_OBJECTS, *NON_OBJECT_JSON], True)
    check(
        F.isnotnull(DOCUMENT_COLUMN), valid_cases | dict.fromkeys(MALFORMED_JSON, False)
    )


def test_numbers_may_be_quoted_but_must_be_finite_decimals(check):
    valid_cases = {
        "1": 1.0,
        "-2.5e-3": -0.0025,
        '"7.5"': 7.5,
        '" +.5 "': 0.5,
        '1, "x": 2': 2.0,
    }
    invalid_strings = ['""', '"NaN"', '"Infinity"', '"1f"', '"0x1p3"', '"1,5"']
    invalid_values = ["null", "true", "[1]", "1e999", *invalid_strings]
    check(
        PayloadField("x").number,
        wrap_in_json_field(valid_cases | dict.fromkeys(invalid_values)),
    )


def test_field_lookup_is_case_sensitive_and_distinguishes_absent_from_null(check):
    check(
        PayloadField("x").absent,
        {'{"x": null}': False, '{"X": 1}': True, '{"y": {"x": 1}}': True},
    )


def test_parse_epoch_timestamp_infers_unit_and_preserves_milliseconds(check):
    cases = {
        "1700000000": utc_datetime(2023, 11, 14, 22, 13, 20),
        "1700000000.123": utc_datetime(2023, 11, 14, 22, 13, 20, 123000),
        "1700000000123.9": utc_datetime(2023, 11, 14, 22, 13, 20, 123000),
        "-0.0001": utc_datetime(1969, 12, 31, 23, 59, 59, 999000),
        "1000000000001": utc_datetime(2001, 9, 9, 1, 46, 40, 1000),
    }
    invalid_values = [
        "1000000000000",
        "1700000000000000",
        '"1700000000"',
        "1e300",
        "-62135596801",
    ]
    check(
        clocks.parse_epoch_timestamp(PayloadField("x")),
        wrap_in_json_field(cases | dict.fromkeys(invalid_values)),
    )


def test_truncate_epoch_ms_is_exact_beyond_double_precision(check):
    cases = {
        "1700000000123456789": 1700000000123456789,
        "-5.9": -5,
        '"5.9"': 5,
        "1e30": None,
    }
    check(clocks.truncate_epoch_ms(PayloadField("x")), wrap_in_json_field(cases))


def test_iso_times_default_to_utc(check):
    noon_variants = [
        "12:00",
        "12:00:00",
        "12:00Z",
        "14:00+02:00",
        "14:00:00+0200",
        "12:00:00.0000004Z",
    ]
    valid_cases = {
        f"2025-03-01T{time}": utc_datetime(2025, 3, 1, 12) for time in noon_variants
    }
    invalid_cases = dict.fromkeys(["2025", "now", "12:00:00", "2025-02-30T00:00:00Z"])
    parsed_time = times.parse_iso_time(F.col("payload"))
    check(
        parsed_time,
        valid_cases | invalid_cases | {"2025-03-01": utc_datetime(2025, 3, 1)},
    )


def test_times_are_formatted_in_utc_during_session_dst_gap(check):
    parsed_time = times.parse_iso_time(F.col("payload"))
    iso_strings = ["2025-03-09T02:30:00+00:00", "1969-12-31T23:59:59.000250+00:00"]
    check(times.format_iso_time(parsed_time), {text: text for text in iso_strings})
    check(
        times.format_hour_minute(parsed_time),
        {text: text[11:16] for text in iso_strings},
    )


def test_symbol_list_parsing_is_unicode_aware(check):
    cases = {
        " abc\t, ABC ,ab,a-b-c,": ["ABC"],
        "øre,straße": ["ØRE", "STRASSE"],
        " ": [],
    }
    check(parse_valid_symbols("payload"), cases)
