"""Tests for column expressions against hand-computed values."""

import math
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from wickwork.functions import clock, numbers
from wickwork.functions.csv_text import split_csv_line
from wickwork.functions.json_text import json_kind, message_text, parse_variant

# This local time falls in the spring DST gap of the session time zone.
DST_GAP_TIME = datetime(2025, 3, 9, 2, 30, 0, 123_456)


@pytest.fixture
def check(spark):
    def check_cases(function, input_type, cases):
        df = spark.createDataFrame(
            [(value,) for value, _ in cases], f"given {input_type}"
        )
        results = [row[0] for row in df.select(function(F.col("given"))).collect()]
        assert results == [expected for _, expected in cases]

    return check_cases


def test_prices_round_half_away_from_zero(check):
    cases = [
        (150.03125, 150.0313),
        (1.00005, 1.0001),
        (-1.00005, -1.0001),
        (149.99996, 150.0),
        (61.27000045776367, 61.27),
        (1e300, 1e300),
        (math.inf, None),
        (math.nan, None),
        (None, None),
    ]
    check(numbers.round_price, "double", cases)


def test_whole_volume_truncates_and_returns_null_on_overflow(check):
    cases = [
        ("1234.9", 1234),
        ("1.2E3", 1200),
        ("-1.5", -1),
        ("3000000000", 3_000_000_000),
        (str(-(2**63)), -(2**63)),
        (str(2**63), None),
        ("-1e30", None),
        ("NaN", None),
        ("many", None),
    ]
    check(numbers.whole_volume, "string", cases)


def test_parse_decimal_accepts_only_finite_decimals(check):
    valid_cases = [(" 1.5 ", 1.5), ("+.5", 0.5), ("2.", 2.0), ("-1.2e-3", -0.0012)]
    invalid = ["", ".", "1,200", "NaN", "Infinity", "1e999", "1d", "0x10", "1\n", "١"]
    check(
        numbers.parse_decimal,
        "string",
        valid_cases + [(text, None) for text in invalid],
    )


def test_direction_treats_zero_as_up(check):
    check(
        numbers.direction,
        "double",
        [(-1e-4, "down"), (-0.0, "up"), (2.0, "up"), (None, None)],
    )


def test_from_epoch_millis_ignores_session_time_zone(check):
    cases = [
        (1_741_487_400_123, DST_GAP_TIME.replace(microsecond=123_000)),
        (-1, datetime(1969, 12, 31, 23, 59, 59, 999_000)),
        (2**63 - 1, None),
        (-(2**63), None),
    ]
    check(clock.from_epoch_millis, "bigint", cases)


def test_epoch_millis_rounds_down(check):
    cases = [
        (DST_GAP_TIME, 1_741_487_400_123),
        (datetime(1969, 12, 31, 23, 59, 59, 999_999), -1),
    ]
    check(clock.epoch_millis, "timestamp_ntz", cases)


def test_floor_time_bucket_start_is_inclusive(check):
    cases = [
        (DST_GAP_TIME, datetime(2025, 3, 9, 2, 30)),
        (datetime(2025, 3, 3, 9, 35), datetime(2025, 3, 3, 9, 35)),
        (datetime(1969, 12, 31, 23, 59), datetime(1969, 12, 31, 23, 55)),
    ]
    check(
        lambda time: clock.floor_time(time, timedelta(minutes=5)),
        "timestamp_ntz",
        cases,
    )


def test_parse_bar_time_accepts_only_valid_timestamps(check):
    valid_cases = [
        (" 2024-02-29 23:59:59 ", datetime(2024, 2, 29, 23, 59, 59)),
        ("2025-03-09 02:30:00", datetime(2025, 3, 9, 2, 30)),
    ]
    invalid = [
        "2025-02-29 09:30:00",
        "2025-02-28 24:00:00",
        "2025-02-28 23:59:60",
        "2025-02-28T09:30:00",
        "2025-02-28 09:30",
        "2025-02-28 09:30:00.5",
        "0000-01-01 00:00:00",
    ]
    check(
        clock.parse_bar_time, "string", valid_cases + [(text, None) for text in invalid]
    )


def test_split_csv_line_enforces_strict_grammar(check):
    cases = [
        ("a, b ,", ["a", " b ", ""]),
        ('"a,b","say ""x""",""', ["a,b", 'say "x"', ""]),
        (',"' + "x" * 100_000 + '",', ["", "x" * 100_000, ""]),
        ("a,b", None),
        ("a,b,c,", None),
        ('a,b,"c', None),
        ('a,b,"c"d', None),
        ('a,b"b,c', None),
        ("", None),
    ]
    check(lambda line: split_csv_line(line, 3), "string", cases)


def test_message_text_is_null_for_invalid_utf8(check):
    check(message_text, "binary", [("Ø".encode(), "Ø"), (b"\xc3", None), (None, None)])


def test_json_kind_identifies_value_type(check):
    cases = [
        ("1", "number"),
        ("1.5e3", "number"),
        ('"1"', "string"),
        ("false", "boolean"),
        ("null", "null"),
        ("[]", "array"),
        (" {} ", "object"),
        ("{},{}", None),
        ("{},null", None),
        ("{}]}", None),
        ("", None),
    ]
    check(lambda text: json_kind(parse_variant(text)), "string", cases)
