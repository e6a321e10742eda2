"""Tests for field and number parsing, time keys and routing. Malformed inputs are synthetic."""

import datetime
import re
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, struct

from barovane.functions import clock, routing, text
from barovane.operators import parsing
from barovane.scratch import create_literal_df
from tests.builders import line, readings, collect_sorted_rows

WHITE_SPACE = "\t\v\f\r \x85\xa0\u1680\u2000\u200a\u2028\u2029\u202f\u205f\u3000"
LINE_CHARACTERS = WHITE_SPACE + ';;;ab"\x1f\u200b\ufeff\U0001f321'
few_large_examples = settings(
    max_examples=12, deadline=None, database=None, derandomize=True
)


def make_text_df(spark, values):
    return create_literal_df(spark, [(value,) for value in values], "value string")


def apply(spark, column_fn, values):
    return [
        row[0]
        for row in make_text_df(spark, values).select(column_fn(col("value"))).collect()
    ]


def clean_values(spark, values):
    return [
        row[0]
        for row in parsing.clean_readings(
            make_text_df(spark, values), ["value"]
        ).collect()
    ]


def test_decimal_numbers_round_to_float32(spark):
    expected = {
        "21.41": 21.41,
        "+1.5": 1.5,
        ".5": 0.5,
        "5.": 5,
        "-1e3": -1000,
        "1e-50": 0,
    }
    expected["16777217"] = 16777216
    assert clean_values(spark, expected) == [
        float(np.float32(value)) for value in expected.values()
    ]


def test_float_parsing_avoids_double_rounding_via_float64(spark):
    just_above_halfway = "1.00000005960464477539062500001"
    assert clean_values(spark, [just_above_halfway]) == [1 + Fraction(1, 2**23)]


def test_invalid_readings_become_null(spark):
    invalid_values = [
        "",
        "NaN",
        "nan",
        "inf",
        "-Infinity",
        "1e39",
        "none",
        "1,5",
        "1.5f",
        "1.5d",
        "0x1p-2",
    ]
    invalid_values += [
        ".",
        "e5",
        "1e",
        "--1",
        " 1",
        "1\n",
        "1\x00",
        "\u0661",
        "1_0",
        "9" * 50_000,
    ]
    assert clean_values(spark, invalid_values) == [None] * len(invalid_values)


def test_unparseable_sensor_ids_default_to_zero(spark):
    expected = {
        "113": 113,
        "+113": 113,
        "0" * 30 + "113": 113,
        "-5": -5,
        "3000000000": 3 * 10**9,
    }
    expected |= {str(-(2**63)): -(2**63)}
    expected |= dict.fromkeys(
        ["", "abc", "1.0", "1.", "1e3", "+", str(2**63), "\uff11"], 0
    )
    assert apply(spark, text.to_sensor_id, expected) == list(expected.values())


def test_number_parsing_matches_regex_for_all_short_strings(spark):
    values = [""]
    for _ in range(5):
        values = ["", *(char + suffix for char in "1.e+- f" for suffix in values)]
    is_integer = [bool(re.fullmatch(r"[+-]?\d+", value)) for value in values]
    decimal_pattern = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?")
    is_decimal = [bool(decimal_pattern.fullmatch(value)) for value in values]
    assert (
        apply(spark, lambda value: text.to_integer(value).isNotNull(), values)
        == is_integer
    )
    assert (
        apply(spark, lambda value: text.to_float(value).isNotNull(), values)
        == is_decimal
    )


@few_large_examples
@given(st.lists(st.text(LINE_CHARACTERS, max_size=12), min_size=60))
def test_fields_are_split_on_semicolons_and_trimmed(spark, lines):
    expected = [
        [field.strip(WHITE_SPACE) for field in value.split(";")] for value in lines
    ]
    assert apply(spark, text.trimmed_fields, lines) == expected
    assert apply(spark, text.field_count, lines) == [len(fields) for fields in expected]


def test_day_and_hour_are_extracted_from_raw_timestamp_string(spark):
    expected = {
        "2025-06-01T02:00:30": ("2025-06-01", 2),
        "2025-06-01T23:59:59+02:00": ("2025-06-01", 23),
        "2025-06-01T7": ("2025-06-01", 7),
        "2025-06-01T7T8": ("2025-06-01", 7),
        "2025-06-01TxT8": ("2025-06-01", 0),
        "2025-06-01T-1:00": ("2025-06-01", -1),
        "2025-06-01T020030": ("2025-06-01", 20030),
        "2025-06-01T2147483648": ("2025-06-01", 0),
        "2025-06-01T 5:00:00": ("2025-06-01", 0),
        "2025-06-01T5\n": ("2025-06-01", 0),
        "2025-06-01 02:00:30": ("2025-06-01 02:00:30", 0),
        "": ("", 0),
    }
    time_keys = apply(
        spark,
        lambda value: struct(clock.day_of(value), clock.extract_hour(value)),
        expected,
    )
    assert list(map(tuple, time_keys)) == list(expected.values())


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin"])
def test_timestamp_encoding_preserves_order_and_round_trips(spark, configure, zone):
    configure("spark.sql.session.timeZone", zone)
    base_timestamps = [
        "0001-01-01T00:00:00",
        "1969-12-31T23:59:59",
        "2025-03-30T02:30:00",
        "9999-12-31T23:59:59",
    ]
    fractions = ["", ".0", ".000000", ".000001", ".05", ".5", ".50", ".999999"]
    timestamps = [base + fraction for base in base_timestamps for fraction in fractions]

    def encode(value):
        return clock.encode_timestamp(value, clock.parse_us(value))

    def round_trip_micros(value):
        return clock.from_us(clock.to_us(clock.from_us(clock.parse_us(value))))

    encoded = apply(spark, encode, timestamps)
    assert timestamps == sorted(timestamps) and encoded == sorted(set(encoded))
    assert (
        apply(spark, lambda value: clock.decode_timestamp(encode(value)), timestamps)
        == timestamps
    )
    expected_datetimes = [
        datetime.datetime.fromisoformat(value) for value in timestamps
    ]
    assert apply(spark, round_trip_micros, timestamps) == expected_datetimes


def test_reject_reason_is_first_failed_routing_rule(spark):
    routed_df = readings(
        spark,
        {"sensor_id": -(2**31), "timestamp": "2024-02-29"},
        {"sensor_type": "BME280\n", "timestamp": "never", "sensor_id": 2**31},
        {"timestamp": "2025-02-29T10:00:00", "sensor_id": 2**31},
        {"sensor_id": 2**31},
    )
    expected = [None, "bad_type", "bad_day", "bad_id"]
    assert collect_sorted_rows(routed_df, "write_id", "reject_reason") == list(
        enumerate(expected)
    )


def test_parsing_ignores_padding_and_extra_fields(spark):
    variants = [line(), line().replace(";", "\t; "), line() + ";more"]
    lines_df = create_literal_df(
        spark, enumerate(variants, 2), "line_no bigint, line string"
    )
    parsed_df = parsing.parse_lines(lines_df).drop("line_no", "line", "field_count")
    assert parsed_df.count() == 3 and parsed_df.distinct().count() == 1


def test_parse_day_arg_accepts_underscores():
    assert (
        routing.parse_day_arg("2025_06_01")
        == routing.parse_day_arg("2025-06-01")
        == "2025-06-01"
    )


@pytest.mark.parametrize("argument", ["", "..", "a/b", "*", "2025-06-31"])
def test_rejects_invalid_day_and_sensor_type_args(argument):
    with pytest.raises(ValueError):
        routing.parse_day_arg(argument)
    with pytest.raises(ValueError):
        routing.parse_sensor_type_arg(argument)
