"""Tests for column expressions, using hand-written values. The malformed JSON is synthetic."""

import json
import random
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from apronlake.functions import delays, json_text, times
from apronlake.functions.text import trim_white_space
from apronlake.schemas import DOUBLE, TIMESTAMP, MESSAGE, STRING, record
from tests.support import at, make_df, collect_rows


@pytest.fixture
def apply(spark):
    """Return a function that evaluates a column expression and maps each input to its result."""

    def evaluate(expression, inputs, data_type=STRING):
        input_df = make_df(
            spark, [(value,) for value in inputs], record(value=data_type)
        )
        results = collect_rows(
            input_df.select(expression(col("value")).alias("result"))
        )
        return {value: result for value, (result,) in zip(inputs, results, strict=True)}

    return evaluate


def test_parses_valid_timestamps(apply):
    cases = {
        "2026-03-01": at("00:00"),
        "2026-03-01 10:05": at("10:05"),
        "2026-03-01 10:05Z": at("10:05"),
        "2026-03-01T10:05:30": at("10:05:30"),
        "2026-03-01 11:16+01:00": at("10:16"),
        "2026-03-01T23:45:00-00:30": at("00:15", day=1),
        "2026-03-01T10:00:00.12+00:00": at("10:00:00.120"),
        "2026-03-01T10:00:00.123456789Z": at("10:00:00.123456"),
        "2026-03-08 02:30": datetime(2026, 3, 8, 2, 30),
        "1969-12-31T23:59:59.999999Z": datetime(1969, 12, 31, 23, 59, 59, 999999),
    }
    assert apply(times.parse_instant, cases) == cases


def test_invalid_timestamps_parse_to_null(apply):
    texts = [
        None,
        "",
        "TBD",
        "10:05",
        "2026",
        "2026-3-1",
        "2026-02-30 10:00Z",
        "2026-03-01Z",
    ]
    texts += [
        "2026-03-01 24:00",
        "2026-03-01 10:60",
        "2026-03-01 10:05:60",
        "2026-03-01 10",
    ]
    texts += [
        " 2026-03-01",
        "2026-03-01\n",
        "2026-03-01 10:05.5",
        "2026-03-01 10:05+0100",
    ]
    texts += [
        "2026-03-01 10:05+25:00",
        "2026-03-01 10:05:00 UTC",
        "0000-01-01",
        "٢٠٢٦-03-01",
    ]
    assert apply(times.parse_instant, texts) == dict.fromkeys(texts)


def test_formatted_timestamps_preserve_microseconds(apply):
    cases = {
        at("10:00"): "2026-03-01T10:00:00+00:00",
        at("10:00:00.120"): "2026-03-01T10:00:00.120000+00:00",
        datetime(2026, 3, 8, 2, 30): "2026-03-08T02:30:00+00:00",
        datetime(2026, 11, 1, 6, 30): "2026-11-01T06:30:00+00:00",
        datetime(1969, 12, 31, 23, 59, 59, 1): "1969-12-31T23:59:59.000001+00:00",
        None: None,
    }
    assert apply(times.format_instant, cases, TIMESTAMP) == cases


def test_calendar_fields_are_utc(apply):
    timestamps = [
        at("00:00"),
        at("23:59:59.999999"),
        datetime(1969, 12, 31, 23, 59, 59, 999999),
    ]
    assert apply(times.utc_date, timestamps, TIMESTAMP) == {
        ts: ts.date() for ts in timestamps
    }
    assert apply(times.utc_hour, timestamps, TIMESTAMP) == {
        ts: ts.hour for ts in timestamps
    }


def test_weeks_start_on_monday(apply):
    cases = {at("12:00"): date(2026, 2, 23), at("00:00", day=1): date(2026, 3, 2)}
    assert (
        apply(lambda ts: times.week_start(times.utc_date(ts)), cases, TIMESTAMP)
        == cases
    )


def test_local_time_conversion_handles_dst(apply):
    cases = {
        at("00:59", day=28): at("01:59", day=28),
        at("01:00", day=28): at("03:00", day=28),
    }
    assert (
        apply(lambda ts: times.to_local_ntz(ts, "Europe/Paris"), cases, TIMESTAMP)
        == cases
    )


def test_trim_removes_only_leading_and_trailing_unicode_whitespace(apply):
    cases = {"\t\xa0a  1 \r\n": "a  1", " 　": "", "​A": "​A", None: None}
    cases |= {"A 1": "A 1", "A 1\u2003": "A 1", "\x85A 1": "A 1", "~é": "~é", "": ""}
    assert apply(lambda _: trim_white_space("value"), cases) == cases


def test_status_normalization_requires_exact_match(apply):
    cases = {"Arrived": "arrived", "Cancelled": "cancelled"}
    cases |= dict.fromkeys(
        ["arrived", "Canceled", "EnRoute", "Delayed ", None], "unknown"
    )
    assert apply(delays.normalize_status, cases) == cases


@pytest.mark.parametrize("threshold", [0, 15])
def test_delay_equal_to_threshold_is_on_time(apply, threshold):
    cases = {
        -10.0: "on_time",
        threshold: "on_time",
        threshold + 0.5: "delayed",
        None: "unknown",
    }
    assert (
        apply(lambda delay: delays.delay_bucket(delay, threshold), cases, DOUBLE)
        == cases
    )


def test_non_finite_values_become_null(apply):
    values = [float("nan"), float("inf"), float("-inf"), None, -1.7e308]
    assert list(apply(delays.finite, values, DOUBLE).values()) == [None] * 4 + [
        -1.7e308
    ]


def test_two_decimals_rounds_binary_value_half_away_from_zero(apply):
    cases = {1.025: 1.02, 0.125: 0.13, -0.125: -0.13, None: None}
    assert apply(delays.two_decimals, cases, DOUBLE) == cases


def get_json_type(text: str) -> type | None:
    """Return the Python type of the parsed JSON value, or None if invalid. Bare NaN is allowed."""
    try:
        return type(json.loads(text, parse_constant={"NaN": 0.0}.__getitem__))
    except (ValueError, KeyError):
        return None


def generate_corrupted_texts() -> list[str]:
    seed_texts = [
        '{"flight_number": "A\\"1}", "delay_minutes": NaN, "status": null}',
        '{"status": {"a": [1.5e3, true]}, "delay_minutes": "7", "x": "Infinity \\u00e9"}',
        '{"delay_minutes": -Infinity}',
        '{"x": [INF, +INF]}',
        '[{"status": "a"}, 2]',
    ]
    texts = {
        *seed_texts,
        "{}",
        " {}\r\n",
        "{} {}",
        "{},{}",
        "{}]",
        "{},1]",
        "{'a': 1}",
        "﻿{}",
    }
    texts |= {
        "NaN",
        "null",
        '"text"',
        "1,2",
        "01",
        '{"a": 1,}',
        '{"status": "a\t}',
        "{}\xa0",
    }
    rng = random.Random(5)
    for text in seed_texts:
        for pos in range(len(text)):
            texts |= {text[:pos], text[pos:], text[:pos] + text[pos + 1 :]}
            texts |= {
                text[:pos] + char + text[pos:]
                for char in rng.sample('{}[]",:\\ 0\n', 4)
            }
    return sorted(texts)


def test_json_validation_matches_strict_parser(apply):
    def is_object(text):
        return json_text.is_json_object(
            text, json_text.parse_json_object(text, MESSAGE)
        )

    json_types = {text: get_json_type(text) for text in generate_corrupted_texts()} | {
        None: None
    }
    assert apply(json_text.is_json, json_types) == {
        text: bool(json_type) for text, json_type in json_types.items()
    }
    assert apply(is_object, json_types) == {
        text: json_type is dict for text, json_type in json_types.items()
    }


def test_member_types_distinguish_quoted_and_unquoted_values(apply):
    members = {"a": 1, "b": "1", "c": float("nan"), "d": "NaN", "e": None, "f": "null"}
    members |= {
        "g": {"h": 1},
        "i": "{}",
        "j": [],
        "k": False,
        "": "",
        'q"\\': '\\"' * 50_000,
    }
    text = json.dumps(members)
    actual = apply(json_text.member_types, [text])[text]
    assert [member["name"] for member in actual] == list(members)
    assert " ".join(member["type"] for member in actual) == (
        "number string nan string null string object string array boolean string string"
    )
