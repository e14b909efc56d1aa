"""Tests for message encoding and decoding. Malformed payloads are synthetic."""

import json

from pyspark.sql.functions import col

from apronlake import schemas
from apronlake.analytics.data_audits import message_schema_drift
from apronlake.operators import messages
from apronlake.queries.topic import republish_snapshots
from tests.support import (
    assert_matches_sql,
    at,
    collect_dicts,
    make_df,
    payload,
    collect_rows,
    make_snapshot,
)


def decoded(spark, *payloads):
    records = [
        (message_id, at("10:00"), text) for message_id, text in enumerate(payloads)
    ]
    return messages.decode(make_df(spark, records, schemas.TOPIC_MESSAGE))


def parse_strict_json(text: str):
    return json.loads(text, parse_constant={}.__getitem__)


def test_encoded_message_has_all_keys_and_no_nan(spark):
    snapshots_df = make_df(spark, [make_snapshot(delay_minutes=float("nan")), {}])
    first, second = (
        parse_strict_json(text)
        for (text,) in collect_rows(messages.encode(snapshots_df))
    )
    assert first == json.loads(payload(delay_minutes=None))
    assert second == dict.fromkeys(schemas.MESSAGE.names)


def test_special_characters_round_trip_as_single_line_json(spark):
    original = make_snapshot(
        flight_number='\t"A"\\ 1\r\n\x00',
        origin_name="\U0001f6ec }",
        airline_name='"NaN"',
    )
    encoded_df = messages.encode(make_df(spark, [original]))
    assert not set("\r\n") & set(encoded_df.first().payload)
    assert collect_dicts(
        messages.select_accepted_snapshots(messages.decode(encoded_df))
    ) == [original]


def test_republished_snapshots_round_trip_unchanged(spark, messy_dir):
    republished_df = republish_snapshots(spark, messy_dir)
    for row in collect_dicts(republished_df):
        assert parse_strict_json(row.pop("payload")) == row
    typed_df = messages.parse_timestamps(republished_df).select(*schemas.SNAPSHOT.names)
    assert_matches_sql(typed_df, messy_dir, "raw_snapshots")


def test_invalid_delay_becomes_null_without_affecting_other_fields(spark):
    delays = [
        "NaN",
        '"NaN"',
        '"1.5"',
        "1e999",
        "true",
        "[1]",
        '{"status": "inner"}',
        "null",
        "-3",
    ]
    payloads = [f'{{"delay_minutes": {delay}, "status": "kept"}}' for delay in delays]
    actual = collect_rows(decoded(spark, *payloads), "delay_minutes", "status")
    assert actual == [(None, "kept")] * 8 + [(-3.0, "kept")]


def test_non_string_values_in_string_fields_become_compact_json(spark):
    text = '{"flight_number": 12, "status": {"a": [1, true]}, "origin_name": NaN, "Status": "x"}'
    actual = collect_rows(
        decoded(spark, text), "flight_number", "status", "origin_name"
    )
    assert actual == [("12", '{"a":[1,true]}', "NaN")]


def test_numeric_literals_in_string_fields_are_preserved_verbatim(spark):
    cases = {
        "[NaN]": "[NaN]",
        "1e999": "1e999",
        "0.12345678901234567890": "0.12345678901234567890",
        "-0": "-0",
        "NaN": "NaN",
        '{"1|" : [ -1.50, "2", "|", "\\"3|\\"", null ]}': '{"1|":[-1.50,"2","|","\\"3|\\"",null]}',
        '"[\\"1|\\"]\\n"': '["1|"]\n',
        '"12|"': "12|",
        '""': "",
        "true": "true",
        "null": None,
    }
    payloads = [f'{{"status": {value}, "origin_name": "\\"NaN"}}' for value in cases]
    actual = collect_rows(decoded(spark, *payloads), "status", "origin_name")
    assert actual == [(expected, '"NaN') for expected in cases.values()]


def test_timestamp_out_of_range_after_utc_conversion_becomes_null(spark):
    cases = {
        "9999-12-31T23:59:59-01:00": None,
        "9999-12-31T22:59:59.999999-01:00": "9999-12-31T23:59:59.999999+00:00",
        "0001-01-01T00:00:00+01:00": None,
        "0001-01-01T00:59:59.999999+01:00": None,
        "0001-01-01T01:00:00+01:00": "0001-01-01T00:00:00+00:00",
    }
    payloads = [json.dumps({"ingested_at": timestamp}) for timestamp in cases]
    encoded_df = messages.encode(
        messages.select_accepted_snapshots(decoded(spark, *payloads))
    )
    assert [
        json.loads(text)["ingested_at"] for (text,) in collect_rows(encoded_df)
    ] == [*cases.values()]


def test_rejected_messages_include_reason(spark):
    expected_reasons = {
        None: "empty",
        " \t\n": "empty",
        "NaN": "not_object",
        f"[{payload()}]": "not_object",
        payload()[:-20]: "not_json",
        payload() + " trailing": "not_json",
        '{"delay_minutes": Infinity}': "not_json",
    }
    rejected_df = messages.rejected_messages(
        decoded(spark, "{}", payload(), *expected_reasons)
    )
    assert dict(collect_rows(rejected_df, "payload", "reason")) == expected_reasons


def test_schema_drift_counts_only_last_occurrence_of_duplicate_key(spark):
    drift_df = message_schema_drift(
        decoded(spark, '{"gate": 1, "status": null, "gate": "A"}')
    )
    present_fields_df = drift_df.filter(col("json_type") != "missing")
    assert sorted(
        collect_rows(
            present_fields_df, "field_name", "json_type", "declared", "messages"
        )
    ) == [
        ("gate", "string", False, 1),
        ("status", "null", True, 1),
    ]
    assert drift_df.count() == len(schemas.MESSAGE) + 1
