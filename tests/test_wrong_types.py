"""Fuzz the parsers with arbitrary JSON types against a Python reference. All input is synthetic."""

import json
import math
import random
from functools import reduce

from apronlake import schemas
from apronlake.operators.messages import decode
from apronlake.operators.polls import (
    LISTING_PATHS,
    flatten_listings,
    parse_poll_responses,
)
from tests.support import LISTING, assert_same_rows, at, make_df, payload, collect_rows

EDGE_CASE_VALUES = [
    *(None, True, 0, -7, 2.5, 10**20, math.nan),
    *("", " ", "7", "NaN", "INF", "}", '"', "\\", '{"utc": "x"}', "é\n"),
    *(
        [],
        [None],
        [[1], {"name": "x"}],
        {},
        {"utc": 5, "name": [], "status": {"icao": "x"}},
    ),
]


def corrupt_value(rng: random.Random, value):
    """Return a copy with random edge-case values substituted and keys shuffled or dropped."""
    if rng.random() < 0.12:
        return rng.choice(EDGE_CASE_VALUES)
    if isinstance(value, list):
        return [corrupt_value(rng, element) for element in value]
    if isinstance(value, dict):
        keys = [
            key for key in rng.sample(list(value), len(value)) if rng.random() < 0.95
        ]
        return {key: corrupt_value(rng, value[key]) for key in keys}
    return value


def to_json_text(value) -> str | None:
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"))


def member(value, key: str):
    return value.get(key) if isinstance(value, dict) else None


def test_decoding_fuzzed_messages_matches_python_reference(spark):
    def get_expected_field(message: dict, name: str):
        value = message.get(name)
        if name != "delay_minutes":
            return to_json_text(value)
        return (
            float(value)
            if type(value) in (int, float) and math.isfinite(value)
            else None
        )

    rng = random.Random(1)
    field_names = schemas.MESSAGE.names
    messages = [
        corrupt_value(rng, json.loads(payload()) | {"extra": 1}) for _ in range(2000)
    ]
    records = [
        (message_id, at("10:00"), json.dumps(message))
        for message_id, message in enumerate(messages)
    ]
    actual_df = decode(make_df(spark, records, schemas.TOPIC_MESSAGE)).filter(
        "accepted"
    )
    expected = [
        (message_id, *(get_expected_field(message, name) for name in field_names))
        for message_id, message in enumerate(messages)
        if isinstance(message, dict)
    ]
    assert_same_rows(collect_rows(actual_df, "message_id", *field_names), expected)


def test_parsing_fuzzed_responses_matches_python_reference(spark):
    rng = random.Random(2)
    paths = [path.split(".") for path in LISTING_PATHS.values()]
    bodies = [
        corrupt_value(rng, {"arrivals": [LISTING] * 2, "extra": 1}) for _ in range(2000)
    ]
    records = [
        (response_id, 1, at("10:00"), 200, json.dumps(body))
        for response_id, body in enumerate(bodies)
    ]
    actual_df = flatten_listings(
        parse_poll_responses(make_df(spark, records, schemas.POLL_RESPONSE))
    )
    expected = [
        (
            response_id,
            position,
            *(to_json_text(reduce(member, path, listing)) for path in paths),
        )
        for response_id, body in enumerate(bodies)
        if isinstance(arrivals := member(body, "arrivals"), list)
        for position, listing in enumerate(arrivals, 1)
    ]
    assert_same_rows(
        collect_rows(actual_df, "response_id", "flight_pos", *LISTING_PATHS), expected
    )
