"""Generate a small synthetic dataset dominated by edge cases.

Values are drawn from low-cardinality domains so that ties, duplicate keys, nulls, hot keys and
timestamps exactly on a boundary occur frequently. The malformed JSON is intentional test data.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.support import append_to_table

NUMBERS = ["A 1"] * 6 + ["B 2", "B 2", "\tB 2 ", "b 2", "C  3", "D 4", " ", None]
STATUSES = [
    "expected",
    "expected",
    "delayed",
    "arrived",
    "ARRIVED",
    "arrived ",
    "cancelled",
    None,
]
BUCKETS = ["delayed"] * 4 + [
    "on_time",
    "on_time",
    "Delayed",
    "unknown",
    "late",
    "",
    None,
]
DELAYS = [
    -15.0,
    -0.125,
    0.0,
    0.5,
    15.0,
    15.25,
    30.0,
    181.0,
    float("nan"),
    float("inf"),
    None,
]
ORIGINS = [("OR01", "Hub")] * 5 + [
    ("OR02", "Zürich"),
    ("OR02", "Zürich"),
    (" or03", " ZÜRICH "),
    ("OR03", 'Old "INF" {Field}\\'),
    ("OR04", 'Old "INF" {Field}\\'),
    ("OR05", ""),
    ("OR06", None),
    ("", "Hub"),
    (None, "\U0001f6ec"),
]
AIRLINES = ["AL1", "AL1", "AL2", "al1", "OR01", None]
MALFORMED_PAYLOADS = [
    "",
    "  ",
    "{bad",
    '{"flight_number": "A 1"',
    "[{}]",
    "42",
    "null",
    "{} {}",
    "text",
]
INVALID_TIMESTAMPS = ["", "TBD", "10:05", "2026-02-30 10:00Z"]


def _generate_snapshots(
    rng: random.Random, start_date: datetime, num_days: int, count: int
) -> list[dict]:
    snapshots = []
    while len(snapshots) < count:
        minutes = rng.choice([0, 15, 60, 90, 180, 195, 360, 720, 1260, 1380, 1425])
        scheduled_at = start_date + timedelta(
            days=rng.randrange(num_days), minutes=minutes
        )
        flight_number, (origin_icao, origin_name) = rng.choice(NUMBERS), rng.choice(
            ORIGINS
        )
        for _ in range(rng.randint(1, 4)):
            lead_time = timedelta(
                minutes=rng.choice([-400, -60, 0, 15, 30, 60, 120]),
                microseconds=rng.choice([0, 0, 0, 1]),
            )
            row = {
                "flight_number": flight_number,
                "status": rng.choice(STATUSES),
                "airline_name": rng.choice(["Airline", None]),
                "origin_name": origin_name,
                "scheduled_arrival_utc": rng.choice([scheduled_at] * 30 + [None]),
                "revised_arrival_utc": rng.choice(
                    [scheduled_at + timedelta(minutes=15), None]
                ),
                "origin_icao": origin_icao,
                "airline_icao": rng.choice(AIRLINES),
                "delay_minutes": rng.choice(DELAYS),
                "status_bucket": rng.choice(BUCKETS),
                "ingested_at": rng.choice([scheduled_at - lead_time] * 30 + [None]),
            }
            snapshots += [row] * rng.choice([1, 1, 1, 2])
    return [*snapshots, {}, {}]


def _format_timestamp_randomly(rng: random.Random, ts: datetime | None) -> str | None:
    if ts is None:
        return None
    local_ts = ts + timedelta(hours=5, minutes=30)
    valid_timestamps = [
        f"{ts.isoformat()}+00:00",
        f"{ts}",
        f"{ts}Z",
        f"{local_ts.isoformat()}+05:30",
    ]
    return rng.choice(
        valid_timestamps * 20 + [f"{ts:%Y-%m-%d %H:%M}Z", *INVALID_TIMESTAMPS]
    )


def _make_message(rng: random.Random, snapshot: dict) -> str:
    if rng.random() < 0.08:
        return rng.choice(MALFORMED_PAYLOADS)
    payload = {
        name: (
            _format_timestamp_randomly(rng, value)
            if isinstance(value, datetime)
            else value
        )
        for name, value in snapshot.items()
        if value != float("inf")
    }
    payload |= rng.choice(
        [{}] * 12
        + [{"delay_minutes": "20"}, {"trace": {"status": [1]}}, {"airline_name": 7}]
    )
    return rng.choice(["", " "]) + json.dumps(payload, ensure_ascii=rng.random() < 0.5)


def _make_listing(rng: random.Random, snapshot: dict) -> dict | None:
    if not snapshot:
        return None
    return {
        "number": snapshot["flight_number"],
        "status": rng.choice(
            ["Arrived", "Expected", "Cancelled", "Delayed", "arrived", None]
        ),
        "airline": rng.choice(
            [{"name": "Airline", "icao": snapshot["airline_icao"]}, None]
        ),
        "departure": {
            "airport": {
                "name": snapshot["origin_name"],
                "icao": snapshot["origin_icao"],
            }
        },
        "arrival": {
            "scheduledTime": {
                "utc": _format_timestamp_randomly(
                    rng, snapshot["scheduled_arrival_utc"]
                )
            },
            "revisedTime": {
                "utc": _format_timestamp_randomly(rng, snapshot["revised_arrival_utc"])
            },
        },
    }


def generate_messy_messages(seed: int = 1, count: int = 500) -> list[tuple]:
    """Generate topic messages dated around 10 April 2026, in random order."""
    rng = random.Random(seed)
    start_date = datetime(2026, 4, 8)
    messages = [(0, start_date, None)]
    for message_id, snapshot in enumerate(
        _generate_snapshots(rng, start_date, 4, count), 1
    ):
        lag = timedelta(seconds=rng.choice([0, 1, 300, 301, 90000]))
        appended_at = (snapshot.get("ingested_at") or start_date) + lag
        messages.append((message_id, appended_at, _make_message(rng, snapshot)))
    rng.shuffle(messages)
    return messages


def generate_messy_responses(seed: int = 1, count: int = 150) -> list[tuple]:
    """Generate poll responses for two feeds, including failed requests and malformed bodies."""
    rng = random.Random(seed)
    start_date = datetime(2026, 4, 15)
    snapshots = _generate_snapshots(rng, start_date, 2, 60)
    edge_case_bodies = [
        None,
        "{}",
        '{"arrivals": null}',
        '{"arrivals": {}}',
        *MALFORMED_PAYLOADS,
    ]
    responses = []
    for response_id in range(count):
        arrivals = [
            _make_listing(rng, row)
            for row in rng.choices(snapshots, k=rng.randrange(5))
        ]
        arrivals += rng.choice(
            [[]] * 8 + [[{}], [7, "text", [{}]], [{"number": 7, "airline": 1}]]
        )
        body = rng.choice([json.dumps({"arrivals": arrivals})] * 40 + edge_case_bodies)
        polled_at = start_date + timedelta(hours=20, seconds=300 * rng.randrange(120))
        http_status = rng.choice([200] * 6 + [204, 304, 429, None])
        responses.append(
            (response_id, rng.choice([1, 1, 2]), polled_at, http_status, body)
        )
    return responses


def _generate_boards(rng: random.Random) -> list[tuple]:
    day = datetime(2026, 4, 15)
    flags = ("is_codeshare", "is_cargo", "is_private")
    flights = [
        listing
        and listing
        | {
            "direction": rng.choice(
                ["Arrival", "Arrival", "Departure", "arrival", None]
            )
        }
        | {flag: rng.choice([True, False, None]) for flag in flags}
        for listing in (
            _make_listing(rng, row) for row in _generate_snapshots(rng, day, 1, 60)
        )
    ]
    return [
        (
            board_id,
            day + timedelta(minutes=5 * rng.randrange(8)),
            rng.choice([None, 60, 300, 301, 900]),
            rng.choice([flights] * 5 + [[], None]),
        )
        for board_id in range(30)
    ]


def write_lookup_tables(data_dir: Path) -> None:
    airports = [
        ("OR01", "HUB", "Hub", "North"),
        ("OR02", None, "Second", "North"),
        ("OR03", "OLD", "Third", None),
        ("OR04", "FOU", "Fourth", "South"),
        ("OR05", "FIV", "Fifth", "South"),
    ]
    append_to_table(data_dir, "airports", airports)
    append_to_table(
        data_dir, "airlines", [("AL1", "A1", "First"), ("AL2", None, "Second")]
    )


def write_messy_dataset(data_dir: Path, seed: int = 1) -> None:
    rng = random.Random(seed)
    raw_rows = _generate_snapshots(rng, datetime(2026, 3, 1), 30, 2500)
    rng.shuffle(raw_rows)
    append_to_table(data_dir, "raw_arrivals", raw_rows[::2])
    append_to_table(data_dir, "raw_arrivals", raw_rows[1::2])

    lake_start_date = datetime(2026, 3, 28)
    lake_rows = _generate_snapshots(rng, lake_start_date, 5, 300) + rng.sample(
        raw_rows, 3
    )
    lines = [
        (rng.randrange(12), line_number, _make_message(rng, row))
        for line_number, row in enumerate(lake_rows)
    ]
    append_to_table(data_dir, "lake_lines", lines)
    append_to_table(
        data_dir,
        "lake_commits",
        [(n, lake_start_date + timedelta(days=n - 1)) for n in range(1, 14)],
    )

    append_to_table(data_dir, "topic_messages", generate_messy_messages(seed))
    append_to_table(data_dir, "poll_responses", generate_messy_responses(seed))
    append_to_table(data_dir, "flight_boards", _generate_boards(rng))
    write_lookup_tables(data_dir)
