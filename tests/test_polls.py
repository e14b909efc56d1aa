"""Tests for flight boards and provider responses. Malformed response bodies are synthetic."""

import json
from datetime import timedelta

import pytest

from apronlake import schemas
from apronlake.operators import boards, polls
from tests.support import (
    LISTING,
    at,
    collect_dicts,
    make_df,
    collect_rows,
    make_snapshot,
)


def read(spark, *responses):
    rows = [
        (n, 1, at("09:55"), status, body) for n, (status, body) in enumerate(responses)
    ]
    return polls.parse_poll_responses(make_df(spark, rows, schemas.POLL_RESPONSE))


def make_arrivals_response(*arrivals) -> tuple[int, str]:
    return 200, json.dumps({"arrivals": arrivals, "note": "ignored"})


def test_listing_is_converted_to_snapshot(spark):
    assert collect_dicts(
        polls.to_snapshots(read(spark, make_arrivals_response(LISTING)))
    ) == [make_snapshot()]


def test_delay_threshold_is_configurable(spark):
    snapshots_df = polls.to_snapshots(
        read(spark, make_arrivals_response(LISTING)), threshold_minutes=15
    )
    assert collect_rows(snapshots_df, "delay_minutes", "status_bucket") == [
        (5.0, "on_time")
    ]


def test_malformed_listings_each_yield_a_row_without_affecting_others(spark):
    malformed_listings = [
        None,
        {},
        7,
        [LISTING],
        json.dumps(LISTING),
        {"number": [1, "a"], "airline": "x"},
    ]
    snapshots = collect_dicts(
        polls.to_snapshots(
            read(spark, make_arrivals_response(*malformed_listings, LISTING))
        )
    )
    empty_snapshot = dict.fromkeys(make_snapshot()) | {
        "status": "unknown",
        "status_bucket": "unknown",
    }
    empty_snapshot["ingested_at"] = at("09:55")
    assert snapshots == [empty_snapshot] * 5 + [
        empty_snapshot | {"flight_number": '[1,"a"]'},
        make_snapshot(),
    ]


def test_classifies_poll_outcomes(spark):
    _, body = make_arrivals_response(LISTING, None)
    cases = {
        (200, body): ("sent", 2),
        (304, body): ("sent", 2),
        (None, body): ("no_answer", 0),
        (400, body): ("http_error", 0),
        (204, body): ("empty", 0),
        (204, "{bad"): ("empty", 0),
        (200, "{}"): ("empty", 0),
        (200, '{"arrivals": []}'): ("empty", 0),
        (200, '{"arrivals": {"number": "A 1"}}'): ("empty", 0),
        (200, '{"arrivals": "[{}]"}'): ("empty", 0),
        (200, None): ("bad_body", 0),
        (200, body[:-1]): ("bad_body", 0),
        (200, body + body): ("bad_body", 0),
        (200, f"[{body}]"): ("bad_body", 0),
    }
    assert collect_rows(read(spark, *cases), "outcome", "rows_published") == list(
        cases.values()
    )


@pytest.mark.parametrize(
    ("interval", "minutes"), [(None, 5), (60, 5), (301, 6), (900, 15)]
)
def test_poll_window_includes_start_and_excludes_end(spark, interval, minutes):
    window = timedelta(minutes=minutes)
    epsilon = timedelta(microseconds=1)
    flights = [
        {"arrival": {"scheduledTime": {"utc": str(at("10:00") + offset)}}}
        for offset in (-window - epsilon, -window, window - epsilon, window)
    ]
    board_df = make_df(
        spark, [(1, at("10:00"), interval, [None, *flights])], schemas.FLIGHT_BOARD
    )
    in_window_df = boards.filter_to_poll_window(boards.explode_board_flights(board_df))
    assert collect_rows(in_window_df, "flight_pos", "window_minutes") == [
        (3, minutes),
        (4, minutes),
    ]


@pytest.mark.parametrize(
    ("switches", "numbers"),
    [
        ({}, "plain cancelled cargo private"),
        (
            {"with_codeshares": True, "with_cargo": False},
            "plain cancelled codeshare private",
        ),
        ({"with_cancelled": False, "with_private": False}, "plain cargo"),
        ({"direction": "Departure"}, "outbound"),
    ],
)
def test_flight_selection(spark, switches, numbers):
    flight_types = {
        "plain": {},
        "cancelled": {"status": "Cancelled"},
        "codeshare": {"is_codeshare": True},
        "cargo": {"is_cargo": True},
        "private": {"is_private": True},
        "outbound": {"direction": "Departure"},
        "aimless": {"direction": None},
    }
    flights = [
        {"number": name, "direction": "Arrival"} | overrides
        for name, overrides in flight_types.items()
    ]
    board_df = make_df(spark, [(1, at("10:00"), 300, flights)], schemas.FLIGHT_BOARD)
    selected_df = boards.select_flights(
        boards.explode_board_flights(board_df), boards.FlightSelection(**switches)
    )
    assert [
        number for (number,) in collect_rows(selected_df, "flight_number")
    ] == numbers.split()
