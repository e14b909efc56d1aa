"""Edge-case tests for reports, using synthetic flights and hand-calculated expected values."""

import json
from datetime import date

import pytest

from apronlake.queries import get_all_queries
from apronlake.sources.dataset import TABLE_SCHEMAS
from tests.support import (
    assert_same_rows,
    at,
    append_to_table,
    payload,
    collect_rows,
    make_snapshot,
)

SUNDAY = date(2026, 3, 1)


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a named query on only the given rows and collects the result."""

    def run_query(query_name: str, *columns: str, **rows_by_table: list) -> list[tuple]:
        for table in TABLE_SCHEMAS:
            append_to_table(tmp_path, table, rows_by_table.get(table, []))
        return collect_rows(
            get_all_queries()[query_name](spark, str(tmp_path)), *columns
        )

    return run_query


def flights(*delays: float | None, day: int = 0, **overrides) -> list[dict]:
    """Build one flight snapshot per delay, deriving its status bucket from the delay."""

    def make_flight(index: int, delay: float | None) -> dict:
        bucket = "unknown" if delay is None else "delayed" if delay > 0 else "on_time"
        defaults = {
            "flight_number": f"{index} {overrides}",
            "scheduled_arrival_utc": at("10:00", day),
            "delay_minutes": delay,
            "status_bucket": bucket,
        }
        return make_snapshot(**defaults | overrides)

    return [make_flight(index, delay) for index, delay in enumerate(delays)]


def test_outage_requires_gap_of_more_than_ten_minutes(report):
    polls = [
        ("10:00", 204),
        ("10:10", 204),
        ("10:15", 500),
        ("10:15", 500),
        ("10:20:00.5", 204),
    ]
    responses = [
        (n, 1, at(poll_time), status, None)
        for n, (poll_time, status) in enumerate(polls)
    ]
    actual = report("poll_outages", poll_responses=responses)
    assert actual == [(1, at("10:10"), at("10:20:00.5"), 0.5, 1)]


def test_snapshot_is_late_only_beyond_allowed_lateness(report):
    messages = [
        (1, at("10:00"), payload()),
        (2, at("11:00"), payload(ingested_at=at("10:00"))),
        (3, at("10:55:01"), payload(flight_number="B 2")),
    ]
    expected = [(5.0, 2, 2, 1, 1), (60.0, 1, 2, 1, 0), (1440.0, 0, 2, 0, 0)]
    assert_same_rows(report("late_snapshots", topic_messages=messages), expected)


def test_stranded_lake_lines_reports_only_valid_lines_without_committed_copy(report):
    lines = [(1, 1, payload()), (2, 1, payload()), (2, 2, "{torn"), (2, 3, "{}")]
    lake_tables = {"lake_lines": lines, "lake_commits": [(1, at("10:00"))]}
    assert report("stranded_lake_lines", **lake_tables) == [(2, 3, "{}")]


def test_missing_and_duplicate_snapshots_do_not_cancel_out(report):
    actual = report(
        "layer_reconciliation",
        topic_messages=[
            (1, at("10:00"), payload()),
            (2, at("10:00"), payload(flight_number="B")),
        ],
        lake_lines=[(1, 1, payload()), (1, 2, payload(flight_number=" A 1"))],
        lake_commits=[(1, at("10:00"))],
        raw_arrivals=[make_snapshot(), {}],
    )
    assert_same_rows(
        actual, [(SUNDAY, 2, 2, 1, 1, 1, 1, 0), (None, 0, 0, 1, 0, 0, 0, 1)]
    )


def test_lag_of_exactly_five_minutes_is_not_late(report):
    poll_times = ["09:55", "09:50", "09:49:59", "09:55:10"]
    lines = [
        (1, n, payload(ingested_at=at(poll_time)))
        for n, poll_time in enumerate(poll_times, 1)
    ]
    actual = report("lake_freshness", lake_lines=lines, lake_commits=[(1, at("09:55"))])
    assert_same_rows(actual, [(at("09:00"), 4, 1, 150.0, 300.85, 301.0)])


def test_empty_timestamp_counts_as_unparseable_not_missing(report):
    times = {"scheduledTime": {"utc": ""}, "revisedTime": {"utc": "2026-03-01 10:05Z"}}
    listings = [{"status": "Arrived", "arrival": times}, {"status": "arrived"}, None]
    responses = [(1, 1, at("10:00"), 200, json.dumps({"arrivals": listings}))]
    expected = [
        ("Arrived", "arrived", 1, 0, 0, 1, 0),
        ("arrived", "unknown", 1, 1, 1, 0, 0),
        (None, "unknown", 1, 1, 1, 0, 0),
    ]
    assert_same_rows(
        report("provider_status_coverage", poll_responses=responses), expected
    )


def test_duplicate_keys_conflict_on_different_delays_but_not_formatting(report):
    duplicates = [
        make_snapshot(),
        make_snapshot(flight_number="A 1 ", status="EXPECTED"),
    ]
    conflicts = [
        make_snapshot(ingested_at=at("10:00"), delay_minutes=delay)
        for delay in (5, 5, None)
    ]
    key = "A 1", at("10:00")
    expected = [(*key, at("09:55"), 2, 1, False), (*key, at("10:00"), 3, 2, True)]
    assert_same_rows(
        report("snapshot_key_repeats", raw_arrivals=duplicates + conflicts), expected
    )


def test_business_rule_violations_are_counted_independently(report):
    snapshots = [
        make_snapshot(
            revised_arrival_utc=at("10:15"), delay_minutes=15.0, status_bucket="on_time"
        ),
        make_snapshot(delay_minutes=5.000002, status="landed"),
        make_snapshot(revised_arrival_utc=None, origin_icao="or01", airline_icao=None),
    ]
    lookup_tables = {"airports": [{"icao": "OR01"}], "airlines": []}
    actual = report("business_rule_audit", raw_arrivals=snapshots, **lookup_tables)
    assert actual == [(SUNDAY, 3, 2, 1, 2, 1, 1, 2)]


def test_punctuality_uses_inclusive_thresholds_and_excludes_cancellations(report):
    raw = flights(0.0, 15.0, 16.0, 46.0, None) + flights(500.0, status="cancelled")
    actual = report(
        "airline_punctuality", raw_arrivals=raw, airlines=[("AL1", None, "Listed")]
    )
    assert_same_rows(actual, [("AL1", "Listed", 6, 1, 4, 0.25, 0.5, 15.5, 37.0)])


def test_delay_on_boundary_falls_in_lower_bucket(report):
    actual = report(
        "delay_histogram", raw_arrivals=flights(-15.0, 0.5, 15.0, 180.5, None)
    )
    expected = [
        ("OR01", 0, 1, 0.25, 0.25),
        ("OR01", 2, 2, 0.5, 0.75),
        ("OR01", 7, 1, 0.25, 1.0),
    ]
    assert_same_rows(actual, expected)


def test_cube_distinguishes_subtotal_from_null_origin(report):
    actual = report(
        "delay_cube", raw_arrivals=flights(10.0, -4.0) + flights(3.0, origin_icao=None)
    )
    assert len(actual) == 12
    assert {row for row in actual if row[1:3] == (False, False)} == {
        (False, False, False, None, None, None, 3, 2, 3.0, 10.0),
        (True, False, False, None, None, None, 1, 1, 3.0, 3.0),
        (True, False, False, "OR01", None, None, 2, 1, 3.0, 10.0),
    }


def test_weekday_hour_profile_has_no_flights_in_dst_gap(report):
    times = at("00:59", day=28), at("01:00", day=28), at("22:00", day=28)
    raw = [make_snapshot(scheduled_arrival_utc=time) for time in times]
    actual = report("weekday_hour_profile", raw_arrivals=raw)
    assert len(actual) == 168 and (7, 2, 0, 0, None) in actual
    assert {row[:3] for row in actual if row[2]} == {(7, 1, 1), (7, 3, 1), (1, 0, 1)}


def test_route_at_exact_support_threshold_is_frequent(report):
    raw = flights(*[1.0] * 997) + flights(1.0, 1.0, origin_icao="OR02")
    raw += flights(1.0, 0.0, origin_icao="OR03")
    expected = [("AL1", "OR01", 997), ("AL1", "OR02", 2)]
    assert_same_rows(report("frequent_delayed_routes", raw_arrivals=raw), expected)


def test_rolling_delay_is_flight_weighted_over_seven_day_window(report):
    raw = flights(30.0, 0.0) + flights(6.0, day=6) + flights(None, day=7)
    expected = [
        ("OR01", SUNDAY, 2, 2, 1, 15.0, 30.0),
        ("OR01", date(2026, 3, 7), 1, 3, 2, 12.0, 30.0),
        ("OR01", date(2026, 3, 8), 1, 2, 1, 6.0, 6.0),
    ]
    assert_same_rows(report("origin_rolling_delay", raw_arrivals=raw), expected)


def test_weekly_ranking_breaks_ties_by_code_and_keeps_previous_rank_outside_top_ten(
    report,
):
    raw = [row for code in "ABCDEFGHI" for row in flights(9.0, origin_icao=code)]
    raw += flights(2.0, 3.0, origin_icao="Z") + flights(5.0, origin_icao="a")
    raw += flights(1.0, day=1, origin_icao="a")
    actual = sorted(report("weekly_origin_ranking", raw_arrivals=raw))
    assert actual[9:] == [
        (date(2026, 2, 23), 10, "Z", 2, 5.0, None),
        (date(2026, 3, 2), 1, "a", 1, 1.0, 11),
    ]


def test_top_origins_tie_on_rounded_mean(report):
    raw = [row for code in "ABCDEFGHI" for row in flights(9.0, origin_icao=code)]
    raw += flights(5.001, origin_icao="Y") + flights(5.004, origin_icao="Z")
    raw += flights(5.0, origin_icao=None)
    assert sorted(report("top_delay_origins", raw_arrivals=raw))[9:] == [
        (10, "Y", 1, 1, 5.0, 5.0)
    ]


def test_anomaly_requires_seven_day_baseline_and_score_above_three(report):
    def make_history(code: str, baseline_days: int, final_delay: float) -> list[dict]:
        delays = [10.0] * baseline_days + [final_delay]
        return [
            flights(delay, day=day, origin_icao=code)[0]
            for day, delay in enumerate(delays)
        ]

    raw = (
        make_history("ABOVE", 7, 13.5)
        + make_history("ON", 7, 13.0)
        + make_history("YOUNG", 6, 99.0)
    )
    expected = [("ABOVE", date(2026, 3, 8), 1, 13.5, 7, 10.0, 0.0, 3.5)]
    assert_same_rows(report("origin_delay_anomalies", raw_arrivals=raw), expected)


def test_arrivals_board_shows_latest_snapshot_as_of_board_time(report):
    raw = [
        make_snapshot(ingested_at=at(poll_time))
        for poll_time in ("09:00", "10:00", "11:00:00.000001")
    ]
    actual = report(
        "arrivals_board_as_of", "board_time", "ingested_at", raw_arrivals=raw
    )
    assert sorted(actual) == [(at("10:00"), at("10:00")), (at("11:00"), at("10:00"))]


def test_lead_time_on_boundary_falls_in_lower_bucket(report):
    estimates = [("09:44:59", 2.0), ("09:45", 14.0), ("09:59", 8.0)]
    raw = [
        make_snapshot(ingested_at=at(poll_time), delay_minutes=delay)
        for poll_time, delay in estimates
    ]
    raw.append(
        make_snapshot(ingested_at=at("10:10"), delay_minutes=10.0, status="arrived")
    )
    expected = [("AL1", 1, 2, 1.0, 3.0), ("AL1", 2, 1, -8.0, 8.0)]
    assert_same_rows(report("estimate_accuracy", raw_arrivals=raw), expected)


def test_flight_is_overdue_after_more_than_one_hour(report):
    raw = [
        make_snapshot(),
        *[make_snapshot(flight_number="B 2", revised_arrival_utc=None)] * 2,
    ]
    raw.append(
        make_snapshot(flight_number="C 3", status="arrived", ingested_at=at("11:05"))
    )
    expected = [
        ("B 2", at("10:00"), "expected", "OR01", at("09:55"), at("10:00"), 65.0, 1)
    ]
    assert report("unfinished_flights", raw_arrivals=raw) == expected


def test_null_delay_ends_streak_but_date_gap_does_not(report):
    delays_by_day = {0: 5.0, 1: 50.0, 2: None, 3: 7.0, 9: 9.0, 10: 8.0}
    raw = [
        flights(delay, day=day, flight_number="A 1")[0]
        for day, delay in delays_by_day.items()
    ]
    expected = [("A 1", at("10:00", day=3), at("10:00", day=10), 3, 9.0, True)]
    assert report("flight_delay_streaks", raw_arrivals=raw) == expected
