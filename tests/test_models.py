"""Tests for staging, latest-state deduplication, marts and data quality checks on example data."""

import random
from datetime import datetime

import pytest

from apronlake import schemas
from apronlake.operators import checks, marts
from apronlake.operators.models import MARTS, define_models
from apronlake.operators.snapshots import (
    CALENDAR_EXPRS,
    DEDUP_ORDER_COLUMNS,
    latest,
    stage,
)
from apronlake.sources.dataset import Dataset
from tests.support import (
    assert_same_rows,
    at,
    collect_dicts,
    make_df,
    collect_rows,
    make_snapshot,
)


def make_flight_snapshot(
    flight_number, scheduled_time, ingested_time, delay_minutes, status_bucket
):
    return make_snapshot(
        flight_number=flight_number,
        scheduled_arrival_utc=at(scheduled_time),
        ingested_at=at(ingested_time),
        delay_minutes=delay_minutes,
        status_bucket=status_bucket,
    )


EXAMPLE_SNAPSHOTS = [
    make_flight_snapshot("A 1", "10:00", "09:55", 5, "delayed"),
    make_flight_snapshot("\tA 1", "10:00", "10:00", 20, "DELAYED"),
    make_flight_snapshot("B 2", "10:00", "10:00", -5, "on_time"),
    make_flight_snapshot("B 2", "10:00", "10:00", -5, "on_time"),
    make_flight_snapshot("C 3", "10:00", "10:00", None, "unknown"),
    make_flight_snapshot("C 3", "10:00", "09:55", 30, "delayed"),
    make_flight_snapshot("A 1", "10:30", "10:25", 0, "on_time"),
]


@pytest.fixture
def flights(spark):
    return latest(stage(make_df(spark, EXAMPLE_SNAPSHOTS)))


def test_latest_keeps_entire_most_recent_snapshot_per_flight(flights):
    assert sorted(
        collect_rows(flights, *schemas.FLIGHT_KEY, "delay_minutes", "status_bucket")
    ) == [
        ("A 1", at("10:00"), 20, "delayed"),
        ("A 1", at("10:30"), 0, "on_time"),
        ("B 2", at("10:00"), -5, "on_time"),
        ("C 3", at("10:00"), None, "unknown"),
    ]


def test_calendar_fields_use_utc_including_before_epoch(spark):
    timestamps = [
        at("00:00"),
        at("23:59:59.999999"),
        datetime(1969, 12, 31, 23, 59, 59, 999999),
    ]
    raw_df = make_df(
        spark,
        [make_snapshot(scheduled_arrival_utc=t, ingested_at=t) for t in timestamps],
    )
    assert collect_rows(stage(raw_df), *CALENDAR_EXPRS) == [
        (t.date(), t.date(), t.hour) for t in timestamps
    ]


def test_marts_group_by_exact_scheduled_time(flights):
    assert sorted(collect_rows(marts.delay_distribution(flights))) == [
        (at("10:00"), "OR01", "Origin 1", 3, 1, 7.5, 20.0),
        (at("10:30"), "OR01", "Origin 1", 1, 0, 0.0, 0.0),
    ]
    assert sorted(collect_rows(marts.delay_trend(flights))) == [
        (at("10:00"), at("10:00").date(), 10, 3, 1, 7.5, 20.0),
        (at("10:30"), at("10:30").date(), 10, 1, 0, 0.0, None),
    ]


def test_rollups_average_over_flights_not_mart_rows(flights):
    assert collect_rows(marts.delay_by_origin(flights)) == [("OR01", 4, 1, 5.0, 20.0)]
    assert collect_rows(marts.delay_by_hour(flights)) == [
        (at("10:00").date(), 10, 4, 1, 5.0, 20.0)
    ]


def test_latest_breaks_ties_in_column_order_with_nulls_last(spark):
    candidates, expected = [], []
    for position, column in enumerate(DEDUP_ORDER_COLUMNS):
        trailing_nulls = dict.fromkeys(DEDUP_ORDER_COLUMNS[position + 1 :])
        expected.append(make_snapshot(flight_number=column, **trailing_nulls))
        candidates += [
            expected[-1],
            make_snapshot(flight_number=column, **{column: None}),
        ]
    random.Random(1).shuffle(candidates)
    latest_df = latest(stage(make_df(spark, candidates))).select(
        *schemas.SNAPSHOT.names
    )
    assert_same_rows(
        collect_rows(latest_df), [tuple(snapshot.values()) for snapshot in expected]
    )


def test_latest_is_idempotent_and_ignores_order_and_duplicates(spark, messy_dir):
    staged_df = Dataset(spark, messy_dir).snapshots()
    expected = collect_rows(latest(staged_df))
    assert_same_rows(
        collect_rows(latest(staged_df.union(staged_df).repartition(7))), expected
    )
    assert_same_rows(collect_rows(latest(stage(latest(staged_df)))), expected)


def test_models_match_declared_schemas(spark):
    models = define_models(make_df(spark, EXAMPLE_SNAPSHOTS))
    mart_schemas = {name: mart.schema for name, mart in MARTS.items()}
    for name, model in models.items():
        assert (
            model.schema.simpleString()
            == mart_schemas.get(name, schemas.STAGED).simpleString()
        )


def test_clean_data_passes_all_eight_checks(spark):
    report_df = checks.check_report(define_models(make_df(spark, EXAMPLE_SNAPSHOTS)))
    assert report_df.count() == 8
    assert checks.all_passed(report_df)


def test_null_checks_count_rows_and_bucket_check_counts_distinct_values(spark):
    invalid_rows = [
        make_snapshot(flight_number=None, status_bucket=bucket)
        for bucket in ("late", "LATE")
    ]
    valid_rows = [make_snapshot(flight_number=" ", status_bucket=None)]
    report_df = checks.check_report(
        define_models(make_df(spark, invalid_rows + valid_rows))
    )
    failures = {
        (row["model"], row["column_name"]): row["failures"]
        for row in collect_dicts(report_df)
        if not row["passed"]
    }
    assert failures == {
        ("stage_arrivals", "flight_number"): 2,
        ("stage_arrivals", "status_bucket"): 1,
        ("latest_arrivals", "flight_number"): 1,
        ("recent_arrivals", "flight_number"): 1,
    }
    assert not checks.all_passed(report_df)
