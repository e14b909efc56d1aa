"""Tests for live tables with late-arriving data, interruptions and batch retries."""

from datetime import timedelta

import pytest

from apronlake.operators.snapshots import stage
from apronlake.queries import live
from apronlake.sources.dataset import Dataset
from apronlake.streaming.disruptions import LiveDisruptions
from apronlake.streaming.live_tables import (
    LiveArrivals,
    LiveDelayAlerts,
    SnapshotDeduplicator,
)
from apronlake.streaming.runs import AVAILABLE_NOW, finish
from tests.support import (
    assert_matches_sql,
    at,
    make_df,
    payload,
    collect_rows,
    make_snapshot,
)

HOURLY_PARTITIONED_QUERIES = [
    live.stream_latest_state,
    live.stream_unique_snapshots,
    live.stream_hourly_trend,
    live.stream_delay_alerts,
    live.stream_disruption_sessions,
    live.stream_country_delay_windows,
]


def test_rejected_messages_are_quarantined(spark, messy_dir, tmp_path):
    table = LiveArrivals(spark, str(tmp_path))
    finish(
        table.start(Dataset(spark, messy_dir).stream("topic_messages"), AVAILABLE_NOW)
    )
    assert_matches_sql(table.rejected.read(), messy_dir, "rejected_messages")


def test_snapshots_are_deduplicated_after_normalization(spark, tmp_path):
    table = SnapshotDeduplicator(spark, str(tmp_path))
    table.absorb(stage(make_df(spark, [make_snapshot(delay_minutes=0.0), {}])), "first")
    duplicates = [
        make_snapshot(flight_number=" A 1", status="EXPECTED", delay_minutes=-0.0),
        {},
    ]
    table.absorb(stage(make_df(spark, [*duplicates, make_snapshot()])), "second")
    assert sorted(collect_rows(table.read(), "delay_minutes"), key=str) == [
        (0.0,),
        (5.0,),
        (None,),
    ]


def test_late_snapshot_creates_already_resolved_alert(spark, tmp_path):
    table = LiveDelayAlerts(spark, str(tmp_path))
    table.absorb(
        stage(make_df(spark, [make_snapshot(status="arrived", delay_minutes=None)])),
        "first",
    )
    assert collect_rows(table.read()) == []
    late_snapshot = make_snapshot(ingested_at=at("09:00"), delay_minutes=40.0)
    table.absorb(stage(make_df(spark, [late_snapshot])), "second")
    assert collect_rows(table.read()) == [
        ("A 1", at("10:00"), at("09:00"), 40.0, "arrived", None, False)
    ]


def test_late_snapshots_merge_and_extend_sessions_across_days(spark, tmp_path):
    table = LiveDisruptions(spark, str(tmp_path))
    step = timedelta(minutes=30)

    def process_batch(batch_id, origin, timestamps):
        snapshots = [
            make_snapshot(origin_icao=origin, ingested_at=t, delay_minutes=20.0)
            for t in timestamps
        ]
        table.absorb(stage(make_df(spark, snapshots)), batch_id)
        return sorted(
            collect_rows(table.read(), "origin_icao", "started_at", "last_seen_at")
        )

    multi_day_times = [at("00:15") + n * step for n in range(150)]
    later_times = [at("23:50", day=3), at("00:10", day=4)]
    later_session = ("OR01", *later_times)
    assert (
        len(
            process_batch(
                "first", "OR01", [at("23:15", day=-1), *multi_day_times, *later_times]
            )
        )
        == 3
    )
    merged_session = ("OR01", at("23:15", day=-1), multi_day_times[-1])
    assert process_batch("bridge", "OR01", [at("23:45", day=-1)]) == [
        merged_session,
        later_session,
    ]
    other_origin_session = ("OR02", at("12:00", day=1), at("12:00", day=1))
    assert process_batch("other", "OR02", [other_origin_session[1]]) == [
        merged_session,
        later_session,
        other_origin_session,
    ]
