"""Tests for the publisher, lake writer and refresh scheduler. Malformed input is synthetic."""

import json
import threading
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from functools import partial
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from apronlake import schemas
from apronlake.operators.messages import decode
from apronlake.operators.polls import FAILED_OUTCOMES
from apronlake.plans.raw_load import TooManyBadLinesError
from apronlake.plans.warehouse import Warehouse, refresh
from apronlake.queries.topic import topic_to_lake
from apronlake.queries.warehouse import (
    refresh_beside_live_stream,
    responses_to_dashboard,
    whole_system_run,
)
from apronlake.sources.dataset import Dataset
from apronlake.sources.lakes import FolderLake
from apronlake.sources.topics import FolderTopic
from apronlake.streaming.publisher import Publisher
from apronlake.streaming.refresher import RefreshScheduler
from apronlake.streaming.runs import AVAILABLE_NOW, finish
from apronlake.streaming.system import ArrivalsSystem, TriggerIntervals
from tests.messy import generate_messy_messages, generate_messy_responses
from tests.support import (
    LISTING,
    assert_matches_sql,
    at,
    list_data_files,
    delete_last_commit,
    make_df,
    append_to_table,
    payload,
    collect_rows,
)

SHORT_TRIGGER_INTERVAL = timedelta(milliseconds=200)


def test_publisher_sends_each_poll_exactly_once_across_restarts(spark, tmp_path):
    dataset = Dataset(spark, str(tmp_path))
    responses = generate_messy_responses()
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    for batch in (responses[::2], responses[1::2]):
        append_to_table(tmp_path, "poll_responses", batch)
        publisher = Publisher(spark, str(tmp_path / "publisher"), topic)
        finish(publisher.start(dataset.stream("poll_responses"), AVAILABLE_NOW))
        delete_last_commit(tmp_path / "publisher/progress")

    published_df = decode(topic.read()).select(*schemas.MESSAGE.names)
    assert_matches_sql(published_df, tmp_path, "publish_arrivals")
    poll_log_df = publisher.poll_log.read()
    assert_matches_sql(poll_log_df, tmp_path, "poll_counts")
    failed = collect_rows(
        poll_log_df.filter(col("outcome").isin(*FAILED_OUTCOMES)),
        "response_id",
        "outcome",
    )
    assert sorted(
        collect_rows(publisher.failed_polls.read(), "response_id", "outcome")
    ) == sorted(failed)


def test_two_publishers_share_a_topic(spark, tmp_path):
    append_to_table(tmp_path, "poll_responses", generate_messy_responses(count=20))
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    counts = []
    for name in ("one", "other"):
        responses_df = Dataset(spark, str(tmp_path)).stream("poll_responses")
        finish(
            Publisher(spark, str(tmp_path / name), topic).start(
                responses_df, AVAILABLE_NOW
            )
        )
        counts.append(topic.read().count())
    assert counts[1] == 2 * counts[0] > 0


def test_lake_writer_accepts_or_quarantines_each_message_exactly_once(spark, tmp_path):
    messages = generate_messy_messages()
    lake_dir = tmp_path / "lake"
    append_to_table(tmp_path, "topic_messages", messages[::2])
    topic_to_lake(spark, str(tmp_path), str(lake_dir))
    committed_files = list_data_files(lake_dir)
    delete_last_commit(lake_dir / "_progress/main")
    (lake_dir / "submission=main/zone=accepted/abandoned.txt").write_text(payload())

    append_to_table(tmp_path, "topic_messages", messages[1::2])
    assert_matches_sql(
        topic_to_lake(spark, str(tmp_path), str(lake_dir)), tmp_path, "topic_to_lake"
    )
    lake = FolderLake(spark, str(lake_dir))
    assert_matches_sql(lake.rejected_messages(), tmp_path, "rejected_messages")
    assert committed_files.items() < list_data_files(lake_dir).items()
    keys = {
        tuple(json.loads(text)) for (text,) in collect_rows(lake.lines(), "line_text")
    }
    assert keys == {tuple(schemas.MESSAGE.names)}


def test_submission_without_checkpoint_is_rejected(spark, tmp_path):
    (tmp_path / "submission=main/zone=accepted").mkdir(parents=True)
    with pytest.raises(ValueError, match="replay under a new name"):
        FolderLake(spark, str(tmp_path)).open_submission("main")


def test_existing_lake_can_be_migrated_to_a_submission(spark, tmp_path):
    lake_dir = tmp_path / "lake"
    lake_dir.mkdir()
    (lake_dir / "old").write_text(payload(flight_number="old"))
    append_to_table(
        tmp_path, "topic_messages", [(1, None, payload(flight_number="new"))]
    )
    with pytest.raises(ValueError, match="holds other files"):
        topic_to_lake(spark, str(tmp_path), str(lake_dir))
    (lake_dir / "submission=adopted").mkdir()
    (lake_dir / "old").rename(lake_dir / "submission=adopted/old")
    lines_df = topic_to_lake(spark, str(tmp_path), str(lake_dir))
    assert sorted(collect_rows(lines_df, "flight_number")) == [("new",), ("old",)]


def test_scheduler_continues_after_failed_refresh(spark, tmp_path):
    lake_file = tmp_path / "lake/lines"
    lake_file.parent.mkdir()
    lake_file.write_text("{bad")
    warehouse = Warehouse.in_folder(spark, str(tmp_path / "warehouse"))
    scheduler = RefreshScheduler(
        spark, partial(refresh, FolderLake(spark, str(lake_file.parent)), warehouse)
    )
    scheduler.start(SHORT_TRIGGER_INTERVAL)
    try:
        with pytest.raises(TooManyBadLinesError):
            scheduler.await_next()
        lake_file.write_text(payload())
        scheduler.await_next()
    finally:
        scheduler.stop()
    assert warehouse.marts["recent_arrivals"].read().count() == 1


def test_scheduler_skips_runs_missed_during_slow_refresh(spark):
    start_times = []

    def refresh_with_slow_first_run():
        start_times.append(time.monotonic())
        time.sleep(6 if len(start_times) == 1 else 0)

    scheduler = RefreshScheduler(spark, refresh_with_slow_first_run)
    scheduler.start(timedelta(seconds=1))
    try:
        while len(start_times) < 6:
            scheduler.await_next()
    finally:
        scheduler.stop()
    first_gap, *later_gaps = (
        after - before for before, after in pairwise(start_times[:6])
    )
    assert first_gap >= 6 and sum(later_gaps) > 2.5


@pytest.mark.parametrize("query", [responses_to_dashboard, refresh_beside_live_stream])
def test_unparseable_timestamp_on_topic_does_not_block_refresh(spark, tmp_path, query):
    system = ArrivalsSystem(spark, str(tmp_path / "system"))
    invalid_messages = [(1, None, payload(revised_arrival_utc="TBD"))]
    system.topic.publish(
        make_df(spark, invalid_messages, schemas.TOPIC_MESSAGE), "foreign"
    )
    for poll_count in (1, 2):
        body = json.dumps({"arrivals": [LISTING | {"number": f"B {poll_count}"}]})
        append_to_table(
            tmp_path, "poll_responses", [(poll_count, 1, at("09:55"), 200, body)]
        )
        trend_df = query(spark, str(tmp_path), str(tmp_path / "system"))
        assert collect_rows(trend_df, "total_flights") == [(poll_count,)]
    assert collect_rows(system.warehouse.bad_lines.read(), "bad_field") == [
        ("revised_arrival_utc",)
    ]


def test_whole_system_run_with_full_refresh_matches_reference_sql(spark, messy_dir):
    summary_df = whole_system_run(spark, messy_dir, incremental_refresh=False)
    assert_matches_sql(summary_df, messy_dir, "whole_system_run")


def test_dashboard_reads_consistent_marts_while_all_jobs_run(spark, tmp_path: Path):
    responses = generate_messy_responses()
    stop_event = threading.Event()
    append_to_table(tmp_path, "poll_responses", responses[:20])
    system = ArrivalsSystem(spark, str(tmp_path / "system"))
    trend_table = system.warehouse.marts["delay_trend"]

    def poll_flight_totals() -> list[int]:
        totals = []
        while not stop_event.wait(0.1):
            totals.append(
                sum(
                    flights
                    for (flights,) in collect_rows(trend_table.read(), "total_flights")
                )
            )
        return totals

    responses_df = Dataset(spark, str(tmp_path)).stream("poll_responses")
    with ThreadPoolExecutor() as pool:
        totals_future = pool.submit(poll_flight_totals)
        try:
            with system.running(
                responses_df,
                TriggerIntervals(
                    SHORT_TRIGGER_INTERVAL,
                    SHORT_TRIGGER_INTERVAL,
                    SHORT_TRIGGER_INTERVAL,
                ),
            ) as jobs:
                jobs.settle()
                append_to_table(tmp_path, "poll_responses", responses[20:])
                jobs.settle()
        finally:
            stop_event.set()

    totals = totals_future.result()
    assert totals == sorted(totals) and len(set(totals)) > 1
    assert_matches_sql(trend_table.read(), tmp_path, "responses_to_dashboard")
    assert not spark.streams.active
