"""Tests for incremental warehouse loads from the lake. Malformed lines are synthetic."""

import os
from datetime import timedelta
from functools import partial

import pytest

from apronlake.operators.models import MARTS
from apronlake.plans.incremental_warehouse import IncrementalWarehouse
from apronlake.plans.raw_load import TooManyBadLinesError
from apronlake.plans.warehouse import Warehouse, refresh
from apronlake.sources.dataset import Dataset
from apronlake.sources.lakes import FolderLake
from apronlake.streaming.lake_follower import follow_lake
from apronlake.streaming.lake_writer import start_lake_writer
from apronlake.streaming.refresher import RefreshScheduler
from apronlake.streaming.runs import AVAILABLE_NOW, finish
from tests.messy import generate_messy_messages
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    at,
    list_data_files,
    append_to_table,
    payload,
    collect_rows,
    stop,
    make_table_lake,
)


@pytest.fixture
def lake(spark, tmp_path):
    (tmp_path / "lake").mkdir()
    return FolderLake(spark, str(tmp_path / "lake"))


@pytest.fixture
def follow(lake, tmp_path):
    return partial(follow_lake, lake, str(tmp_path / "progress"))


def test_incremental_load_matches_full_refresh_after_crash_and_replay(
    spark, tmp_path, lake, follow, monkeypatch
):
    def write_lake(messages, submission):
        append_to_table(tmp_path, "topic_messages", messages)
        topic = Dataset(spark, str(tmp_path)).stream("topic_messages")
        finish(start_lake_writer(topic, lake, AVAILABLE_NOW, submission))

    messages = generate_messy_messages()
    incremental = IncrementalWarehouse(
        spark, str(tmp_path / "following"), max_bad_lines=None
    )
    write_lake(messages[::2], "main")
    (tmp_path / "lake/submission=main/zone=accepted/abandoned.txt").write_text(
        payload()
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(incremental.marts, "absorb", stop)
        follow(incremental.add)
    write_lake(messages[1::2], "replay")
    follow(incremental.add)

    full = Warehouse.in_folder(spark, str(tmp_path / "full"))
    assert incremental.run_checks() == refresh(lake, full, max_bad_lines=None)
    for name in ("raw", "bad_lines", "report"):
        assert_same_rows(
            *(
                collect_rows(getattr(warehouse, name).read())
                for warehouse in (incremental, full)
            )
        )
    for name, mart in MARTS.items():
        mart_df = incremental.marts.tables[name].read()
        assert_same_rows(
            collect_rows(mart_df, *mart.schema.names),
            collect_rows(full.marts[name].read()),
        )
    incremental_views = incremental.publish_views()
    full_views = full.publish_views()
    for name, view in full_views.items():
        assert_same_rows(collect_rows(incremental_views[name]), collect_rows(view))


def test_increment_does_not_read_or_rewrite_unaffected_partitions(spark, tmp_path):
    warehouse = IncrementalWarehouse(spark, str(tmp_path))
    warehouse.add(make_table_lake(spark, [payload(status_bucket="late")]), 1)
    for file in list_data_files(tmp_path, "**/*_date=2026-03-01/**/part-*"):
        with open(file, "r+b") as file_to_corrupt:
            file_to_corrupt.truncate(10)
    first_day_files = list_data_files(tmp_path, "**/*_date=2026-03-01/**/part-*")

    next_day = dict.fromkeys(
        ["scheduled_arrival_utc", "ingested_at"], at("10:00", day=1)
    )
    warehouse.add(
        make_table_lake(spark, [payload(status_bucket="LATE", **next_day)]), 2
    )
    assert not warehouse.run_checks()
    failed_checks_df = warehouse.report.read().filter("NOT passed")
    assert collect_rows(failed_checks_df, "column_name", "failures", "model_rows") == [
        ("status_bucket", 1, 2)
    ]
    assert len(first_day_files) == 1 + len(MARTS)
    assert first_day_files.items() < list_data_files(tmp_path).items()


def test_rejected_increment_loads_on_retry_with_higher_max_bad_lines(
    spark, tmp_path, follow
):
    (tmp_path / "lake/lines").write_text(f"{payload()}\n{{bad\n")
    strict = IncrementalWarehouse(spark, str(tmp_path / "warehouse"))
    with pytest.raises(TooManyBadLinesError):
        follow(strict.add)
    assert collect_rows(strict.marts.tables["recent_arrivals"].read()) == []

    lenient = IncrementalWarehouse(spark, str(tmp_path / "warehouse"), max_bad_lines=1)
    follow(lenient.add)
    assert collect_rows(lenient.raw.read(), "flight_number") == [("A 1",)]
    assert collect_rows(lenient.bad_lines.read(), "line_no", "line_text") == [
        (2, "{bad")
    ]


def test_rejects_existing_full_refresh_folder(spark, tmp_path):
    refresh(
        make_table_lake(spark, [payload()]), Warehouse.in_folder(spark, str(tmp_path))
    )
    with pytest.raises(ValueError, match="choose a new folder"):
        IncrementalWarehouse(spark, str(tmp_path))


def test_scheduled_runs_process_each_file_once_regardless_of_age(
    spark, tmp_path, follow
):
    processed_batches = []

    def record_batch(new_files, _increment):
        processed_batches.append(collect_rows(new_files.lines(), "line_text"))

    scheduler = RefreshScheduler(spark, partial(follow, record_batch))
    scheduler.start(timedelta(milliseconds=200))
    try:
        for name, file_times in (("recent", None), ("restored", (86_400, 86_400))):
            (tmp_path / name).write_text(name)
            os.utime(tmp_path / name, file_times)
            (tmp_path / name).rename(tmp_path / "lake" / name)
            scheduler.await_next()
        scheduler.await_next(last=True)
    finally:
        scheduler.stop()
    assert processed_batches == [[("recent",)], [("restored",)]]
