"""Tests that more history yields more scan tasks, not larger ones, for any session split size."""

import uuid

import pytest
from pyspark.sql.functions import spark_partition_id

from apronlake import schemas
from apronlake.plans.backfills import backfill_raw_table
from apronlake.plans.warehouse import Warehouse
from apronlake.queries import get_all_queries
from apronlake.session import session_settings
from apronlake.sources.dataset import Dataset
from apronlake.sources.tables import FolderTable
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    append_to_table,
    collect_rows,
    make_snapshot,
)

NUM_FILES = 30
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"

RANKING_QUERIES = [
    "delay_risk_model",
    "arrivals_board_as_of",
    "approx_delay_percentiles",
    "arrival_congestion",
    "build_models",
    "delay_by_day",
    "delay_by_hour",
    "delay_by_origin",
    "delay_cube",
    "delay_distribution",
    "delay_histogram",
    "delay_trend",
    "delayed_arrivals",
    "frequent_delayed_routes",
    "latest_arrivals",
    "marts_incremental_refresh",
    "not_null_failures",
    "origin_airline_effects",
    "origin_delay_anomalies",
]


@pytest.fixture(autouse=True)
def large_splits(spark):
    """Set an 8 MB open cost per file and a split size large enough to fit all files in one task."""
    settings = {
        MAX_PARTITION_BYTES_KEY: "1g",
        "spark.sql.files.openCostInBytes": "8m",
        "spark.sql.files.minPartitionNum": "1",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    """Return a dataset with one snapshot per raw table file and an empty lake."""
    folder = tmp_path_factory.mktemp("history")
    for day in range(NUM_FILES):
        append_to_table(
            folder,
            "raw_arrivals",
            [make_snapshot(scheduled_arrival_utc=at("10:00", day))],
        )
    append_to_table(folder, "lake_lines", [])
    append_to_table(folder, "lake_commits", [])
    return Dataset(spark, str(folder))


def count_rows_per_partition(df) -> list[int]:
    return [
        count for _, count in collect_rows(df.groupBy(spark_partition_id()).count())
    ]


def test_table_scans_read_all_rows_in_small_splits_without_changing_session(
    spark, history
):
    path = history.path("raw_arrivals")
    baseline_df = spark.read.parquet(path)
    for df in (
        history.table("raw_arrivals"),
        FolderTable(spark, path, schemas.SNAPSHOT).read(),
    ):
        assert count_rows_per_partition(df) == [2] * (NUM_FILES // 2)
        assert df.sparkSession is spark
        assert df.schema == baseline_df.schema
        assert_same_rows(collect_rows(df), collect_rows(baseline_df))
    assert count_rows_per_partition(baseline_df) == [NUM_FILES]


def test_smaller_session_split_size_is_respected(spark, history):
    with session_settings(spark, {MAX_PARTITION_BYTES_KEY: "1m"}):
        assert count_rows_per_partition(history.snapshots()) == [1] * NUM_FILES


def test_database_views_read_all_rows_in_small_splits(spark, database):
    warehouse = Warehouse.in_database(spark, database)
    snapshots = [
        make_snapshot(ingested_at=at("09:00", day)) for day in range(NUM_FILES)
    ]
    backfill_raw_table(make_df(spark, snapshots), warehouse.raw)
    views = warehouse.publish_views()
    assert count_rows_per_partition(views["stage_arrivals"]) == [2] * (NUM_FILES // 2)
    assert count_rows_per_partition(spark.table(f"{database}.stage_arrivals")) == [
        NUM_FILES
    ]
    for name, view in views.items():
        baseline_df = spark.table(f"{database}.{name}")
        assert view.sparkSession is spark
        assert view.schema == baseline_df.schema
        assert_same_rows(collect_rows(view), collect_rows(baseline_df))


@pytest.mark.parametrize("name", RANKING_QUERIES)
def test_ranking_queries_scan_history_in_small_splits(spark, history, name):
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        get_all_queries()[name](spark, history.folder).collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) >= NUM_FILES // 2
