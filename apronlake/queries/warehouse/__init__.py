"""Warehouse queries: model builds, refreshes and end-to-end pipeline runs."""

import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor, wait
from dataclasses import replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from apronlake import schemas
from apronlake.functions.delays import INDUSTRY_THRESHOLD_MINUTES
from apronlake.operators.frames import union_all
from apronlake.operators.snapshots import rebucket, stage
from apronlake.plans import incremental
from apronlake.plans import warehouse as jobs
from apronlake.plans.incremental import SCHEDULED_DATE_COLUMN
from apronlake.plans.incremental_warehouse import IncrementalWarehouse
from apronlake.plans.raw_load import new_raw_rows
from apronlake.queries.lake import DEFAULT_CUTOFFS
from apronlake.sources.batches import BatchFolder
from apronlake.sources.catalog import temporary_database
from apronlake.sources.dataset import Dataset
from apronlake.sources.periods import Period, in_periods
from apronlake.sources.scratch import materialize, create_scratch_folder
from apronlake.sources.tables import FolderTable
from apronlake.sources.topics import TableTopic
from apronlake.streaming.system import ArrivalsSystem, TriggerIntervals, SystemSettings

log = logging.getLogger(__name__)

# A dataset's responses are all available up front, so there is no need for five-minute triggers.
SHORT_TRIGGER_INTERVALS = TriggerIntervals(*[timedelta(milliseconds=500)] * 3)
DASHBOARD_INTERVAL = timedelta(seconds=2)

DEFAULT_RESTART_TIME = datetime(2026, 4, 15, 11, tzinfo=UTC)


def stage_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging model: every raw snapshot, cleaned and with calendar columns added."""
    return Dataset(spark, data_dir).snapshots()


def latest_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest-state model: the most recent snapshot of each flight."""
    return Dataset(spark, data_dir).flights()


def bucket_15_minutes(
    spark: SparkSession,
    data_dir: str,
    threshold_minutes: float = INDUSTRY_THRESHOLD_MINUTES,
) -> DataFrame:
    """Recompute every snapshot's status bucket with a delay threshold (15 minutes by default)."""
    return rebucket(Dataset(spark, data_dir).snapshots(), threshold_minutes)


def build_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the two views and three marts from the raw table, and return metrics for each."""
    raw_table = FolderTable(
        spark, Dataset(spark, data_dir).path("raw_arrivals"), schemas.SNAPSHOT
    )
    warehouse = replace(
        jobs.Warehouse.in_folder(spark, create_scratch_folder(spark, "models")),
        raw=raw_table,
    )
    return jobs.build_models(warehouse)


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a warehouse from the lake, quarantining all bad lines; return its check report."""
    warehouse = jobs.Warehouse.in_folder(
        spark, create_scratch_folder(spark, "warehouse")
    )
    jobs.refresh(Dataset(spark, data_dir).lake(), warehouse, max_bad_lines=None)
    return warehouse.report.read()


def warehouse_incremental_refresh(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = DEFAULT_CUTOFFS
) -> DataFrame:
    """Refresh a warehouse incrementally without rereading history; return its check report."""
    folder = create_scratch_folder(spark, "incremental-warehouse")
    warehouse = IncrementalWarehouse(spark, folder, max_bad_lines=None)
    for increment_no, new_files in enumerate(
        Dataset(spark, data_dir).lake().increments(cutoffs), 1
    ):
        warehouse.add(new_files, increment_no)
    warehouse.run_checks()
    return warehouse.report.read()


def responses_to_dashboard(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Process the responses through the topic, lake and warehouse, and return the trend mart."""
    system = ArrivalsSystem(spark, work_dir or create_scratch_folder(spark, "system"))
    system.catch_up(Dataset(spark, data_dir).stream("poll_responses"))
    return system.warehouse.marts["delay_trend"].read()


def refresh_beside_live_stream(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    intervals: TriggerIntervals = SHORT_TRIGGER_INTERVALS,
) -> DataFrame:
    """Run the publisher, lake writer and periodic refresh concurrently, polling the trend mart."""
    system = ArrivalsSystem(spark, work_dir or create_scratch_folder(spark, "system"))
    trend_mart = system.warehouse.marts["delay_trend"]
    responses = Dataset(spark, data_dir).stream("poll_responses")
    with ThreadPoolExecutor(max_workers=1) as pool, system.running(
        responses, intervals
    ) as active_run:
        drain_future = pool.submit(active_run.settle, last=True)
        while wait([drain_future], DASHBOARD_INTERVAL.total_seconds()).not_done:
            log.info("the dashboard shows %d trend rows", trend_mart.read().count())
        drain_future.result()
    return trend_mart.read()


def whole_system_run(
    spark: SparkSession,
    data_dir: str,
    restart_at: datetime = DEFAULT_RESTART_TIME,
    incremental_refresh: bool = True,
) -> DataFrame:
    """Run the system on the existing topic, restart it for later polls and return layer counts."""
    dataset = Dataset(spark, data_dir)
    folder = create_scratch_folder(spark, "system")
    topic = TableTopic(spark, f"{folder}/topic")
    topic.restore(dataset.table("topic_messages"), "existing")
    landing_zone = BatchFolder(spark, f"{folder}/responses", schemas.POLL_RESPONSE)

    is_before_restart = col("polled_at") < restart_at
    counts_by_run = []
    with temporary_database(spark) as database:
        settings = SystemSettings(
            INDUSTRY_THRESHOLD_MINUTES,
            incremental=incremental_refresh,
            database=database,
        )
        for run_no, poll_filter in enumerate(
            [is_before_restart, ~is_before_restart], 1
        ):
            landing_zone.append(
                dataset.table("poll_responses").filter(poll_filter), str(run_no)
            )
            system = ArrivalsSystem(spark, folder, topic, settings)
            system.catch_up(landing_zone.read_stream())
            layer_counts = system.account().select(lit(run_no).alias("run_no"), "*")
            counts_by_run.append(materialize(layer_counts, "account"))
    return union_all(counts_by_run)


def latest_state_upsert(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = DEFAULT_CUTOFFS
) -> DataFrame:
    """Store the latest state, upsert each lake increment, and label each row's merge action."""
    dataset = Dataset(spark, data_dir)
    folder = create_scratch_folder(spark, "latest-state")
    quarantine = BatchFolder(spark, f"{folder}/bad_lines", schemas.BAD_LINE)
    state_table = incremental.create_daily_table(
        spark, f"{folder}/flights", schemas.RECENT_ARRIVALS, retention=None
    )
    state_table.replace(dataset.flights())
    initial_state = state_table.read()
    affected_partitions: set[Period] = set()
    for increment_no, new_files in enumerate(dataset.lake().increments(cutoffs), 1):
        with new_raw_rows(new_files, increment_no, quarantine) as new_snapshots:
            affected_partitions.update(
                incremental.upsert_latest(state_table, stage(new_snapshots))
            )
    return incremental.label_merge_actions(
        initial_state, state_table.read(), affected_partitions
    ).drop(SCHEDULED_DATE_COLUMN)


def marts_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts, rebuild only dates affected by lake data; return the delay distribution."""
    dataset = Dataset(spark, data_dir)
    folder = create_scratch_folder(spark, "marts")
    quarantine = BatchFolder(spark, f"{folder}/bad_lines", schemas.BAD_LINE)
    marts = incremental.IncrementalMarts(spark, folder)
    marts.rebuild(dataset.snapshots())
    with new_raw_rows(dataset.lake(), 1, quarantine) as new_snapshots:
        affected_partitions = marts.absorb(stage(new_snapshots))
    distribution = marts.tables["delay_distribution"].read()
    is_rebuilt = in_periods(SCHEDULED_DATE_COLUMN, affected_partitions)
    return distribution.withColumn("rebuilt", is_rebuilt).drop(SCHEDULED_DATE_COLUMN)
