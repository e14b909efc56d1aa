"""Queries that stream all available topic messages into a live table and return its contents."""

from pyspark.sql import DataFrame, SparkSession

from apronlake.sources.dataset import Dataset
from apronlake.sources.scratch import create_scratch_folder
from apronlake.streaming import live_tables
from apronlake.streaming.disruptions import LiveDisruptions
from apronlake.streaming.runs import AVAILABLE_NOW, finish
from apronlake.streaming.topic_health import TopicHealthMonitor


def _catch_up_and_read(
    table: live_tables.LiveTable | TopicHealthMonitor, dataset: Dataset
) -> DataFrame:
    finish(table.start(dataset.stream("topic_messages"), AVAILABLE_NOW))
    return table.read()


def stream_latest_state(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain the latest state of each arrival directly from the topic."""
    table = live_tables.LiveArrivals(
        spark, work_dir or create_scratch_folder(spark, "arrivals")
    )
    return _catch_up_and_read(table, Dataset(spark, data_dir))


def stream_unique_snapshots(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate the topic's snapshots, dropping resent and replayed copies."""
    table = live_tables.SnapshotDeduplicator(
        spark, work_dir or create_scratch_folder(spark, "unique")
    )
    return _catch_up_and_read(table, Dataset(spark, data_dir))


def stream_hourly_trend(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain the hourly delay trend, updating it whenever a flight is revised."""
    table = live_tables.LiveHourlyTrend(
        spark, work_dir or create_scratch_folder(spark, "trend")
    )
    return _catch_up_and_read(table, Dataset(spark, data_dir))


def stream_delay_alerts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return one alert per flight whose delay exceeded 15 minutes, and whether it is active."""
    table = live_tables.LiveDelayAlerts(
        spark, work_dir or create_scratch_folder(spark, "alerts")
    )
    return _catch_up_and_read(table, Dataset(spark, data_dir))


def stream_topic_health(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report topic volume, rejects, late snapshots and failed checks per five-minute window."""
    table = TopicHealthMonitor(
        spark, work_dir or create_scratch_folder(spark, "health")
    )
    return _catch_up_and_read(table, Dataset(spark, data_dir))


def stream_disruption_sessions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Group each origin's delayed snapshots into disruption sessions."""
    table = LiveDisruptions(
        spark, work_dir or create_scratch_folder(spark, "disruptions")
    )
    return _catch_up_and_read(table, Dataset(spark, data_dir))


def stream_country_delay_windows(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count flights reported delayed per country in one-hour windows sliding every 15 minutes."""
    dataset = Dataset(spark, data_dir)
    folder = work_dir or create_scratch_folder(spark, "countries")
    return _catch_up_and_read(
        live_tables.LiveCountryWindows(spark, folder, dataset.table("airports")),
        dataset,
    )
