"""Queries that track flight history across polls and days."""

from pyspark.sql import DataFrame, SparkSession

from apronlake.analytics import histories, reschedules
from apronlake.sources.dataset import Dataset


def arrivals_board_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point-in-time state of the arrivals table for each past hour."""
    return histories.build_hourly_boards(Dataset(spark, data_dir).snapshots())


def flight_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each version of a flight's state with its validity interval (SCD Type 2)."""
    return histories.build_state_history(Dataset(spark, data_dir).snapshots())


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flight status transitions between consecutive polls."""
    return histories.status_transitions(Dataset(spark, data_dir).snapshots())


def estimate_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error of pre-landing delay estimates against the final delay."""
    return histories.estimate_accuracy(Dataset(spark, data_dir).snapshots())


def unfinished_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overdue flights without a final status, whose stale delay still feeds the marts."""
    return histories.unfinished_flights(Dataset(spark, data_dir).snapshots())


def flight_delay_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flight numbers with three or more consecutive delays."""
    return histories.find_delay_streaks(Dataset(spark, data_dir).flights())


def rescheduled_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve rescheduled flights to their final schedule."""
    return reschedules.rescheduled_flights(Dataset(spark, data_dir).snapshots())
