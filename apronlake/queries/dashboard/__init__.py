"""Queries for the dashboard's three marts and its tiles."""

from pyspark.sql import DataFrame, SparkSession

from apronlake.operators import marts
from apronlake.operators.models import MARTS
from apronlake.sources.dataset import Dataset
from apronlake.sources.scratch import create_scratch_folder
from apronlake.sources.versions import VersionedTable


def _read_published_mart(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    mart = MARTS[name]
    table = VersionedTable(spark, create_scratch_folder(spark, name), mart.schema)
    table.replace(mart.build(Dataset(spark, data_dir).flights()))
    return table.read()


def recent_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the arrivals mart: the current status and delay of every flight."""
    return _read_published_mart(spark, data_dir, "recent_arrivals")


def delay_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the distribution mart: flight and delay metrics by scheduled time and origin."""
    return _read_published_mart(spark, data_dir, "delay_distribution")


def delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the trend mart: flight and delay metrics by scheduled time."""
    return _read_published_mart(spark, data_dir, "delay_trend")


def delayed_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the arrivals that are currently delayed."""
    return marts.delayed_arrivals(Dataset(spark, data_dir).flights())


def delay_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate flight and delay metrics by origin airport."""
    return marts.delay_by_origin(Dataset(spark, data_dir).flights())


def top_delay_origins(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Return the origin airports with the highest mean delay."""
    return marts.top_delay_origins(Dataset(spark, data_dir).flights(), top_n)


def delay_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate flight and delay metrics by scheduled date and hour."""
    return marts.delay_by_hour(Dataset(spark, data_dir).flights())


def delay_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate flight and delay metrics by scheduled date."""
    return marts.delay_by_day(Dataset(spark, data_dir).flights())
