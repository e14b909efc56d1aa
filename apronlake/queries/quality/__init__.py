"""Data quality checks, their failing rows, and detailed audits of the raw table."""

from pyspark.sql import DataFrame, SparkSession

from apronlake.analytics import data_audits
from apronlake.operators import checks
from apronlake.operators.models import define_models
from apronlake.schemas import FLIGHT_KEY
from apronlake.sources.dataset import Dataset


def _load_models(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return define_models(Dataset(spark, data_dir).table("raw_arrivals"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of the eight data quality checks on the five models."""
    return checks.check_report(_load_models(spark, data_dir)).drop(
        "model_rows", "delayed_flights"
    )


def not_null_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that fail each not-null check, with their identifying columns."""
    id_columns = [
        *FLIGHT_KEY,
        "origin_icao",
        "origin_name",
        "ingested_at",
        "total_flights",
    ]
    failures = checks.not_null_failures(_load_models(spark, data_dir))
    return failures.select("model", "column_name", *id_columns)


def accepted_values_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count snapshots for each status bucket that fails the accepted-values check."""
    failures = checks.BUCKET_CHECK.failures(Dataset(spark, data_dir).snapshots())
    return failures.withColumnRenamed("count", "snapshots")


def snapshot_key_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate snapshot keys, distinguishing harmless duplicates from conflicts."""
    return data_audits.snapshot_key_repeats(Dataset(spark, data_dir).snapshots())


def business_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count snapshots per day that violate delay, bucket or status rules, or use unknown codes."""
    dataset = Dataset(spark, data_dir)
    return data_audits.business_rule_audit(
        dataset.snapshots(), dataset.table("airports"), dataset.table("airlines")
    )
