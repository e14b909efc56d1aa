"""Helpers for finding and filtering the daily or hourly partitions affected by new data."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, lpad

from apronlake.functions.times import utc_date, utc_hour

# An ISO-formatted date or hour, or None for rows without a timestamp.
Period = str | None

_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def format_utc_hour(timestamp: Column | str) -> Column:
    """Format a timestamp as its UTC hour, such as ``2026-03-01T09``."""
    return concat(utc_date(timestamp), lit("T"), lpad(utc_hour(timestamp), 2, "0"))


def collect_distinct_periods(df: DataFrame, column: str) -> list[Period]:
    """Collect a column's distinct periods. Result size is bounded by time range, not row count."""
    periods_df = df.select(column).distinct().select(col(column).cast("string"))
    return sorted((period for (period,) in periods_df.collect()), key=str)


def in_periods(column: str, periods: Collection[Period]) -> Column:
    """Build a predicate matching ``periods`` that is never null and allows partition pruning."""
    value = col(column)
    is_match = value.isin([period for period in periods if period is not None])
    return (
        value.isNull() | is_match if None in periods else value.isNotNull() & is_match
    )


def format_partition_folder(column: str, period: Period) -> str:
    """Return the Hive-style partition folder name that Spark writes for a period."""
    return f"{column}={period or _HIVE_DEFAULT_PARTITION}"


def parse_partition_folder(folder_name: str) -> Period:
    """Parse the period from a partition folder name."""
    _, period = folder_name.split("=")
    return None if period == _HIVE_DEFAULT_PARTITION else period
