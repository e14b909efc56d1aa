"""Staging transformations and deduplication of snapshots to the latest state per flight.

Transformations are SQL expressions so that DataFrames and catalog views share one definition.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from apronlake import schemas
from apronlake.functions.delays import delay_bucket
from apronlake.functions.text import trim_white_space_sql
from apronlake.operators.frames import (
    first_row_per_group,
    row_number_sql,
    filter_not_null,
)
from apronlake.schemas import FLIGHT_KEY, SNAPSHOT_KEY

CLEANING_EXPRS = {
    "flight_number": trim_white_space_sql("flight_number"),
    "status": "lower(status)",
    "status_bucket": "lower(status_bucket)",
    "delay_minutes": "if(abs(delay_minutes) < double('Infinity'), double(delay_minutes), NULL)",
}

# Derived from epoch seconds because to_date and hour depend on the reader's session time zone.
CALENDAR_EXPRS = {
    "ingested_date": "date_from_unix_date(floor(unix_seconds(ingested_at) / 86400))",
    "scheduled_arrival_date": (
        "date_from_unix_date(floor(unix_seconds(scheduled_arrival_utc) / 86400))"
    ),
    "scheduled_arrival_hour": "pmod(floor(unix_seconds(scheduled_arrival_utc) / 3600), 24)",
}

# Deduplication sorts a flight's snapshots by these columns (descending, nulls last) and keeps
# the first. Including every non-key column makes the result independent of input order.
DEDUP_ORDER_COLUMNS = (
    "ingested_at",
    "status",
    "status_bucket",
    "airline_name",
    "airline_icao",
    "origin_name",
    "origin_icao",
    "revised_arrival_utc",
    "delay_minutes",
)


def clean_snapshots(snapshots: DataFrame) -> DataFrame:
    """Trim the flight number, lowercase status and bucket, and set non-finite delays to null."""
    return snapshots.withColumns(
        {name: F.expr(expr) for name, expr in CLEANING_EXPRS.items()}
    )


def add_calendar_columns(snapshots: DataFrame) -> DataFrame:
    """Select the event columns plus the ingestion date and scheduled date and hour, in UTC."""
    return snapshots.selectExpr(*_staging_select_exprs(CALENDAR_EXPRS))


def calendar_sql(table: str) -> str:
    """Return the SQL equivalent of ``add_calendar_columns`` for ``table``."""
    return f"SELECT {', '.join(_staging_select_exprs(CALENDAR_EXPRS))} FROM {table}"


def stage(raw: DataFrame) -> DataFrame:
    """Clean raw snapshots and add calendar columns. No rows are dropped."""
    return raw.selectExpr(*_staging_select_exprs(CLEANING_EXPRS | CALENDAR_EXPRS))


def stage_sql(raw_table: str) -> str:
    """Return the SQL equivalent of ``stage`` for ``raw_table``."""
    return f"SELECT {', '.join(_staging_select_exprs(CLEANING_EXPRS | CALENDAR_EXPRS))} FROM {raw_table}"


def _staging_select_exprs(exprs: dict[str, str]) -> list[str]:
    return [
        f"{exprs[name]} AS {name}" if name in exprs else name
        for name in schemas.STAGED.names
    ]


def latest_first_order(keys: Sequence[str]) -> list[str]:
    """Return descending sort expressions for ``DEDUP_ORDER_COLUMNS``, excluding ``keys``."""
    return [
        f"{name} DESC NULLS LAST" for name in DEDUP_ORDER_COLUMNS if name not in keys
    ]


def get_latest_per_key(snapshots: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the full row of the latest snapshot per key, grouping null keys like any other."""
    return first_row_per_group(snapshots, keys, latest_first_order(keys))


def latest(staged: DataFrame) -> DataFrame:
    """Return the latest snapshot per flight, regardless of late or duplicate delivery.

    Calendar columns are recomputed afterwards to keep them out of the shuffle.
    """
    return add_calendar_columns(get_latest_per_key(staged, FLIGHT_KEY))


def latest_sql(staging_view: str) -> str:
    """Return the SQL equivalent of ``latest`` for ``staging_view``."""
    rank = row_number_sql(FLIGHT_KEY, latest_first_order(FLIGHT_KEY))
    ranked = f"SELECT *, {rank} AS _rank FROM {staging_view}"
    return f"SELECT {', '.join(_staging_select_exprs(CALENDAR_EXPRS))} FROM ({ranked}) WHERE _rank = 1"


def observations(staged: DataFrame) -> DataFrame:
    """Deduplicate to one snapshot per flight and poll, dropping rows with a null key column."""
    return get_latest_per_key(filter_not_null(staged, *SNAPSHOT_KEY), SNAPSHOT_KEY)


def rebucket(staged: DataFrame, threshold_minutes: float) -> DataFrame:
    """Recompute each snapshot's bucket with a new threshold and compare it to the stored one."""
    new_bucket = delay_bucket(col("delay_minutes"), threshold_minutes)
    return staged.select(
        *SNAPSHOT_KEY,
        "delay_minutes",
        col("status_bucket").alias("stored_bucket"),
        new_bucket.alias("status_bucket"),
        (~new_bucket.eqNullSafe(col("status_bucket"))).alias("changed"),
    )
