"""Incrementally update the latest state and marts without deduplicating the full history.

The scheduled arrival is part of the flight key, so a flight's scheduled date never changes. Tables
partitioned by that date can be updated by overwriting only the partitions with new snapshots.
"""

from collections.abc import Callable, Collection
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.types import StructType

from apronlake import schemas
from apronlake.functions.times import utc_date
from apronlake.operators.frames import join_lookup
from apronlake.operators.models import ARRIVALS_MART, MARTS
from apronlake.operators.snapshots import (
    DEDUP_ORDER_COLUMNS,
    latest,
    add_calendar_columns,
)
from apronlake.plans.warehouse import write_marts
from apronlake.schemas import FLIGHT_KEY
from apronlake.session import cached
from apronlake.sources.periods import Period, collect_distinct_periods, in_periods
from apronlake.sources.versions import DEFAULT_RETENTION, VersionedTable

SCHEDULED_DATE_COLUMN = "scheduled_arrival_date"


def create_daily_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    retention: timedelta | None = DEFAULT_RETENTION,
    catalog_name: str | None = None,
) -> VersionedTable:
    """Return a versioned table partitioned by scheduled date, adding that column if missing."""
    if SCHEDULED_DATE_COLUMN not in schema.names:
        schema = schemas.record(*schema, schemas.STAGED[SCHEDULED_DATE_COLUMN])
    return VersionedTable(
        spark, path, schema, SCHEDULED_DATE_COLUMN, retention, catalog_name
    )


def merge_into(
    table: VersionedTable,
    updates: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    on_change: Callable[[DataFrame, list[Period]], None] | None = None,
) -> list[Period]:
    """Merge ``updates`` into a table with ``merge_fn``; overwrite and return changed partitions.

    If ``merge_fn`` is insensitive to row order and duplicates, merges are idempotent and can be
    applied in any order. ``updates`` is evaluated twice.

    ``on_change`` receives the new contents of the changed partitions before they are written, so
    a retry that finds no changes has no pending downstream updates either.
    """
    updates = updates.select(*table.schema.names)
    partition_column = table.period_column
    existing = table.read_periods(
        collect_distinct_periods(updates, partition_column) if table.periods() else []
    )
    with cached(
        merge_fn(existing.unionByName(updates)).select(*table.schema.names)
    ) as merged:
        if changed_partitions := collect_distinct_periods(
            merged.subtract(existing), partition_column
        ):
            partition_rows = merged.filter(
                in_periods(partition_column, changed_partitions)
            )
            if on_change:
                on_change(partition_rows, changed_partitions)
            table.replace_periods(partition_rows)
    return changed_partitions


def upsert_latest(state_table: VersionedTable, staged: DataFrame) -> list[Period]:
    """Upsert ``staged`` into the state table, keeping the latest snapshot per flight."""
    return merge_into(state_table, staged, latest)


def label_merge_actions(
    before: DataFrame, after: DataFrame, affected_dates: Collection[Period]
) -> DataFrame:
    """Label each flight in a latest-state table as ``inserted``, ``updated`` or ``unchanged``.

    Only ``affected_dates`` are compared, since no other partitions can differ between versions.
    """
    is_affected = in_periods(SCHEDULED_DATE_COLUMN, affected_dates)
    state = struct(*DEDUP_ORDER_COLUMNS)
    previous_state = before.filter(is_affected).select(
        *FLIGHT_KEY, state.alias("former")
    )
    action = (
        when(col("former").isNull(), "inserted")
        .when(col("former") != state, "updated")
        .otherwise("unchanged")
    )
    joined = join_lookup(after.filter(is_affected), previous_state, FLIGHT_KEY, "left")
    return joined.select(*after.columns, action.alias("merge_action")).unionByName(
        after.filter(~is_affected).withColumn("merge_action", lit("unchanged"))
    )


class IncrementalMarts:
    """The three marts stored under a folder, partitioned and refreshed by scheduled date.

    If ``database`` is set, the marts are also registered in the catalog for SQL clients.
    """

    def __init__(self, spark: SparkSession, folder: str, database: str | None = None):
        def create_table(name: str, schema: StructType) -> VersionedTable:
            qualified_name = database and f"{database}.{name}"
            return create_daily_table(
                spark, f"{folder}/{name}", schema, catalog_name=qualified_name
            )

        self._spark = spark
        self.tables = {
            name: create_table(name, mart.schema) for name, mart in MARTS.items()
        }

    def rebuild(self, staged: DataFrame) -> None:
        """Rebuild all partitions from the full snapshot history."""

        def write_mart(name: str, df: DataFrame) -> DataFrame:
            self.tables[name].replace(_add_scheduled_date(df))
            return self.tables[name].read()

        write_marts(latest(staged), write_mart)

    def absorb(self, staged: DataFrame) -> list[Period]:
        """Rebuild the partitions affected by new snapshots and return their dates.

        The arrivals mart holds the latest state, so it is read instead of those dates' history.
        Rerunning after a partial failure gives the same result, whichever marts were written.
        """
        affected_dates = collect_distinct_periods(staged, SCHEDULED_DATE_COLUMN)

        def write_mart(name: str, df: DataFrame) -> DataFrame:
            self.tables[name].replace_periods(_add_scheduled_date(df))
            return self.tables[name].read_periods(affected_dates)

        if affected_dates:
            existing = add_calendar_columns(
                self.tables[ARRIVALS_MART].read_periods(affected_dates)
            )
            write_marts(latest(existing.unionByName(staged)), write_mart)
        return affected_dates


def _add_scheduled_date(df: DataFrame) -> DataFrame:
    return df.withColumn(SCHEDULED_DATE_COLUMN, utc_date("scheduled_arrival_utc"))
