"""Incremental warehouse refresh, whose cost scales with new data rather than total size.

A full refresh parses the entire lake and deduplicates all history, so it overruns its schedule as
the lake grows. The incremental refresh produces the same raw rows, marts and check report.
"""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from apronlake import schemas
from apronlake.operators.checks import build_check_report, compute_check_counts
from apronlake.operators.models import ARRIVALS_MART, LATEST_VIEW, MARTS, STAGING_VIEW
from apronlake.operators.snapshots import (
    calendar_sql,
    stage,
    stage_sql,
    add_calendar_columns,
)
from apronlake.plans.incremental import SCHEDULED_DATE_COLUMN, IncrementalMarts
from apronlake.plans.raw_load import RAW_TABLE_NAME, new_raw_rows, raw_table
from apronlake.plans.warehouse import (
    register_catalog_views,
    register_temp_views,
    write_check_report,
)
from apronlake.schemas import DATE, LONG, STRING, record
from apronlake.sources.batches import BatchFolder
from apronlake.sources.catalog import ExternalTable, publish_view
from apronlake.sources.files import Location
from apronlake.sources.lakes import Lake
from apronlake.sources.periods import Period, in_periods
from apronlake.sources.versions import POINTER_FOLDER, VersionedTable

log = logging.getLogger(__name__)

DAILY_CHECK_COUNTS_SCHEMA = record(
    model=STRING,
    column_name=STRING,
    check_name=STRING,
    offence=STRING,
    row_count=LONG,
    delayed_flights=LONG,
    day=DATE,
)


class IncrementalWarehouse:
    """The raw table, marts and check report under a folder, updated from new lake files.

    If ``database`` is set, these tables and both views are registered there for SQL clients.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_bad_lines: int | None = 0,
        database: str | None = None,
    ):
        if Location(spark, f"{folder}/bad_lines/{POINTER_FOLDER}").exists():
            raise ValueError(
                f"{folder} is laid out for the full refresh; choose a new folder"
            )
        self.folder = folder
        self.raw = raw_table(spark, f"{folder}/{RAW_TABLE_NAME}")
        self.bad_lines = BatchFolder(spark, f"{folder}/bad_lines", schemas.BAD_LINE)
        self.marts = IncrementalMarts(spark, folder, database)
        self.report = VersionedTable(
            spark,
            f"{folder}/check_report",
            schemas.CHECK_REPORT,
            catalog_name=database and f"{database}.check_report",
        )
        self._tallies = VersionedTable(
            spark, f"{folder}/check_tallies", DAILY_CHECK_COUNTS_SCHEMA
        )
        self._max_bad_lines = max_bad_lines
        self._spark, self._database = spark, database
        self._batches = database and self._list_in(database)

    def add(self, new_files: Lake, increment: int | str) -> None:
        """Append new files to the raw table and rebuild the affected mart partitions.

        Exceeding the bad line limit raises ``TooManyBadLinesError`` and leaves models unchanged.
        Rerunning an increment is idempotent, even after a partial failure.
        """
        with new_raw_rows(
            new_files, increment, self.bad_lines, self._max_bad_lines
        ) as new_rows:
            ingested_dates = self.raw.append(new_rows, str(increment))
            if self._batches:
                self._batches.add_batch(ingested_dates, str(increment))
            scheduled_dates = self.marts.absorb(stage(new_rows))
        self._recount(ingested_dates, scheduled_dates)
        log.info(
            "increment %s rebuilt %d dates of the marts",
            increment,
            len(scheduled_dates),
        )

    def run_checks(self) -> bool:
        """Write the check report for the full history and return whether all checks passed."""
        return write_check_report(build_check_report(self._tallies.read()), self.report)

    def publish_views(self) -> dict[str, DataFrame]:
        """Register both views, persistent if a database is set, and return them keyed by name.

        The latest state is materialized, so reading its view requires no deduplication.
        """
        if self._database is None:
            flights = add_calendar_columns(self.marts.tables[ARRIVALS_MART].read())
            return register_temp_views(
                {STAGING_VIEW: stage(self.raw.read()), LATEST_VIEW: flights}
            )
        views = {
            STAGING_VIEW: stage_sql(f"{self._database}.{RAW_TABLE_NAME}"),
            LATEST_VIEW: calendar_sql(f"{self._database}.{ARRIVALS_MART}"),
        }
        return register_catalog_views(self._spark, self._database, views)

    def read_marts(self) -> dict[str, DataFrame]:
        return {
            name: self.marts.tables[name].read().select(*mart.schema.names)
            for name, mart in MARTS.items()
        }

    def _list_in(self, database: str) -> ExternalTable:
        """Register existing data in the catalog, with a view hiding the raw batch partitions."""
        folder = Location(self._spark, self.raw.location)
        folder.make_folder()
        name = f"{database}.{RAW_TABLE_NAME}"
        schema = record(*self.raw.schema, batch=STRING)
        batch_table = ExternalTable(
            self._spark, f"{name}_batches", schema, self.raw.period_column
        )
        batch_table.publish_batches(folder.uri())
        for mart in self.marts.tables.values():
            mart.publish()
        publish_view(
            self._spark, name, f"SELECT * EXCEPT (batch) FROM {batch_table.name}"
        )
        self.publish_views()
        return batch_table

    def _recount(
        self, ingested_dates: Collection[Period], scheduled_dates: Collection[Period]
    ) -> None:
        """Recompute the data quality check counts for the changed raw and mart partitions."""
        marts = {
            name: table.read_periods(scheduled_dates).withColumn(
                "day", col(SCHEDULED_DATE_COLUMN)
            )
            for name, table in self.marts.tables.items()
        }
        staged = stage(self.raw.read_periods(ingested_dates)).withColumn(
            "day", col("ingested_date")
        )
        changed_models = {
            STAGING_VIEW: staged,
            LATEST_VIEW: marts[ARRIVALS_MART],
            **marts,
        }
        is_stale = when(
            col("model") == STAGING_VIEW, in_periods("day", ingested_dates)
        ).otherwise(in_periods("day", scheduled_dates))
        unchanged_counts = self._tallies.read().filter(~is_stale)
        new_counts = compute_check_counts(changed_models, per=["day"])
        self._tallies.replace(
            unchanged_counts.unionByName(new_counts).hint("rebalance")
        )
