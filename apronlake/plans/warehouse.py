"""The warehouse and its full refresh: reload the raw table, publish models, run quality checks."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from apronlake import schemas
from apronlake.operators.checks import all_passed, check_report
from apronlake.operators.models import (
    ARRIVALS_MART,
    LATEST_VIEW,
    MARTS,
    STAGING_VIEW,
    define_views,
    summarize_models,
)
from apronlake.operators.snapshots import latest_sql, stage_sql, add_calendar_columns
from apronlake.plans.raw_load import RAW_CLUSTER_COLUMNS, RAW_TABLE_NAME, reload_raw
from apronlake.session import run_concurrently
from apronlake.sources.catalog import publish_view
from apronlake.sources.lakes import Lake
from apronlake.sources.scratch import checkpoint
from apronlake.sources.tables import Table
from apronlake.sources.versions import VersionedTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Warehouse:
    """The tables for one airport, optionally registered in a catalog ``database``.

    All tables are versioned, so tables and views stay readable during a refresh.
    """

    spark: SparkSession
    raw: Table
    bad_lines: Table
    marts: Mapping[str, Table]
    report: Table
    database: str | None = None
    raw_name: str = RAW_TABLE_NAME

    @classmethod
    def in_folder(
        cls,
        spark: SparkSession,
        folder: str,
        raw_name: str = RAW_TABLE_NAME,
        database: str | None = None,
    ) -> "Warehouse":
        """Create a warehouse in ``folder``, optionally registered in an existing ``database``."""

        def create_table(name: str, schema: StructType, **layout) -> Table:
            qualified_name = database and f"{database}.{name}"
            return VersionedTable(
                spark, f"{folder}/{name}", schema, catalog_name=qualified_name, **layout
            )

        raw = create_table(
            raw_name,
            schemas.RAW_TABLE,
            period_column="ingested_date",
            cluster_by=RAW_CLUSTER_COLUMNS,
        )
        bad_lines = create_table("bad_lines", schemas.BAD_LINE)
        marts = {name: create_table(name, mart.schema) for name, mart in MARTS.items()}
        report = create_table("check_report", schemas.CHECK_REPORT)
        return cls(spark, raw, bad_lines, marts, report, database, raw_name)

    @classmethod
    def in_database(
        cls, spark: SparkSession, database: str, raw_name: str = RAW_TABLE_NAME
    ) -> "Warehouse":
        """Create a warehouse in an existing catalog database, using its storage location."""
        folder = spark.catalog.getDatabase(database).locationUri
        return cls.in_folder(spark, folder, raw_name, database)

    def publish_views(self) -> dict[str, DataFrame]:
        """Register the staging and latest-state views and return them keyed by name.

        With a database, they persist and reflect raw table updates. Otherwise they are temp views.
        """
        if self.database is None:
            return register_temp_views(define_views(self.raw.read()))
        return register_catalog_views(
            self.spark,
            self.database,
            {
                STAGING_VIEW: stage_sql(f"{self.database}.{self.raw_name}"),
                LATEST_VIEW: latest_sql(f"{self.database}.{STAGING_VIEW}"),
            },
        )

    def read_marts(self) -> dict[str, DataFrame]:
        return {name: table.read() for name, table in self.marts.items()}


def register_temp_views(views: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Register DataFrames as session-scoped temp views and return them keyed by name."""
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return {name: view.sparkSession.table(name) for name, view in views.items()}


def register_catalog_views(
    spark: SparkSession, database: str, queries: Mapping[str, str]
) -> dict[str, DataFrame]:
    """Register queries as persistent views in ``database`` and return them keyed by name."""
    return {
        name: publish_view(spark, f"{database}.{name}", sql)
        for name, sql in queries.items()
    }


def build_models(warehouse: Warehouse) -> DataFrame:
    """Publish both views, overwrite the three marts and return control totals for each model."""
    return checkpoint(summarize_models(_publish_models(warehouse)))


def run_checks(warehouse: Warehouse) -> bool:
    """Run checks, write the report and return whether all passed. Failures cause no rollback."""
    models = define_views(warehouse.raw.read()) | warehouse.read_marts()
    return write_check_report(check_report(models), warehouse.report)


def refresh(lake: Lake, warehouse: Warehouse, max_bad_lines: int | None = 0) -> bool:
    """Fully refresh the warehouse from the lake and return whether all checks passed.

    A failed step raises and skips the remaining steps. Checks run after publishing, so they do
    not block it. Every step overwrites its output, so a rerun recovers from a failure at any
    point. History is deduplicated once for both the marts and the checks.
    """
    reload_raw(lake, warehouse.raw, warehouse.bad_lines, max_bad_lines)
    return write_check_report(
        check_report(_publish_models(warehouse)), warehouse.report
    )


def write_check_report(report: DataFrame, table: Table) -> bool:
    """Overwrite the stored check report and return whether all checks passed."""
    table.replace(report)
    passed = all_passed(table.read())
    if not passed:
        log.warning("data checks failed; see %s", table.location)
    return passed


def _publish_models(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Publish and return all views and marts, with the latest state read back from storage."""
    views = warehouse.publish_views()

    def write_mart(name: str, df: DataFrame) -> DataFrame:
        warehouse.marts[name].replace(df)
        return warehouse.marts[name].read()

    written_models = write_marts(views[LATEST_VIEW], write_mart)
    log.info("published %s", ", ".join(MARTS))
    return views | written_models


def write_marts(
    flights: DataFrame, write_mart: Callable[[str, DataFrame], DataFrame]
) -> dict[str, DataFrame]:
    """Build each mart and pass it to ``write_mart``, which writes it and returns the stored data.

    The arrivals mart holds the full latest state, so it is written first and feeds the others.
    History is thus deduplicated once, without caching. Returns the marts and the stored state.
    """
    written_marts = {}

    def build_and_write(name: str, latest_state: DataFrame) -> None:
        written_marts[name] = write_mart(name, MARTS[name].build(latest_state))

    build_and_write(ARRIVALS_MART, flights)
    latest_state = add_calendar_columns(written_marts[ARRIVALS_MART])
    remaining_tasks = (
        partial(build_and_write, name, latest_state)
        for name in MARTS
        if name != ARRIVALS_MART
    )
    run_concurrently(flights.sparkSession, *remaining_tasks)
    return {LATEST_VIEW: latest_state, **{name: written_marts[name] for name in MARTS}}
