"""Queries on the lake and on the raw table that is loaded from it."""

import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from apronlake.analytics import delivery_audits
from apronlake.operators.lake_lines import validate_lines, is_valid_line
from apronlake.plans.backfills import migrate_to_iata, backfill_raw_table
from apronlake.plans.compaction import compact_lake
from apronlake.plans.lake_repair import repair_lake
from apronlake.plans.raw_load import IncrementalLoad, TooManyBadLinesError, reload_raw
from apronlake.plans.warehouse import Warehouse
from apronlake.queries.topic import topic_snapshots
from apronlake.schemas import BAD_LINE, REJECTED_MESSAGE
from apronlake.sources.dataset import Dataset
from apronlake.sources.lakes import DatePartitionedLake, FolderLake
from apronlake.sources.scratch import create_scratch_folder
from apronlake.sources.tables import FolderTable

log = logging.getLogger(__name__)

# Commit timestamps at which the incremental jobs split the lake into increments.
DEFAULT_CUTOFFS = (datetime(2026, 3, 31, tzinfo=UTC), datetime(2026, 4, 4, tzinfo=UTC))


def _read_valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_lines(Dataset(spark, data_dir).lake().lines()).filter(
        is_valid_line()
    )


def raw_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the raw table from the committed lake files, quarantining all bad lines."""
    warehouse = Warehouse.in_folder(spark, create_scratch_folder(spark, "warehouse"))
    lake = Dataset(spark, data_dir).lake()
    reload_raw(lake, warehouse.raw, warehouse.bad_lines, max_bad_lines=None)
    return warehouse.raw.read()


def strict_load_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt a strict reload of a copy of the raw table and return any bad lines that fail it."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.in_folder(spark, create_scratch_folder(spark, "warehouse"))
    backfill_raw_table(dataset.table("raw_arrivals"), warehouse.raw)
    try:
        reload_raw(dataset.lake(), warehouse.raw, warehouse.bad_lines)
    except TooManyBadLinesError as error:
        log.warning("load failed, and the raw table is unchanged: %s", error)
    return warehouse.bad_lines.read().withColumns(
        {"file_id": col("file_id").cast("long"), "line_no": col("line_no").cast("int")}
    )


def raw_incremental_load(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = DEFAULT_CUTOFFS
) -> DataFrame:
    """Load the lake incrementally, overwriting only affected dates, and return a daily summary."""
    load = IncrementalLoad.in_folder(
        spark, create_scratch_folder(spark, "incremental-load")
    )
    for increment_no, new_files in enumerate(
        Dataset(spark, data_dir).lake().increments(cutoffs), 1
    ):
        load.add(new_files, increment_no)
    return load.summary().withColumnRenamed("last_increment", "last_round")


def add_iata_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the raw table with origin and airline IATA codes."""
    dataset = Dataset(spark, data_dir)
    migrated_table = migrate_to_iata(
        dataset.table("raw_arrivals"),
        dataset.table("airports"),
        dataset.table("airlines"),
        create_scratch_folder(spark, "raw-with-iata"),
    )
    return migrated_table.read().drop("ingested_date")


def lake_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the lake's small files into a date-partitioned copy and summarise each partition."""
    folder = create_scratch_folder(spark, "compaction")
    return compact_lake(
        Dataset(spark, data_dir).lake(),
        DatePartitionedLake(spark, f"{folder}/lake"),
        FolderTable(spark, f"{folder}/bad_lines", BAD_LINE),
    )


def lake_repair_from_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing snapshots from the topic into a copy of the lake and list their flights."""
    dataset = Dataset(spark, data_dir)
    folder = create_scratch_folder(spark, "repair")
    lake = FolderLake(spark, f"{folder}/lake")
    dataset.lake().copy_to(lake)
    return repair_lake(
        dataset.table("topic_messages"),
        lake,
        Warehouse.in_folder(spark, f"{folder}/warehouse"),
        FolderTable(spark, f"{folder}/unusable_messages", REJECTED_MESSAGE),
    )


def lake_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report snapshot latency from poll to lake commit, by hour."""
    return delivery_audits.lake_freshness(_read_valid_lines(spark, data_dir))


def stranded_lake_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid lines that exist only in uncommitted files and would be lost in a cleanup."""
    lake = Dataset(spark, data_dir).lake()
    return delivery_audits.find_uncommitted_lines(
        lake.uncommitted_lines(), lake.lines()
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report snapshots lost or duplicated between the topic, lake and raw table, by day."""
    return delivery_audits.layer_reconciliation(
        topic_snapshots(spark, data_dir),
        _read_valid_lines(spark, data_dir),
        Dataset(spark, data_dir).table("raw_arrivals"),
    )
