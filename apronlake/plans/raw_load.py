"""Full and incremental loads of the typed raw table from the lake."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lower, when
from pyspark.sql.types import StructType

from apronlake import schemas
from apronlake.operators.frames import join_lookup
from apronlake.operators.lake_lines import (
    validate_lines,
    is_invalid_line,
    is_valid_line,
    to_raw_rows,
)
from apronlake.session import cached, run_concurrently
from apronlake.sources.batches import BatchFolder
from apronlake.sources.lakes import DatePartitionedLake, Lake
from apronlake.sources.periods import Period, collect_distinct_periods
from apronlake.sources.scratch import materialized
from apronlake.sources.tables import FolderTable, Table

log = logging.getLogger(__name__)

RAW_TABLE_NAME = "raw_arrivals"

# Within each date partition, rows are sorted by the columns that dashboards filter on.
RAW_CLUSTER_COLUMNS = ("origin_icao", "status_bucket")


class TooManyBadLinesError(Exception):
    """The lake has more bad lines than allowed. The raw table is left unchanged."""

    def __init__(self, bad_lines: int, max_bad_lines: int, quarantine: str):
        super().__init__(
            f"bad lake lines: {bad_lines}, allowed: {max_bad_lines}; see {quarantine}"
        )
        self.bad_lines = bad_lines


def raw_table(
    spark: SparkSession, location: str, schema: StructType = schemas.RAW_TABLE
) -> FolderTable:
    """Return an unversioned, clustered table of snapshots, partitioned by ingestion date."""
    return FolderTable(spark, location, schema, "ingested_date", RAW_CLUSTER_COLUMNS)


def bad_lines(lake: Lake, validated: DataFrame) -> DataFrame:
    """Build quarantine records for lines that failed validation."""
    return build_quarantine_records(
        lake, validated, when(is_invalid_line(), col("verdict"))
    )


def build_quarantine_records(
    lake: Lake, validated: DataFrame, reason: Column
) -> DataFrame:
    """Build quarantine records for lines with a non-null ``reason``."""
    return lake.number_lines(validated.filter(reason.isNotNull()), validated).select(
        col("file_id").cast("string"),
        col("line_no").cast("long"),
        reason.alias("reason"),
        "bad_field",
        "line_text",
    )


def validate_for_load(lake: Lake) -> DataFrame:
    """Validate a lake's lines, keeping raw text only for bad lines to halve the result size."""
    return validate_lines(lake.lines()).withColumn(
        "line_text", when(is_invalid_line(), col("line_text"))
    )


def reload_raw(
    lake: Lake, raw: Table, quarantine: Table, max_bad_lines: int | None = 0
) -> int:
    """Overwrite ``raw`` with all valid lines in the lake and return the bad line count.

    The lake is the source of truth and deduplication happens downstream, so reruns add no rows.
    All lines are validated and bad lines written to ``quarantine`` before the table is modified.
    Exceeding ``max_bad_lines`` raises ``TooManyBadLinesError``; None disables the limit.
    The lake is parsed once and materialized to shared storage, so executors need not cache it.
    """
    with materialized(validate_for_load(lake), "checked-lines") as validated:
        bad_line_count = validated.filter(is_invalid_line()).count()
        bad_records = bad_lines(lake, validated)
        # Computing line numbers requires a full scan, so skip it when there are no bad lines.
        quarantine.replace(bad_records if bad_line_count else bad_records.limit(0))
        _enforce_bad_line_limit(bad_line_count, max_bad_lines, quarantine.location)
        raw.replace(validated.filter(is_valid_line()))
    log.info("reloaded %s; bad lines set aside: %d", raw.location, bad_line_count)
    return bad_line_count


@contextmanager
def new_raw_rows(
    new_files: Lake,
    increment: int | str,
    quarantine: BatchFolder,
    max_bad_lines: int | None = None,
) -> Iterator[DataFrame]:
    """Yield the valid lines of new lake files as typed rows, cached for the ``with`` block.

    Bad lines are quarantined first; exceeding ``max_bad_lines`` raises ``TooManyBadLinesError``.
    """
    with cached(validate_for_load(new_files)) as validated:
        if bad_line_count := validated.filter(is_invalid_line()).count():
            quarantine.append(bad_lines(new_files, validated), str(increment))
        _enforce_bad_line_limit(bad_line_count, max_bad_lines, quarantine.path)
        yield validated.filter(is_valid_line())


def _enforce_bad_line_limit(
    bad_line_count: int, max_bad_lines: int | None, quarantine: str
) -> None:
    if max_bad_lines is not None and bad_line_count > max_bad_lines:
        raise TooManyBadLinesError(bad_line_count, max_bad_lines, quarantine)


@dataclass(frozen=True)
class IncrementalLoad:
    """Incremental load of a raw table from a lake partitioned by ingestion date."""

    dated_lake: DatePartitionedLake
    raw: Table
    quarantine: BatchFolder

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> "IncrementalLoad":
        return cls(
            DatePartitionedLake(spark, f"{folder}/dated_lake"),
            raw_table(spark, f"{folder}/{RAW_TABLE_NAME}"),
            BatchFolder(spark, f"{folder}/bad_lines_by_increment", schemas.BAD_LINE),
        )

    def add(self, new_files: Lake, increment: int | str) -> list[Period]:
        """Add ``new_files`` to the lake, reload the affected partitions and return their dates.

        Each partition is reloaded in full, so late-arriving lines land in the correct date.
        Rerunning an increment is idempotent, even after a partial failure.
        """
        with cached(validate_lines(new_files.lines())) as validated:
            valid_lines = validated.filter(is_valid_line())
            affected_dates = collect_distinct_periods(valid_lines, "ingested_date")
            existing_lines = validate_lines(
                self.dated_lake.lines(affected_dates, without_increment=increment)
            )
            run_concurrently(
                self.raw.spark,
                lambda: self.quarantine.append(
                    bad_lines(new_files, validated), str(increment)
                ),
                lambda: self.dated_lake.store(
                    valid_lines.hint("rebalance", "ingested_date"), increment
                ),
            )
            with cached(to_raw_rows(existing_lines)) as existing_rows:
                self.raw.replace_periods(
                    existing_rows.unionByName(to_raw_rows(valid_lines))
                )
        log.info(
            "increment %s reloaded %d days of %s",
            increment,
            len(affected_dates),
            self.raw.location,
        )
        return affected_dates

    def summary(self) -> DataFrame:
        """Return row counts and load statistics for each ingestion date in the raw table."""
        rows_by_date = self.raw.read().groupBy("ingested_date")
        files_by_date = self.dated_lake.files().groupBy(
            col("folder_date").alias("ingested_date")
        )
        return join_lookup(
            rows_by_date.agg(
                count("*").alias("row_count"),
                count_if(lower("status_bucket") == "delayed").alias("delayed_rows"),
                F.max("ingested_at").alias("last_ingested_at"),
            ),
            files_by_date.agg(
                count_distinct("increment").cast("int").alias("times_loaded"),
                F.max("increment").alias("last_increment"),
            ),
            ["ingested_date"],
        )
