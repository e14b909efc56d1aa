"""Compact a lake's small files into larger files partitioned by date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    least,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from apronlake.operators.frames import join_lookup
from apronlake.operators.lake_lines import (
    validate_lines,
    is_invalid_line,
    is_valid_line,
)
from apronlake.plans.raw_load import build_quarantine_records
from apronlake.schemas import DATE, LONG, SNAPSHOT, record
from apronlake.session import run_concurrently
from apronlake.sources.lakes import DatePartitionedLake, Lake
from apronlake.sources.scratch import checkpoint, materialized
from apronlake.sources.tables import Table

TARGET_FILE_BYTES = 256 * 1024 * 1024

# Compacted history comes before any increment that is loaded on top of it.
BASE_INCREMENT = 0

COMPACTION_REPORT_SCHEMA = record(
    ingested_date=DATE,
    line_count=LONG,
    text_bytes=LONG,
    source_files=LONG,
    output_files=LONG,
)


class CompactionMismatchError(Exception):
    """The compacted lake's line count does not match the source's valid line count."""


def compact_lake(
    source: Lake,
    target: DatePartitionedLake,
    quarantine: Table,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Copy valid lines unchanged from ``source`` to ``target`` and return per-date statistics.

    Each date gets one file per ``file_bytes`` of text, capped at its source file count. The
    source is never modified, and a rerun overwrites the previous output. Output line counts are
    read back and reconciled with the source; a mismatch raises ``CompactionMismatchError``.

    Line-delimited files cannot contain embedded line feeds, so these are replaced with spaces.
    The original text is written to ``quarantine`` with the reason ``line_feed``.
    """
    dated_lines = validate_lines(source.lines()).drop(*SNAPSHOT.names)
    has_line_feed = is_valid_line() & col("line_text").contains("\n")
    reason = when(has_line_feed, "line_feed").when(is_invalid_line(), col("verdict"))
    with materialized(dated_lines, "checked-lines") as validated:
        valid_lines = validated.filter(is_valid_line())
        source_stats = checkpoint(
            _compute_partition_stats(valid_lines, "ingested_date")
        )
        run_concurrently(
            target.spark,
            lambda: quarantine.replace(
                build_quarantine_records(source, validated, reason)
            ),
            lambda: target.store(
                _repartition_by_file_size(valid_lines, source_stats, file_bytes),
                BASE_INCREMENT,
            ),
        )
    return _verify_line_counts(
        source_stats, _compute_partition_stats(target.lines(), "folder_date")
    )


def _compute_partition_stats(lines: DataFrame, partition_column: str) -> DataFrame:
    return lines.groupBy(col(partition_column).alias("ingested_date")).agg(
        count("*").alias("line_count"),
        F.sum(octet_length("line_text")).alias("text_bytes"),
        count_distinct("file_id").alias("files"),
    )


def _repartition_by_file_size(
    lines: DataFrame, stats: DataFrame, file_bytes: int
) -> DataFrame:
    """Create one partition per output file and hash-distribute each date's lines over its files.

    The hash includes each line's source position, so duplicate lines do not cause skew.
    """
    num_files = least(ceil(col("text_bytes") / file_bytes), "files")
    file_layout = stats.select(
        "ingested_date",
        num_files.alias("_files"),
        (F.sum(num_files).over(Window.orderBy("ingested_date")) - num_files).alias(
            "_first_file"
        ),
    )
    (total_files,) = stats.agg(F.sum(num_files)).first()
    partition_id = col("_first_file") + pmod(xxhash64(*lines.columns), col("_files"))
    return join_lookup(lines, file_layout, ["ingested_date"]).repartitionById(
        total_files or 1, partition_id.cast("int")
    )


def _verify_line_counts(source_stats: DataFrame, target_stats: DataFrame) -> DataFrame:
    source_counts = source_stats.select(
        "ingested_date",
        col("line_count").alias("source_lines"),
        col("files").alias("source_files"),
    )
    combined = source_counts.unionByName(
        target_stats.withColumnRenamed("files", "output_files"),
        allowMissingColumns=True,
    )
    agg_exprs = [
        F.max(name).alias(name) for name in combined.columns if name != "ingested_date"
    ]
    report = checkpoint(combined.groupBy("ingested_date").agg(*agg_exprs))
    mismatch = report.filter(~col("line_count").eqNullSafe(col("source_lines"))).first()
    if mismatch:
        raise CompactionMismatchError(
            f"{mismatch.ingested_date}: {mismatch.source_lines} lines taken, {mismatch.line_count} found"
        )
    return report.select(*COMPACTION_REPORT_SCHEMA.names)
