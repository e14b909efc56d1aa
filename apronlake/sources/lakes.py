"""The append-only data lake of newline-delimited JSON, which is the source of truth."""

import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from itertools import pairwise
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, from_json, inline, lit, translate
from pyspark.sql.streaming import DataStreamReader

from apronlake import schemas
from apronlake.operators.frames import join_lookup, union_all
from apronlake.sources.batches import FILE_STREAM_OPTIONS
from apronlake.sources.files import Location
from apronlake.sources.periods import Period, format_partition_folder

ZONE = "zone"
ACCEPTED_ZONE = "accepted"
REJECTED_ZONE = "rejected"

Reader = DataFrameReader | DataStreamReader

_VISIBLE_FILE_GLOB = "[^_.]*"


class Lake(Protocol):
    """Interface for reading committed JSON Lines files."""

    def lines(self) -> DataFrame:
        """Return each ``line_text`` with its ``file_id``, ``committed_at`` and file position."""

    def number_lines(self, subset_df: DataFrame, lines_df: DataFrame) -> DataFrame:
        """Add a 1-based, per-file ``line_no`` to ``subset_df``, a subset of ``lines_df``."""


@dataclass(frozen=True)
class TableLake:
    """A lake backed by two tables: the lines of all files and a file commit log."""

    all_lines: DataFrame
    commits: DataFrame

    def lines(self) -> DataFrame:
        return self.all_lines.join(self.commits, "file_id")

    def number_lines(self, subset_df: DataFrame, lines_df: DataFrame) -> DataFrame:
        return subset_df

    def uncommitted_lines(self) -> DataFrame:
        """Return the lines of abandoned or in-progress files."""
        return self.all_lines.join(self.commits, "file_id", "left_anti")

    def copy_to(self, target_lake: "FolderLake") -> None:
        """Write committed lines to files, replacing newlines with tabs (equivalent in JSON)."""
        target_lake.append(
            self.lines().select(translate("line_text", "\n", "\t")), "copy"
        )

    def increments(self, cutoffs: Sequence[datetime]) -> list["TableLake"]:
        """Split by commit time into one increment before each cutoff, plus one for the rest."""
        increments = []
        for start, end in pairwise([None, *cutoffs, None]):
            commits_df = self.commits
            if start is not None:
                commits_df = commits_df.filter(col("committed_at") >= start)
            if end is not None:
                commits_df = commits_df.filter(col("committed_at") < end)
            increments.append(replace(self, commits=commits_df))
        return increments


class _FileLake:
    """Base class for file-backed lakes."""

    @staticmethod
    def number_lines(subset_df: DataFrame, lines_df: DataFrame) -> DataFrame:
        """Add ``line_no``, offset by earlier splits' line counts when a file spans several."""
        split_key = ["file_id", "split_start"]
        split_sizes_df = lines_df.groupBy(*split_key).agg(
            count("*").alias("size"), F.max("read_order").alias("last_read")
        )
        last_line_no = F.sum("size").over(
            Window.partitionBy("file_id").orderBy("split_start")
        )
        offsets_df = split_sizes_df.select(
            *split_key, (last_line_no - col("last_read")).alias("offset")
        )
        return join_lookup(subset_df, offsets_df, split_key).select(
            *subset_df.columns, (col("read_order") + col("offset")).alias("line_no")
        )

    @staticmethod
    def _read(reader: Reader, paths: str | list[str], **options: bool) -> DataFrame:
        return reader.text(paths, lineSep="\n", **options).selectExpr(
            "*",
            "_metadata.file_path AS file_id",
            "_metadata.file_modification_time AS committed_at",
            "_metadata.file_block_start AS split_start",
        )

    @staticmethod
    def _as_lines(raw_df: DataFrame, *extra_columns: str) -> DataFrame:
        return raw_df.selectExpr(
            "file_id",
            "committed_at",
            "split_start",
            "monotonically_increasing_id() AS read_order",
            "value AS line_text",
            *extra_columns,
        )


@dataclass(frozen=True)
class MicroBatchLake(_FileLake):
    """A lake backed by a single micro-batch from ``FolderLake.streams``."""

    files: DataFrame

    def lines(self) -> DataFrame:
        return self._as_lines(self.files)


class FolderLake(_FileLake):
    """A lake backed by the lake writer's output, or by any folder of JSON Lines files.

    Each writer submission has its own ``submission=`` folder, from which only files in the Spark
    file sink's commit log are read. A folder without submissions is read recursively, skipping
    hidden files.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = Location(spark, path)

    def lines(self) -> DataFrame:
        if not self._submissions():
            return self._as_lines(self._read_all(self.spark.read))
        return self._as_lines(self._whole_zone(ACCEPTED_ZONE))

    def streams(self) -> dict[str, DataFrame]:
        """Return a stream of committed files for each non-empty submission, keyed by name."""

        def create_reader() -> Reader:
            return self.spark.readStream.options(**FILE_STREAM_OPTIONS)

        if self._is_plain_folder():
            return {"files": self._read_all(create_reader())}
        return {
            name: self._zone(create_reader(), name, ACCEPTED_ZONE)
            for name in self._submissions()
            if (self.root / name).names(_VISIBLE_FILE_GLOB)
        }

    def rejected_messages(self) -> DataFrame:
        """Return the messages quarantined by the lake writer."""
        rejected_df = self._whole_zone(REJECTED_ZONE)
        return rejected_df.select(
            inline(array(from_json("value", schemas.REJECTED_MESSAGE)))
        )

    def append(self, lines_df: DataFrame, prefix: str) -> None:
        """Atomically commit a column of lines to a new folder, separate from any writer's."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        staging_dir = self.root / f"_drafts/{name}"
        lines_df.write.text(staging_dir.path)
        staging_dir.move_to(
            self.root / (name if self._is_plain_folder() else f"submission={name}")
        )

    def open_submission(self, name: str) -> tuple[str, str]:
        """Prepare a new or resumed submission and return its output and checkpoint paths."""
        if self._is_plain_folder():
            raise ValueError(
                f"{self.root.path} holds other files; move them into a submission= folder first"
            )
        output_dir = self.root / f"submission={name}"
        checkpoint_dir = self.root / f"_progress/{name}"
        if output_dir.names(f"{ZONE}=*") and not checkpoint_dir.exists():
            # The sink would treat the new batches as already committed and silently skip them.
            raise ValueError(
                f"submission {name!r} has lost its progress; replay under a new name"
            )
        output_dir.make_folder()
        return output_dir.path, checkpoint_dir.path

    def _submissions(self) -> list[str]:
        return self.root.names("submission=*")

    def _is_plain_folder(self) -> bool:
        return bool(self.root.names(_VISIBLE_FILE_GLOB)) and not self._submissions()

    def _read_all(self, reader: Reader) -> DataFrame:
        return self._read(reader, self.root.path, recursiveFileLookup=True)

    def _whole_zone(self, zone: str) -> DataFrame:
        return union_all(
            self._zone(self.spark.read, name, zone) for name in self._submissions()
        )

    def _zone(self, reader: Reader, submission: str, zone: str) -> DataFrame:
        """Read one zone of a submission. Imported data has no zones and counts as accepted."""
        df = self._read(reader, (self.root / submission).path)
        return df.filter(
            (col(ZONE) if ZONE in df.columns else lit(ACCEPTED_ZONE)) == zone
        )


class DatePartitionedLake(_FileLake):
    """A lake partitioned as ``ingested_date=/increment=`` so each day can be read separately."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = Location(spark, path)

    def store(self, lines_df: DataFrame, increment: int | str) -> None:
        """Write lines, one file per task and day. Rewriting an increment overwrites its files.

        Newlines are only whitespace in valid JSON, so they are replaced with spaces to keep each
        record on one line.
        """
        output_df = lines_df.select(
            "ingested_date",
            lit(increment).alias("increment"),
            F.replace("line_text", lit("\n"), lit(" ")),
        )
        writer = output_df.write.partitionBy("ingested_date", "increment")
        writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").text(
            self.root.path
        )

    def lines(
        self,
        days: Collection[Period] | None = None,
        without_increment: int | str | None = None,
    ) -> DataFrame:
        """Return lines for ``days`` (default: all), with the partition date as ``folder_date``."""
        partitions = set(self.root.names("ingested_date=*"))
        if days is not None:
            partitions &= {
                format_partition_folder("ingested_date", day) for day in days
            }
        reader = (
            self.spark.read.option("basePath", self.root.path)
            if partitions
            else self.spark.read
        )
        df = self._read(
            reader, [f"{self.root.path}/{name}" for name in sorted(partitions)]
        )
        df = self._with_folders(df)
        if without_increment is not None:
            df = df.filter(col("increment").cast("string") != str(without_increment))
        return self._as_lines(df, "folder_date")

    def files(self) -> DataFrame:
        """Return each file's ``folder_date`` and ``increment`` without reading its contents."""
        listing_df = self.spark.read.format("binaryFile").load(self.root.path)
        return self._with_folders(listing_df).select("folder_date", "increment")

    @staticmethod
    def _with_folders(df: DataFrame) -> DataFrame:
        """Add ``folder_date``. An empty lake has no partitions to discover, so use null columns."""
        if "increment" not in df.columns:
            return df.selectExpr(
                "*", "date(NULL) AS folder_date", "int(NULL) AS increment"
            )
        return df.selectExpr("*", "date(ingested_date) AS folder_date")
