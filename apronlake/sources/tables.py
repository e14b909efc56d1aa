"""Tables with an explicit schema that support full and per-partition overwrites."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import StructType

from apronlake.sources.files import Location
from apronlake.sources.periods import (
    Period,
    parse_partition_folder,
    in_periods,
    format_partition_folder,
)
from apronlake.sources.scans import read_parquet


class Table(ABC):
    """A table at ``location``, partitioned by ``period_column`` and sorted by ``cluster_by``."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        period_column: str | None = None,
        cluster_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.location = location
        self.schema = schema
        self.period_column = period_column
        self.cluster_by = cluster_by

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the entire table."""

    def read_periods(self, periods: Collection[Period]) -> DataFrame:
        """Read the partitions for ``periods``, pruning all others."""
        return self.read().filter(in_periods(self.period_column, periods))

    @abstractmethod
    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""

    @abstractmethod
    def replace_periods(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving all others untouched."""

    def _laid_out(self, df: DataFrame) -> DataFrame:
        """Repartition and sort to write few files per period, splitting large ones across tasks.

        Clustered tables are range-partitioned by key so that filters can skip most files. A row
        hash, including any columns outside the table schema, is appended to the range key as a
        salt to spread hot keys across files. Sampling the ranges costs an extra scan of ``df``.
        """
        sort_columns = [name for name in (self.period_column, *self.cluster_by) if name]
        if self.cluster_by:
            salted_df = df.select(
                *self.schema.names, xxhash64(*df.columns).alias("_spread")
            )
            df = salted_df.repartitionByRange(*sort_columns, "_spread").drop("_spread")
        else:
            df = df.select(*self.schema.names)
            df = df.hint("rebalance", *sort_columns) if sort_columns else df
        return df.sortWithinPartitions(*sort_columns) if sort_columns else df

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = self._laid_out(df).write
        return writer.partitionBy(self.period_column) if self.period_column else writer

    def _read_folders(self, folder_names: Collection[str]) -> DataFrame:
        """Read the given Parquet folders under ``location`` without listing any others."""
        if not folder_names:
            return self.spark.createDataFrame([], self.schema).limit(0)
        paths = (f"{self.location}/{name}" for name in folder_names)
        df = read_parquet(self.spark, self.schema, *paths, basePath=self.location)
        return df.select(*self.schema.names)

    def _period_folders(self, periods: Collection[Period]) -> set[str]:
        return {
            format_partition_folder(self.period_column, period) for period in periods
        }


class FolderTable(Table):
    """A table stored as a plain Parquet folder that any tool can read.

    Overwrites happen in place, so use it for data that a rerun can rebuild from its source. Do not
    mix overwrites and appends on the same table.
    """

    def read(self) -> DataFrame:
        df = read_parquet(self.spark, self.schema, self.location)
        return df.select(*self.schema.names)

    def read_periods(self, periods: Collection[Period]) -> DataFrame:
        existing_partitions = Location(self.spark, self.location).names(
            f"{self.period_column}=*"
        )
        return self._read_folders(
            self._period_folders(periods).intersection(existing_partitions)
        )

    def append(self, df: DataFrame, batch_id: str) -> list[Period]:
        """Append ``df`` as a ``batch=`` folder in each of its partitions and return their periods.

        The append is atomic and idempotent per partition, so a batch can safely be retried.
        """
        root = Location(self.spark, self.location)
        staging_dir = root / f"_drafts/{uuid.uuid4().hex}"
        self._writer(df).parquet(staging_dir.path)
        partitions = staging_dir.names(f"{self.period_column}=*")
        for partition in partitions:
            target = root / f"{partition}/batch={batch_id}"
            if not target.exists():
                (root / partition).make_folder()
                (staging_dir / partition).move_to(target)
        staging_dir.remove()
        return [parse_partition_folder(partition) for partition in partitions]

    def replace(self, df: DataFrame) -> None:
        self._overwrite(df, "static")

    def replace_periods(self, df: DataFrame) -> None:
        self._overwrite(df, "dynamic")

    def _overwrite(self, df: DataFrame, overwrite_mode: str) -> None:
        writer = self._writer(df).option("partitionOverwriteMode", overwrite_mode)
        writer.mode("overwrite").parquet(self.location)
