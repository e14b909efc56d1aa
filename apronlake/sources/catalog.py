"""External catalog tables and views that let SQL clients query stored tables by name."""

import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from apronlake.sources.periods import (
    Period,
    parse_partition_folder,
    format_partition_folder,
)
from apronlake.sources.scans import read_view
from apronlake.sources.scratch import create_scratch_folder


@dataclass(frozen=True)
class ExternalTable:
    """An external (unmanaged) catalog table. Changing its location never interrupts readers."""

    spark: SparkSession
    name: str
    schema: StructType
    period_column: str | None

    def follow(
        self,
        root: str,
        old_versions: Mapping[str, str],
        new_versions: Mapping[str, str],
    ) -> None:
        """Point the table, or each changed partition, at its version folder under ``root``.

        If interrupted, rerunning the job rewrites the same partitions and completes the update.
        """
        if self.period_column is None:
            folder = f"{root}/{new_versions['']}"
            self._create(folder)
            self._alter(f"SET {_location_clause(folder)}")
            return

        self._create(root, self.period_column)
        existing_partitions = {
            partition
            for (partition,) in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        }
        for partition in existing_partitions - new_versions.keys():
            self._alter(f"DROP {self._partition(partition)}")
        for partition, version in new_versions.items():
            location = _location_clause(f"{root}/{version}/{partition}")
            if partition not in existing_partitions:
                self._alter(f"ADD {self._partition(partition)} {location}")
            elif version != old_versions.get(partition):
                self._alter(f"{self._partition(partition)} SET {location}")

    def publish_batches(self, root: str) -> None:
        """Register an append-only table and its existing ``batch=`` partitions in the catalog."""
        self._create(root, self.period_column, "batch")
        if self.spark.sql(f"SHOW PARTITIONS {self.name}").isEmpty():
            self._alter("RECOVER PARTITIONS")

    def add_batch(self, periods: Iterable[Period], batch_id: str) -> None:
        """Idempotently register the partitions that a batch added to an append-only table."""
        for period in periods:
            partition_spec = self._partition(
                format_partition_folder(self.period_column, period), batch=batch_id
            )
            self._alter(f"ADD IF NOT EXISTS {partition_spec}")

    def _create(self, folder: str, *partition_columns: str) -> None:
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_columns)})"
            if partition_columns
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({self.schema.toDDL()})"
            f" USING parquet {partition_clause} {_location_clause(folder)}"
        )
        catalog = self.spark.catalog
        if catalog.getTable(self.name).tableType != "EXTERNAL":
            raise ValueError(
                f"{self.name} is taken by a view or by a table with data of its own"
            )
        actual_partition_columns = {
            column.name
            for column in catalog.listColumns(self.name)
            if column.isPartition
        }
        if actual_partition_columns != set(partition_columns):
            raise ValueError(f"{self.name} is taken by a table with another layout")

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} {clause}")

    def _partition(self, folder: str, **subpartitions: str) -> str:
        values = {self.period_column: parse_partition_folder(folder), **subpartitions}
        assignments = (
            f"{name} = {repr(value) if value else 'NULL'}"
            for name, value in values.items()
        )
        return f"PARTITION ({', '.join(assignments)})"


@contextmanager
def temporary_database(spark: SparkSession) -> Iterator[str]:
    """Create a database in the session's catalog, yield its name and drop it on exit."""
    name = f"apronlake_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {name} {_location_clause(create_scratch_folder(spark, 'database'))}"
    )
    try:
        yield name
    finally:
        spark.sql(f"DROP DATABASE {name} CASCADE")


def publish_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Create or alter a permanent view and read it. Replacing the view would briefly drop it."""
    spark.sql(
        f"{'ALTER' if spark.catalog.tableExists(name) else 'CREATE'} VIEW {name} AS {query}"
    )
    return read_view(spark, name)


def _location_clause(folder: str) -> str:
    escaped = folder.replace("\\", "\\\\").replace("'", "\\'")
    return f"LOCATION '{escaped}'"
