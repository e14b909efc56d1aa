"""Access to a dataset folder with one Parquet table per layer, each named ``<table>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from apronlake import schemas
from apronlake.operators.snapshots import latest, stage
from apronlake.sources.batches import FILE_STREAM_OPTIONS
from apronlake.sources.lakes import TableLake
from apronlake.sources.scans import read_parquet

TABLE_SCHEMAS = {
    "flight_boards": schemas.FLIGHT_BOARD,
    "poll_responses": schemas.POLL_RESPONSE,
    "topic_messages": schemas.TOPIC_MESSAGE,
    "lake_lines": schemas.LAKE_LINE,
    "lake_commits": schemas.LAKE_COMMIT,
    "raw_arrivals": schemas.SNAPSHOT,
    "airports": schemas.AIRPORT,
    "airlines": schemas.AIRLINE,
}


@dataclass(frozen=True)
class Dataset:
    """Reads the tables under ``folder``. Each may be a single file or a folder of files."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return read_parquet(self.spark, TABLE_SCHEMAS[name], self.path(name))

    def stream(self, name: str) -> DataFrame:
        """Read a table as a file stream that picks up both existing and new files."""
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name]).options(
            **FILE_STREAM_OPTIONS
        )
        # The file source rejects a single-file path, but accepts a glob pattern that matches it.
        pattern = f"{self.folder}/{{{name}.parquet}}"
        return reader.parquet(pattern)

    def lake(self) -> TableLake:
        return TableLake(self.table("lake_lines"), self.table("lake_commits"))

    def snapshots(self) -> DataFrame:
        """Return the staging model built from the raw table."""
        return stage(self.table("raw_arrivals"))

    def flights(self) -> DataFrame:
        """Return the latest snapshot of each flight in the raw table."""
        return latest(self.snapshots())
