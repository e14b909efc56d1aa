"""Streaming source for the landing zone where pollers write provider responses."""

from pyspark.sql import DataFrame, SparkSession

from apronlake.schemas import POLL_RESPONSE
from apronlake.sources.batches import FILE_STREAM_OPTIONS


def stream_responses(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Stream existing and new responses under ``path``. Files must be written atomically."""
    return spark.readStream.load(
        path,
        file_format,
        POLL_RESPONSE,
        recursiveFileLookup=True,
        timeZone="UTC",
        **FILE_STREAM_OPTIONS,
    )
