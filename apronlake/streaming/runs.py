"""Helpers for configuring triggers and running streaming queries."""

import json
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from apronlake.sources.files import Location

# Pass as the interval to process all currently available data, then stop.
AVAILABLE_NOW = None


def build_stream_writer(
    stream: DataFrame, checkpoint_dir: str, interval: timedelta | None
) -> DataStreamWriter:
    """Return a writer that checkpoints to ``checkpoint_dir`` and triggers every ``interval``."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir)
    if interval is AVAILABLE_NOW:
        return writer.trigger(availableNow=True)
    return writer.trigger(
        processingTime=f"{interval // timedelta(milliseconds=1)} milliseconds"
    )


def start_foreach_batch(
    stream: DataFrame,
    checkpoint_dir: str,
    interval: timedelta | None,
    batch_handler: Callable[[DataFrame, str], None],
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``batch_handler`` with each micro-batch's DataFrame and name.

    Batch names are stable across retries and restarts. Batch IDs reset to zero with a new
    checkpoint, so the name also includes the query ID from the checkpoint metadata.
    """
    metadata_file = Location(stream.sparkSession, checkpoint_dir) / "metadata"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_handler(
            batch_df, f"{json.loads(metadata_file.read_text())['id']}-{batch_id:010d}"
        )

    writer = build_stream_writer(stream, checkpoint_dir, interval).outputMode(
        output_mode
    )
    return writer.foreachBatch(process_batch).start()


def finish(query: StreamingQuery) -> None:
    """Wait for a query to terminate, re-raising any error. Stop it if the wait is interrupted."""
    try:
        query.awaitTermination()
    finally:
        query.stop()
