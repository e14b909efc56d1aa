"""Streaming job that writes topic messages to the lake as JSON Lines."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from apronlake.functions.json_text import serialize_json
from apronlake.functions.times import format_instant
from apronlake.operators.messages import (
    decode,
    serialize_message,
    build_rejection_record,
)
from apronlake.session import session_settings
from apronlake.sources.lakes import ACCEPTED_ZONE, REJECTED_ZONE, ZONE, FolderLake
from apronlake.streaming.runs import build_stream_writer
from apronlake.timings import COMMIT_INTERVAL

DEFAULT_SUBMISSION = "main"

# Keep one output file open per zone so that tasks do not have to sort their rows by zone.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "4"}


def start_lake_writer(
    messages_df: DataFrame,
    lake: FolderLake,
    trigger_interval: timedelta | None = COMMIT_INTERVAL,
    submission: str = DEFAULT_SUBMISSION,
) -> StreamingQuery:
    """Append accepted messages to the lake with all eleven keys, and quarantine rejected ones.

    Both zones share one file sink, so each message is written exactly once, to exactly one zone.
    Restarting the same ``submission`` resumes from its checkpoint. A new submission replays the
    topic from the beginning and appends to the existing data.
    """
    is_accepted = col("accepted")
    rejection_json = serialize_json(
        build_rejection_record().withField("appended_at", format_instant("appended_at"))
    )
    lines_df = decode(messages_df).select(
        when(is_accepted, ACCEPTED_ZONE).otherwise(REJECTED_ZONE).alias(ZONE),
        when(is_accepted, serialize_message()).otherwise(rejection_json).alias("value"),
    )
    output_path, checkpoint_path = lake.open_submission(submission)
    with session_settings(messages_df.sparkSession, _CONCURRENT_WRITER_SETTINGS):
        return (
            build_stream_writer(lines_df, checkpoint_path, trigger_interval)
            .format("text")
            .partitionBy(ZONE)
            .start(output_path)
        )
