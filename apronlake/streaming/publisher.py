"""Streaming job that converts provider responses to snapshot messages and publishes them."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from apronlake import schemas
from apronlake.functions.delays import STRICT_THRESHOLD_MINUTES
from apronlake.operators.messages import encode
from apronlake.operators.polls import (
    poll_counts,
    is_failed_poll,
    parse_poll_responses,
    to_snapshots,
)
from apronlake.schemas import TIMESTAMP, LONG, STRING, record
from apronlake.session import precomputed, run_concurrently
from apronlake.sources.batches import BatchFolder
from apronlake.sources.topics import Topic
from apronlake.streaming.runs import start_foreach_batch
from apronlake.timings import POLL_INTERVAL

POLL_COUNT_SCHEMA = record(
    response_id=LONG,
    feed_id=LONG,
    polled_at=TIMESTAMP,
    outcome=STRING,
    rows_published=LONG,
)
FAILED_POLL_SCHEMA = record(*schemas.POLL_RESPONSE, outcome=STRING)


class Publisher:
    """Publishes one message per listed arrival to a topic. Failed polls do not stop the stream.

    ``folder`` holds the checkpoint, the ``poll_log`` of rows published per poll, and the
    ``failed_polls`` with their response bodies and failure reasons.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        topic: Topic,
        threshold_minutes: float = STRICT_THRESHOLD_MINUTES,
    ):
        self._progress = f"{folder}/progress"
        self._topic = topic
        self._threshold_minutes = threshold_minutes
        self.poll_log = BatchFolder(spark, f"{folder}/poll_log", POLL_COUNT_SCHEMA)
        self.failed_polls = BatchFolder(
            spark, f"{folder}/failed_polls", FAILED_POLL_SCHEMA
        )

    def start(
        self, responses: DataFrame, interval: timedelta | None = POLL_INTERVAL
    ) -> StreamingQuery:
        return start_foreach_batch(responses, self._progress, interval, self._publish)

    def _publish(self, responses: DataFrame, batch_name: str) -> None:
        body_if_failed = when(is_failed_poll(), col("body"))
        with precomputed(
            parse_poll_responses(responses).withColumn("body", body_if_failed)
        ) as polls:
            messages = encode(to_snapshots(polls, self._threshold_minutes))
            run_concurrently(
                polls.sparkSession,
                lambda: self._topic.publish(messages, batch_name),
                lambda: self.poll_log.append(poll_counts(polls), batch_name),
                lambda: self.failed_polls.append(
                    polls.filter(is_failed_poll()), batch_name
                ),
            )
