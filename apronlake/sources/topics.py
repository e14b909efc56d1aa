"""Topics that carry unkeyed UTF-8 messages from the publisher to its consumers."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import ClassVar, Protocol

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit, shiftleft
from pyspark.sql.streaming import DataStreamReader

from apronlake.schemas import STRING, TOPIC_MESSAGE, record
from apronlake.sources.batches import BatchFolder

_OFFSET_BITS = 48

# Gzip files cannot be split across tasks, so cap the number of messages per file.
MESSAGES_PER_FILE = 250_000
_COMPRESSED_WRITE_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "THREE",
    "maxRecordsPerFile": MESSAGES_PER_FILE,
}


class Topic(Protocol):
    """Message transport interface. Reads return ``message_id``, ``appended_at`` and ``payload``."""

    def publish(self, messages_df: DataFrame, batch_id: str) -> None:
        """Publish the ``payload`` of each row. ``batch_id`` must be stable across retries."""

    def read(self) -> DataFrame:
        """Read all messages published so far."""

    def read_stream(self) -> DataFrame:
        """Stream existing and new messages, starting from the earliest."""


class FolderTopic:
    """A file-backed topic with one message per line and exactly-once delivery of each batch.

    Every message repeats the same keys, so ``compressed`` is recommended for backfills.
    Compression is transparent to readers: plain and compressed batches can share a folder.
    """

    def __init__(self, spark: SparkSession, path: str, compressed: bool = False):
        options = _COMPRESSED_WRITE_OPTIONS if compressed else None
        self._batches = BatchFolder(
            spark, path, record(payload=STRING), "text", options
        )

    def publish(self, messages_df: DataFrame, batch_id: str) -> None:
        self._batches.append(messages_df, batch_id)

    def read(self) -> DataFrame:
        return self._as_messages(self._batches.read())

    def read_stream(self) -> DataFrame:
        return self._as_messages(self._batches.read_stream())

    @staticmethod
    def _as_messages(lines_df: DataFrame) -> DataFrame:
        """Convert lines to messages with null IDs, timestamped by file modification time."""
        return lines_df.select(
            lit(None).cast("long").alias("message_id"),
            col("_metadata.file_modification_time").alias("appended_at"),
            "payload",
        )


class TableTopic:
    """A Parquet-backed topic. Unlike text files, it can store any payload, including null."""

    def __init__(self, spark: SparkSession, path: str):
        self._batches = BatchFolder(spark, path, TOPIC_MESSAGE)

    def publish(self, messages_df: DataFrame, batch_id: str) -> None:
        metadata = {
            "message_id": lit(None).cast("long"),
            "appended_at": current_timestamp(),
        }
        self.restore(messages_df.withColumns(metadata), batch_id)

    def restore(self, messages_df: DataFrame, batch_id: str) -> None:
        """Append messages from another topic, preserving their IDs and timestamps."""
        self._batches.append(messages_df, batch_id)

    def read(self) -> DataFrame:
        return self._batches.read()

    def read_stream(self) -> DataFrame:
        return self._batches.read_stream()


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka-compatible broker. Requires the ``spark-sql-kafka`` package.

    Delivery is at least once; the latest-state model deduplicates retried batches. ``options`` are
    passed to the connector, for example for authentication or ``maxOffsetsPerTrigger``.
    """

    connector: ClassVar[str] = "kafka"
    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, messages_df: DataFrame, batch_id: str) -> None:
        records_df = messages_df.select(col("payload").alias("value"))
        records_df.write.save(
            None, self.connector, "append", topic=self.name, **self._connection()
        )

    def read(self) -> DataFrame:
        return self._subscribe(self.spark.read)

    def read_stream(self) -> DataFrame:
        return self._subscribe(self.spark.readStream)

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def _subscribe(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        options = {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            **self._connection(),
        }
        return kafka_records_to_messages(reader.load(format=self.connector, **options))


def kafka_records_to_messages(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, packing partition (high bits) and offset into the ID."""
    partition_bits = shiftleft(col("partition").cast("long"), _OFFSET_BITS)
    return records_df.select(
        (partition_bits + col("offset")).alias("message_id"),
        col("timestamp").alias("appended_at"),
        col("value").cast("string").alias("payload"),
    )
