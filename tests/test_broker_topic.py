"""Tests for the Kafka transport, using a fake of Spark's Kafka connector."""

import json
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql import datasource

from apronlake.operators.messages import encode
from apronlake.sources.lakes import FolderLake
from apronlake.sources.topics import KafkaTopic
from apronlake.streaming.lake_writer import start_lake_writer
from apronlake.streaming.runs import AVAILABLE_NOW, finish
from tests.support import make_df, payload, collect_rows, make_snapshot


@pytest.fixture
def topic(spark, tmp_path, monkeypatch):
    """Return a file-backed Kafka topic. The classes are local so that they are pickled by value."""

    class FileLog(datasource.DataSourceWriter, datasource.DataSourceReader):
        def __init__(self, options, topic_option):
            assert options["kafka.security.protocol"] == "SSL"
            assert topic_option == "topic" or options["startingOffsets"] == "earliest"
            self.file = Path(options["kafka.bootstrap.servers"], options[topic_option])

        def write(self, records):
            with self.file.open("a") as log:
                log.writelines(f"{record.value}\n" for record in records)
            return datasource.WriterCommitMessage()

        def read(self, _partition):
            for offset, value in enumerate(self.file.read_bytes().splitlines()):
                yield 0, offset, datetime.now(UTC), value

        def partitions(self, *_offsets):
            return [datasource.InputPartition(0)]

    class FileLogStreamReader(FileLog, datasource.DataSourceStreamReader):
        def initialOffset(self):
            return {"bytes": 0}

        def latestOffset(self):
            return {"bytes": self.file.stat().st_size}

    class FakeKafkaSource(datasource.DataSource):
        def schema(self):
            return "partition int, offset long, timestamp timestamp, value binary"

        def writer(self, schema, overwrite):
            assert schema.names == ["value"] and not overwrite
            return FileLog(self.options, "topic")

        def reader(self, schema):
            return FileLog(self.options, "subscribe")

        def streamReader(self, schema):
            return FileLogStreamReader(self.options, "subscribe")

    spark.dataSource.register(FakeKafkaSource)
    monkeypatch.setattr(KafkaTopic, "connector", FakeKafkaSource.name())
    return KafkaTopic(
        spark, str(tmp_path), "arrivals", {"kafka.security.protocol": "SSL"}
    )


def test_unkeyed_messages_are_published_and_ingested_into_lake(spark, tmp_path, topic):
    topic.publish(encode(make_df(spark, [make_snapshot()])), "only")
    ((message_id, published_payload),) = collect_rows(
        topic.read(), "message_id", "payload"
    )
    assert (message_id, json.loads(published_payload)) == (0, json.loads(payload()))

    lake = FolderLake(spark, str(tmp_path / "lake"))
    finish(start_lake_writer(topic.read_stream(), lake, AVAILABLE_NOW))
    assert collect_rows(lake.lines(), "line_text") == [(published_payload,)]
