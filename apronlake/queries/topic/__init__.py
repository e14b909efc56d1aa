"""Queries on the topic and the lake writer, including two recovery simulations."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from apronlake import schemas
from apronlake.analytics import data_audits, delivery_audits
from apronlake.operators import messages
from apronlake.operators.snapshots import stage
from apronlake.plans.backfills import republish
from apronlake.sources.dataset import Dataset
from apronlake.sources.lakes import FolderLake
from apronlake.sources.scratch import create_scratch_folder
from apronlake.sources.topics import FolderTopic
from apronlake.streaming.drills import RecoverySimulation
from apronlake.streaming.lake_writer import start_lake_writer
from apronlake.streaming.runs import AVAILABLE_NOW, finish

DEFAULT_STOP_TIME = datetime(2026, 4, 10, tzinfo=UTC)


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).table("topic_messages")


def _decode_message_fields(lake_lines: DataFrame) -> DataFrame:
    return messages.decode(lake_lines, "line_text").select(*schemas.MESSAGE.names)


def topic_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the topic's messages into typed snapshots in batch mode."""
    return messages.select_accepted_snapshots(
        messages.decode(_read_messages(spark, data_dir))
    )


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages the decoder rejects, with reasons, so none are dropped silently."""
    return messages.rejected_messages(messages.decode(_read_messages(spark, data_dir)))


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new fields, missing fields and type mismatches that the fixed schema would hide."""
    return data_audits.message_schema_drift(
        messages.decode(_read_messages(spark, data_dir))
    )


def late_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flights that would be missing or stale if late snapshots were dropped."""
    accepted_messages = messages.decode(_read_messages(spark, data_dir)).filter(
        "accepted"
    )
    return delivery_audits.compute_late_data_loss(
        messages.parse_timestamps(accepted_messages)
    )


def republish_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the raw table's snapshots to a new topic, and read them back with their payloads."""
    topic = FolderTopic(spark, create_scratch_folder(spark, "topic"), compressed=True)
    republish(Dataset(spark, data_dir).table("raw_arrivals"), topic)
    return messages.decode(topic.read()).select(*schemas.MESSAGE.names, "payload")


def topic_to_lake(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the topic through the lake writer, and read the committed lines back."""
    lake = FolderLake(spark, work_dir or create_scratch_folder(spark, "lake"))
    finish(
        start_lake_writer(
            Dataset(spark, data_dir).stream("topic_messages"), lake, AVAILABLE_NOW
        )
    )
    return _decode_message_fields(lake.lines())


def lake_resume_after_stop(
    spark: SparkSession, data_dir: str, stop_at: datetime = DEFAULT_STOP_TIME
) -> DataFrame:
    """Stop and resume the lake writer, counting each message's lines before and after resuming."""
    simulation = RecoverySimulation(
        _read_messages(spark, data_dir), stop_at, create_scratch_folder(spark, "resume")
    )
    simulation.run_until_stop()
    lines_at_stop = simulation.lake.lines()
    simulation.resume()
    simulation.resume()
    versions = {
        "copies_before_stop": _decode_message_fields(lines_at_stop),
        "copies": _decode_message_fields(simulation.lake.lines()),
    }
    return delivery_audits.count_rows_by_source(versions, schemas.MESSAGE.names)


def lake_replay_from_start(
    spark: SparkSession, data_dir: str, stop_at: datetime = DEFAULT_STOP_TIME
) -> DataFrame:
    """Restart the lake writer without its checkpoint and return the deduplicated latest state."""
    simulation = RecoverySimulation(
        _read_messages(spark, data_dir), stop_at, create_scratch_folder(spark, "replay")
    )
    simulation.run_until_stop()
    simulation.replay()
    snapshots = messages.select_accepted_snapshots(
        messages.decode(simulation.lake.lines(), "line_text")
    )
    return delivery_audits.get_latest_with_snapshot_counts(stage(snapshots)).select(
        *schemas.FLIGHT_KEY,
        "status",
        "status_bucket",
        "delay_minutes",
        "ingested_at",
        col("snapshots").alias("lake_rows"),
    )
