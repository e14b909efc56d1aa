"""Queries on provider data ingestion: flight boards, poll responses and the publisher."""

from pyspark.sql import DataFrame, SparkSession

from apronlake import schemas
from apronlake.analytics import data_audits, delivery_audits
from apronlake.operators import boards, polls
from apronlake.operators.messages import decode
from apronlake.sources.dataset import Dataset
from apronlake.sources.scratch import create_scratch_folder
from apronlake.sources.topics import FolderTopic
from apronlake.streaming.publisher import Publisher
from apronlake.streaming.runs import AVAILABLE_NOW, finish

MONITORED_FLIGHTS = boards.FlightSelection()


def _read_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return polls.parse_poll_responses(Dataset(spark, data_dir).table("poll_responses"))


def _read_board_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return boards.explode_board_flights(Dataset(spark, data_dir).table("flight_boards"))


def poll_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed flights that are due within each poll's window."""
    return boards.filter_to_poll_window(_read_board_flights(spark, data_dir)).select(
        "board_id", "flight_pos", "polled_at", "window_minutes", *schemas.FLIGHT_KEY
    )


def flight_selection(
    spark: SparkSession,
    data_dir: str,
    selection: boards.FlightSelection = MONITORED_FLIGHTS,
) -> DataFrame:
    """Return each board's monitored flights: by default, arrivals that are not codeshares."""
    return boards.select_flights(
        _read_board_flights(spark, data_dir), selection
    ).select(
        "board_id",
        "flight_pos",
        "flight_number",
        "provider_status",
        "airline_icao",
        "origin_icao",
        "is_cargo",
        "is_private",
    )


def flatten_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten responses to one raw row per arrival, for tracing a snapshot to its response."""
    return polls.flatten_listings(_read_polls(spark, data_dir))


def normalize_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert landed responses to typed snapshots in batch mode, e.g. for a backfill."""
    return polls.to_snapshots(_read_polls(spark, data_dir))


def poll_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome and snapshot count of each poll."""
    return polls.poll_counts(_read_polls(spark, data_dir))


def publish_arrivals(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the responses through the publisher, and read its messages back from the topic."""
    folder = work_dir or create_scratch_folder(spark, "publisher")
    topic = FolderTopic(spark, f"{folder}/topic", compressed=True)
    responses = Dataset(spark, data_dir).stream("poll_responses")
    finish(Publisher(spark, folder, topic).start(responses, AVAILABLE_NOW))
    return decode(topic.read()).select(*schemas.MESSAGE.names)


def provider_status_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which provider statuses and timestamps are normalised to unknown or null."""
    return data_audits.provider_status_coverage(flatten_arrivals(spark, data_dir))


def poll_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals not covered by a successful poll, per feed."""
    return delivery_audits.poll_outages(_read_polls(spark, data_dir))
