"""Convert provider responses to snapshots using only narrow transformations (no shuffle)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, coalesce, col, lit, posexplode, when

from apronlake import schemas
from apronlake.functions.delays import (
    STRICT_THRESHOLD_MINUTES,
    delay_bucket,
    normalize_status,
)
from apronlake.functions.json_text import CORRUPT_RECORD_COLUMN, parse_json_array
from apronlake.functions.times import MINUTE, elapsed_time, parse_instant
from apronlake.operators.frames import evaluate_once, with_json_object

FAILED_OUTCOMES = ("no_answer", "http_error", "bad_body")

# Maps each flattened column to its nested path in a provider's flight listing.
LISTING_PATHS = {
    "flight_number": "number",
    "provider_status": "status",
    "airline_name": "airline.name",
    "origin_name": "departure.airport.name",
    "scheduled_text": "arrival.scheduledTime.utc",
    "revised_text": "arrival.revisedTime.utc",
    "origin_icao": "departure.airport.icao",
    "airline_icao": "airline.icao",
}


def extract_listing_fields(listing_column: str) -> list[Column]:
    """Flatten the ``listing_column`` struct. A field is null if any part of its path is missing."""
    return [
        col(f"{listing_column}.{path}").alias(name)
        for name, path in LISTING_PATHS.items()
    ]


def parse_poll_responses(responses: DataFrame) -> DataFrame:
    """Parse each response, adding ``outcome``, ``listings`` and their count, ``rows_published``.

    The outcome is ``sent`` or ``empty`` for a successful poll, and one of ``FAILED_OUTCOMES``
    otherwise. Only ``sent`` polls have listings, even if an error body contains flights.
    """
    status = col("http_status")
    members = col("members")
    matches_schema = members[CORRUPT_RECORD_COLUMN].isNull() & ~col("body").contains(
        "NaN"
    )
    arrivals = when(matches_schema, members["arrivals"]).otherwise(
        parse_json_array(col("body"), "arrivals", schemas.LISTING)
    )
    outcome = (
        when(status.isNull(), "no_answer")
        .when(status >= 400, "http_error")
        .when(status == 204, "empty")
        .when(members.isNull(), "bad_body")
        .when(array_size("arrivals") > 0, "sent")
        .otherwise("empty")
    )
    parsed = with_json_object(responses, "body", schemas.RESPONSE_BODY)
    return (
        evaluate_once(parsed, arrivals=arrivals)
        .withColumn("outcome", outcome)
        .withColumn("listings", when(col("outcome") == "sent", col("arrivals")))
        .withColumn(
            "rows_published", coalesce(array_size("listings"), lit(0)).cast("long")
        )
        .drop("members", "arrivals")
    )


def is_failed_poll() -> Column:
    """Return a predicate for ``parse_poll_responses`` rows with no usable response."""
    return col("outcome").isin(*FAILED_OUTCOMES)


def poll_counts(polls: DataFrame) -> DataFrame:
    """Return the outcome and snapshot count of each poll."""
    return polls.select(
        "response_id", "feed_id", "polled_at", "outcome", "rows_published"
    )


def flatten_listings(polls: DataFrame) -> DataFrame:
    """Return one row per listing with its raw strings and 1-based position in the response."""
    poll_columns = ["response_id", "feed_id", "polled_at"]
    exploded = polls.select(
        *poll_columns, posexplode("listings").alias("index", "listing")
    )
    return exploded.select(
        *poll_columns,
        (col("index") + 1).alias("flight_pos"),
        *extract_listing_fields("listing"),
    )


def to_snapshots(
    polls: DataFrame, threshold_minutes: float = STRICT_THRESHOLD_MINUTES
) -> DataFrame:
    """Convert each flight listing to a typed snapshot.

    ``ingested_at`` is the poll time rather than the processing time, so backfills and retried
    batches produce the same rows as the original run.
    """
    parsed = evaluate_once(
        flatten_listings(polls),
        scheduled_arrival_utc=parse_instant(col("scheduled_text")),
        revised_arrival_utc=parse_instant(col("revised_text")),
    )
    delay = elapsed_time("scheduled_arrival_utc", "revised_arrival_utc", MINUTE)
    derived_columns = {
        "status": normalize_status("provider_status"),
        "delay_minutes": delay,
        "status_bucket": delay_bucket(delay, threshold_minutes),
        "ingested_at": col("polled_at"),
    }
    return parsed.withColumns(derived_columns).select(*schemas.SNAPSHOT.names)
