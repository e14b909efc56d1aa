"""Business rules for flight status and delay, and aggregations shared across reports."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    create_map,
    lit,
    try_element_at,
    when,
)

# Recognized provider statuses, mapped to their normalized values.
PROVIDER_STATUSES = {
    "Arrived": "arrived",
    "Expected": "expected",
    "Cancelled": "cancelled",
    "Delayed": "delayed",
}
STATUSES = (*PROVIDER_STATUSES.values(), "unknown")
FINAL_STATUSES = ("arrived", "cancelled")
PENDING_STATUSES = ("expected", "delayed")

# Allowed values of status_bucket.
BUCKETS = ("on_time", "delayed", "unknown")

# An arrival counts as delayed above the threshold. Ingestion uses the strict one for bucketing.
STRICT_THRESHOLD_MINUTES = 0
INDUSTRY_THRESHOLD_MINUTES = 15


def normalize_status(provider_status: Column | str) -> Column:
    """Normalize a provider status by exact match, defaulting to ``unknown``."""
    status_map = create_map(
        *(lit(text) for pair in PROVIDER_STATUSES.items() for text in pair)
    )
    return coalesce(try_element_at(status_map, provider_status), lit("unknown"))


def delay_bucket(
    delay: Column, threshold_minutes: float = STRICT_THRESHOLD_MINUTES
) -> Column:
    """Classify a delay as ``delayed`` above the threshold, ``unknown`` if null, else ``on_time``."""
    return (
        when(delay.isNull(), "unknown")
        .when(delay > threshold_minutes, "delayed")
        .otherwise("on_time")
    )


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null so they do not propagate into aggregates."""
    return when(F.abs(value) < float("inf"), value)


def two_decimals(value: Column) -> Column:
    """Round the binary floating-point value to two decimal places, with ties away from zero.

    Spark would otherwise round the decimal representation, turning the double just below 1.025
    into 1.03.
    """
    return F.round(value * 100) / 100


def band(value: Column, edges: Sequence[float]) -> Column:
    """Return the bin index of ``value``: the number of ``edges`` strictly below it."""
    return sum(((value > edge).cast("int") for edge in edges), lit(0))


def is_delayed() -> Column:
    """Check whether ``status_bucket`` (not ``status``) is ``delayed``. Never returns null."""
    return col("status_bucket").eqNullSafe("delayed")


def has_known_bucket() -> Column:
    """Check whether ``status_bucket`` is ``on_time`` or ``delayed``."""
    return col("status_bucket").isin("on_time", "delayed")


def is_estimate() -> Column:
    """Check whether a snapshot has a pending status and a non-null delay."""
    return col("status").isin(*PENDING_STATUSES) & col("delay_minutes").isNotNull()


def flight_count_aggs() -> list[Column]:
    """Return aggregate expressions for the total and delayed flight counts."""
    return [
        count("*").alias("total_flights"),
        count_if(is_delayed()).alias("delayed_flights"),
    ]


def delay_total_aggs() -> list[Column]:
    """Return partial aggregates that can be rolled up into exact counts, means and maxima."""
    return [
        *flight_count_aggs(),
        count("delay_minutes").alias("measured_flights"),
        F.sum("delay_minutes").alias("delay_sum"),
        F.max("delay_minutes").alias("max_delay_minutes"),
    ]
