"""Dashboard tables and tiles, each built from the latest state (one row per flight)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    desc_nulls_last,
    row_number,
    when,
)

from apronlake import schemas
from apronlake.functions.delays import flight_count_aggs, is_delayed, two_decimals


def _distribution_measures() -> list[Column]:
    return [
        *flight_count_aggs(),
        two_decimals(avg("delay_minutes")).alias("avg_delay_minutes"),
        two_decimals(F.max("delay_minutes")).alias("max_delay_minutes"),
    ]


def _trend_measures() -> list[Column]:
    delay_if_delayed = when(is_delayed(), col("delay_minutes"))
    return [
        *flight_count_aggs(),
        two_decimals(avg("delay_minutes")).alias("avg_delay_minutes"),
        two_decimals(avg(delay_if_delayed)).alias("avg_delayed_flight_minutes"),
    ]


def recent_arrivals(flights: DataFrame) -> DataFrame:
    """Build the arrivals table with the current status and delay of each flight."""
    return flights.select(*schemas.RECENT_ARRIVALS.names)


def delay_distribution(flights: DataFrame) -> DataFrame:
    """Aggregate flight counts and delays by scheduled arrival time and origin."""
    grain = ["scheduled_arrival_utc", "origin_icao", "origin_name"]
    return flights.groupBy(*grain).agg(*_distribution_measures())


def delay_trend(flights: DataFrame) -> DataFrame:
    """Aggregate flight counts and delays by scheduled arrival time."""
    grain = [
        "scheduled_arrival_utc",
        "scheduled_arrival_date",
        "scheduled_arrival_hour",
    ]
    return flights.groupBy(*grain).agg(*_trend_measures())


def delayed_arrivals(flights: DataFrame) -> DataFrame:
    """Return the arrivals table filtered to currently delayed flights."""
    return recent_arrivals(flights.filter(is_delayed()))


def delay_by_origin(flights: DataFrame) -> DataFrame:
    """Aggregate counts and delays by origin, from flight rows to avoid averaging mart averages."""
    return flights.groupBy("origin_icao").agg(*_distribution_measures())


def top_delay_origins(flights: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` origins by average delay, ranked from 1. ICAO code breaks ties."""
    order_by = [desc_nulls_last("avg_delay_minutes"), asc_nulls_last("origin_icao")]
    top_origins = delay_by_origin(flights).orderBy(*order_by).limit(top_n)
    return top_origins.select(
        row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )


def delay_by_hour(flights: DataFrame) -> DataFrame:
    """Aggregate flight counts and delays by scheduled UTC date and hour."""
    grain = ["scheduled_arrival_date", "scheduled_arrival_hour"]
    return flights.groupBy(*grain).agg(*_trend_measures())


def delay_by_day(flights: DataFrame) -> DataFrame:
    """Aggregate flight counts and delays by scheduled UTC date."""
    return flights.groupBy("scheduled_arrival_date").agg(*_trend_measures())
