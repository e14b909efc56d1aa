"""Filter a provider's full flight board to the flights relevant to a poll."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, coalesce, col, greatest, lit, posexplode

from apronlake.functions.times import MINUTE, elapsed_time, parse_instant
from apronlake.operators.frames import evaluate_once
from apronlake.operators.polls import extract_listing_fields
from apronlake.timings import POLL_INTERVAL

MIN_WINDOW_MINUTES = 5

_FLAG_COLUMNS = ("is_codeshare", "is_cargo", "is_private")


@dataclass(frozen=True)
class FlightSelection:
    """Flight types to monitor. Codeshares duplicate a flight, so they are excluded by default."""

    direction: str = "Arrival"
    with_cancelled: bool = True
    with_codeshares: bool = False
    with_cargo: bool = True
    with_private: bool = True


def explode_board_flights(boards: DataFrame) -> DataFrame:
    """Return one row per flight with its 1-based board position. Null flags default to false."""
    board_columns = ["board_id", "polled_at", "interval_seconds"]
    exploded = boards.select(
        *board_columns, posexplode("flights").alias("index", "listing")
    )
    return exploded.select(
        *board_columns,
        (col("index") + 1).alias("flight_pos"),
        *extract_listing_fields("listing"),
        col("listing.direction").alias("direction"),
        *(
            col(f"listing.{flag}").eqNullSafe(True).alias(flag)
            for flag in _FLAG_COLUMNS
        ),
    )


def filter_to_poll_window(flights: DataFrame) -> DataFrame:
    """Keep flights scheduled to arrive in ``[polled_at - window, polled_at + window)``.

    The window is the poll interval rounded up to whole minutes, so consecutive polls overlap
    without gaps. It is at least ``MIN_WINDOW_MINUTES``.
    """
    interval = coalesce("interval_seconds", lit(POLL_INTERVAL.seconds))
    parsed = evaluate_once(
        flights,
        window_minutes=greatest(ceil(interval / 60), lit(MIN_WINDOW_MINUTES)).cast(
            "int"
        ),
        scheduled_arrival_utc=parse_instant(col("scheduled_text")),
    )
    minutes_to_arrival = elapsed_time("polled_at", "scheduled_arrival_utc", MINUTE)
    window = col("window_minutes")
    return parsed.filter(
        (minutes_to_arrival >= -window) & (minutes_to_arrival < window)
    )


def select_flights(flights: DataFrame, selection: FlightSelection) -> DataFrame:
    """Keep flights in the selected direction, excluding any disabled flight types."""
    type_filters = (
        (selection.with_cancelled, col("provider_status").eqNullSafe("Cancelled")),
        (selection.with_codeshares, col("is_codeshare")),
        (selection.with_cargo, col("is_cargo")),
        (selection.with_private, col("is_private")),
    )
    condition = col("direction") == selection.direction
    for enabled, matches_type in type_filters:
        if not enabled:
            condition &= ~matches_type
    return flights.filter(condition)
