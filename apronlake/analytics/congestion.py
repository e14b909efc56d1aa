"""Congestion metrics for each scheduled arrival."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from apronlake.functions.delays import flight_count_aggs
from apronlake.functions.times import MICROSECOND
from apronlake.operators.frames import join_lookup, filter_not_null
from apronlake.operators.running import add_running_totals
from apronlake.operators.skew import by_second, explode_overlapping_periods
from apronlake.schemas import FLIGHT_KEY

_SCHEDULED_ARRIVAL_COLUMN = "scheduled_arrival_utc"


def arrival_congestion(
    flights: DataFrame,
    nearby_window: timedelta = timedelta(minutes=15),
    prior_window: timedelta = timedelta(minutes=60),
) -> DataFrame:
    """Count the nearby and preceding arrivals for each non-cancelled flight.

    ``nearby_flights`` are scheduled within ``nearby_window`` on either side. ``prior_flights`` are
    scheduled up to ``prior_window`` earlier, and ``prior_delayed_flights`` is the delayed subset.

    To avoid a range self-join, flights are counted per scheduled timestamp, and the count for a
    range is the difference of two running totals within a time bucket of a few hours.
    """
    operating = filter_not_null(flights, _SCHEDULED_ARRIVAL_COLUMN).filter(
        ~col("status").eqNullSafe("cancelled")
    )
    arrival_counts = operating.groupBy(_SCHEDULED_ARRIVAL_COLUMN).agg(
        *flight_count_aggs()
    )
    max_window = max(nearby_window, prior_window)
    periods = explode_overlapping_periods(
        arrival_counts, _SCHEDULED_ARRIVAL_COLUMN, max_window, 4 * max_window
    )
    total_specs = {
        "through_nearby": ("total_flights", nearby_window),
        "before_nearby": ("total_flights", -nearby_window - MICROSECOND),
        "before_now": ("total_flights", -MICROSECOND),
        "before_prior": ("total_flights", -prior_window - MICROSECOND),
        "delayed_before_now": ("delayed_flights", -MICROSECOND),
        "delayed_before_prior": ("delayed_flights", -prior_window - MICROSECOND),
    }
    running_totals = add_running_totals(
        periods, ["period"], _SCHEDULED_ARRIVAL_COLUMN, total_specs, by_second
    )
    traffic = running_totals.filter("at_home").selectExpr(
        _SCHEDULED_ARRIVAL_COLUMN,
        "through_nearby - before_nearby - 1 AS nearby_flights",
        "before_now - before_prior AS prior_flights",
        "delayed_before_now - delayed_before_prior AS prior_delayed_flights",
    )
    return join_lookup(
        operating.select(*FLIGHT_KEY, "delay_minutes"),
        traffic,
        [_SCHEDULED_ARRIVAL_COLUMN],
    )
