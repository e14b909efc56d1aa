"""Forecast the hourly number of delayed arrivals."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    timestamp_micros,
    try_divide,
    unix_micros,
)

from apronlake.functions.delays import is_delayed
from apronlake.functions.times import (
    DAY,
    HOUR,
    elapsed_time,
    to_micros,
    period_start,
    utc_date,
    utc_hour,
)

HORIZON = timedelta(days=14)
HALF_LIFE = timedelta(weeks=8)

# Weight of the weekday-specific hourly profile when blended with the overall hourly profile.
WEEKDAY_PATTERN_WEIGHT = 0.6

# Round forecasts to remove floating-point noise that depends on task completion order.
FORECAST_DIGITS = 4


def count_delayed_per_hour(flights: DataFrame) -> DataFrame:
    """Count delayed flights per scheduled arrival hour. Hours without flights are omitted."""
    hour_start = period_start("scheduled_arrival_utc", HOUR).alias("hour_start")
    return flights.groupBy(hour_start).agg(
        count_if(is_delayed()).alias("delayed_flights")
    )


def fit_weekly_seasonality(
    hourly_counts: DataFrame, now: datetime, half_life: timedelta = HALF_LIFE
) -> DataFrame:
    """Estimate the ``expected`` delayed flights per ``weekday`` and ``hour`` from hourly counts.

    Each weekday's expected total is distributed over its hours using a blend of that weekday's
    hourly profile and the less noisy overall profile. Weights decay exponentially with age. Days
    without flights are treated as missing data, and unobserved weekdays get the mean of the others.
    """
    day = utc_date("hour_start")
    weight = F.pow(
        0.5, elapsed_time(period_start("hour_start", DAY), lit(now), half_life)
    )
    observed = (
        hourly_counts.withColumn(
            "day_share", 1 / count("*").over(Window.partitionBy(day))
        )
        .groupBy(*_hour_of_week())
        .agg(
            F.sum(weight * col("delayed_flights")).alias("delayed"),
            F.sum(weight * col("day_share")).alias("days"),
        )
    )
    week_grid = hourly_counts.sparkSession.range(7 * 24).select(
        floor(col("id") / 24).alias("weekday"), (col("id") % 24).alias("hour")
    )
    filled_grid = week_grid.join(observed, ["weekday", "hour"], "left").fillna(
        0.0, ["delayed", "days"]
    )

    def window_sum(column: str, *partition_cols: str) -> Column:
        """Sum a column over the 168 hours of the week, optionally partitioned."""
        return F.sum(column).over(Window.partitionBy(*partition_cols))

    daily_mean = coalesce(
        try_divide(window_sum("delayed", "weekday"), window_sum("days", "weekday")),
        try_divide(window_sum("delayed"), window_sum("days")),
    )
    overall_share = try_divide(window_sum("delayed", "hour"), window_sum("delayed"))
    weekday_share = coalesce(
        try_divide("delayed", window_sum("delayed", "weekday")), overall_share
    )
    expected = daily_mean * (
        WEEKDAY_PATTERN_WEIGHT * weekday_share
        + (1 - WEEKDAY_PATTERN_WEIGHT) * overall_share
    )
    return filled_grid.select(
        "weekday", "hour", coalesce(expected, lit(0.0)).alias("expected")
    )


def backtest_forecast(
    flights: DataFrame, cutoff: datetime, horizon: timedelta = HORIZON
) -> DataFrame:
    """Forecast each hour from ``cutoff`` onward, using only flights scheduled before it.

    ``cutoff`` must be on the hour. The output includes actual counts, 0 for hours with no flights.
    """
    arrival = col("scheduled_arrival_utc")
    seasonality = fit_weekly_seasonality(
        count_delayed_per_hour(flights.filter(arrival < cutoff)), cutoff
    )
    actual = count_delayed_per_hour(
        flights.filter((arrival >= cutoff) & (arrival < cutoff + horizon))
    )
    hour_start = timestamp_micros(
        unix_micros(lit(cutoff)) + col("id") * to_micros(HOUR)
    )
    return (
        flights.sparkSession.range(horizon // HOUR)
        .select(hour_start.alias("hour_start"))
        .select("hour_start", *_hour_of_week())
        .join(seasonality, ["weekday", "hour"])
        .join(actual, "hour_start", "left")
        .select(
            "hour_start",
            coalesce("delayed_flights", lit(0)).alias("delayed_flights"),
            F.round("expected", FORECAST_DIGITS).alias("forecast_delayed_flights"),
        )
    )


def _hour_of_week() -> list[Column]:
    weekday = F.weekday(utc_date("hour_start")).cast("long")
    return [weekday.alias("weekday"), utc_hour("hour_start").alias("hour")]
