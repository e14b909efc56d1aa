"""Punctuality by airline, origin, route and time. Each report expects one row per flight."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    floor,
    grouping,
    hour,
    lit,
    try_divide,
    weekday,
    when,
)

from apronlake.functions.delays import (
    INDUSTRY_THRESHOLD_MINUTES,
    STRICT_THRESHOLD_MINUTES,
    band,
    delay_total_aggs,
    flight_count_aggs,
    is_delayed,
)
from apronlake.functions.times import to_local_ntz
from apronlake.operators.code_lists import join_code_list
from apronlake.operators.frames import filter_not_null
from apronlake.operators.quantiles import quantile, add_rank_ranges

# Upper bounds of the severity bins, in minutes of delay.
SEVERITY_BIN_EDGES = (-15, 0, 15, 30, 60, 120, 180)


def airline_punctuality(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Compute cancellations, punctuality and exact median and 90th-percentile delay per airline.

    Punctuality and delay cover only *measured* flights: not cancelled, with a non-null delay.
    """
    is_cancelled = col("status").eqNullSafe("cancelled")
    delay = col("delay")
    measured_count = col("measured")
    delay_counts = (
        flights.withColumn("delay", when(~is_cancelled, col("delay_minutes")))
        .groupBy("airline_icao", "delay")
        .agg(
            count("*").alias("flights"),
            count_if(is_cancelled).alias("cancelled"),
            count(delay).alias("measured"),
        )
    )
    share_aggs = [
        try_divide(
            F.sum(measured_count * (delay <= threshold).cast("int")),
            F.sum(measured_count),
        ).alias(name)
        for name, threshold in (
            ("on_time_share", STRICT_THRESHOLD_MINUTES),
            ("within_15_share", INDUSTRY_THRESHOLD_MINUTES),
        )
    ]
    metrics = (
        add_rank_ranges(delay_counts, ["airline_icao"], "delay", "measured")
        .groupBy("airline_icao")
        .agg(
            F.sum("flights").alias("total_flights"),
            F.sum("cancelled").alias("cancelled_flights"),
            F.sum(measured_count).alias("measured_flights"),
            *share_aggs,
            quantile("delay", 0.5).alias("median_delay_minutes"),
            quantile("delay", 0.9).alias("p90_delay_minutes"),
        )
    )
    enriched = join_code_list(
        metrics, "airline_icao", airlines, airline_name=col("airline_name")
    )
    return enriched.select("airline_icao", "airline_name", *metrics.columns[1:])


def delay_histogram(
    flights: DataFrame, bin_edges: Sequence[float] = SEVERITY_BIN_EDGES
) -> DataFrame:
    """Build a delay histogram per origin. Each bin includes its upper bound."""
    bin_counts = (
        filter_not_null(flights, "delay_minutes")
        .groupBy("origin_icao", band(col("delay_minutes"), bin_edges).alias("band"))
        .agg(count("*").alias("flights"))
    )
    origin_window = Window.partitionBy("origin_icao")
    origin_total = F.sum("flights").over(origin_window)
    return bin_counts.withColumns(
        {
            "share": col("flights") / origin_total,
            "cumulative_share": F.sum("flights").over(origin_window.orderBy("band"))
            / origin_total,
        }
    )


def delay_cube(flights: DataFrame) -> DataFrame:
    """Build a cube of flight and delay metrics over origin, airline and date.

    The ``by_`` flags distinguish subtotals from null dimension values. Flights are pre-aggregated
    at the finest grain, so the cube's eightfold expansion applies only to the aggregated rows.
    """
    dimension_flags = {
        "origin_icao": "by_origin",
        "airline_icao": "by_airline",
        "scheduled_arrival_date": "by_date",
    }
    measures = {
        "total_flights": F.sum("total_flights"),
        "delayed_flights": F.sum("delayed_flights"),
        "avg_delay_minutes": try_divide(F.sum("delay_sum"), F.sum("measured_flights")),
        "max_delay_minutes": F.max("max_delay_minutes"),
    }
    pre_aggregated = flights.groupBy(*dimension_flags).agg(*delay_total_aggs())
    cube = pre_aggregated.cube(*dimension_flags).agg(
        *(
            (grouping(dimension) == 0).alias(flag)
            for dimension, flag in dimension_flags.items()
        ),
        *(measure.alias(name) for name, measure in measures.items()),
    )
    return cube.select(*dimension_flags.values(), *dimension_flags, *measures)


def weekday_hour_profile(flights: DataFrame, time_zone: str) -> DataFrame:
    """Compute traffic and delay for all 168 hours of the week in ``time_zone``; Monday is 1."""
    local_time = to_local_ntz("scheduled_arrival_utc", time_zone)
    hourly_metrics = (
        filter_not_null(flights, "scheduled_arrival_utc")
        .groupBy((weekday(local_time) * 24 + hour(local_time)).alias("id"))
        .agg(*flight_count_aggs(), avg("delay_minutes").alias("avg_delay_minutes"))
    )
    all_hours = flights.sparkSession.range(7 * 24).join(hourly_metrics, "id", "left")
    return all_hours.select(
        (floor(col("id") / 24) + 1).cast("int").alias("local_weekday"),
        (col("id") % 24).cast("int").alias("local_hour"),
        coalesce("total_flights", lit(0)).alias("total_flights"),
        coalesce("delayed_flights", lit(0)).alias("delayed_flights"),
        "avg_delay_minutes",
    )


def frequent_delayed_routes(flights: DataFrame, min_share: float) -> DataFrame:
    """Find airline and origin pairs that account for at least ``min_share`` of delayed flights.

    Route cardinality is low, so exact counts cost no more than a frequency sketch would.
    """
    route_keys = ["airline_icao", "origin_icao"]
    route_counts = (
        filter_not_null(flights.filter(is_delayed()), *route_keys)
        .groupBy(*route_keys)
        .agg(count("*").alias("delayed_flights"))
    )
    total_delayed = route_counts.select(F.sum("delayed_flights")).scalar()
    return route_counts.filter(col("delayed_flights") / total_delayed >= min_share)
