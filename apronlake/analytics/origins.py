"""Delay trends by origin airport, and origin code alias resolution.

Window functions run over daily or weekly aggregates per origin, so even the busiest origin
contributes at most one row per date to a window partition.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    greatest,
    isnull,
    lit,
    lower,
    min_by,
    row_number,
    stddev_samp,
    struct,
    try_divide,
    unix_date,
    unix_micros,
    upper,
)

from apronlake.functions.delays import delay_total_aggs, two_decimals
from apronlake.functions.text import trim_white_space
from apronlake.functions.times import week_start
from apronlake.operators.frames import join_lookup, filter_not_null
from apronlake.operators.graphs import connected_components
from apronlake.sources.scratch import checkpoint

_ORIGIN_DAY_KEYS = ("origin_icao", "scheduled_arrival_date")


def _date_range_window(first: int, last: int) -> WindowSpec:
    """Return a per-origin range window over calendar-day offsets ``first`` through ``last``."""
    date_window = Window.partitionBy("origin_icao").orderBy(
        unix_date("scheduled_arrival_date")
    )
    return date_window.rangeBetween(first, last)


def compute_rolling_delay(flights: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute trailing ``window_days`` flight and delay metrics per origin and arrival date."""
    daily = (
        filter_not_null(flights, *_ORIGIN_DAY_KEYS)
        .groupBy(*_ORIGIN_DAY_KEYS)
        .agg(*delay_total_aggs())
    )
    window = _date_range_window(1 - window_days, 0)
    avg_delay = try_divide(
        F.sum("delay_sum").over(window), F.sum("measured_flights").over(window)
    )
    return daily.select(
        *_ORIGIN_DAY_KEYS,
        col("total_flights").alias("day_flights"),
        F.sum("total_flights").over(window).alias("total_flights"),
        F.sum("delayed_flights").over(window).alias("delayed_flights"),
        avg_delay.alias("avg_delay_minutes"),
        F.max("max_delay_minutes").over(window).alias("max_delay_minutes"),
    )


def detect_delay_anomalies(
    flights: DataFrame,
    baseline_days: int = 28,
    min_baseline_days: int = 7,
    z_threshold: float = 3,
) -> DataFrame:
    """Find days when an origin's mean delay is far above its trailing baseline of daily means.

    The score is a z-score. The standard deviation has a floor of one minute so that low-variance
    origins are not flagged for small changes.
    """
    mean_col = "avg_delay_minutes"
    daily = (
        filter_not_null(flights, *_ORIGIN_DAY_KEYS, "delay_minutes")
        .groupBy(*_ORIGIN_DAY_KEYS)
        .agg(count("*").alias("flights"), avg("delay_minutes").alias(mean_col))
    )
    baseline_window = _date_range_window(-baseline_days, -1)
    with_baseline = daily.withColumns(
        {
            "baseline_days": count(mean_col).over(baseline_window),
            "baseline_mean": avg(mean_col).over(baseline_window),
            "baseline_stddev": stddev_samp(mean_col).over(baseline_window),
        }
    )
    z_score = (col(mean_col) - col("baseline_mean")) / greatest(
        "baseline_stddev", lit(1.0)
    )
    return with_baseline.withColumn("score", z_score).filter(
        (col("baseline_days") >= min_baseline_days) & (col("score") > z_threshold)
    )


def rank_origins_by_week(flights: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each week's ``top_n`` origins by total delay, with their previous week's rank."""
    late_flights = filter_not_null(flights, *_ORIGIN_DAY_KEYS).filter(
        col("delay_minutes") > 0
    )
    weekly = late_flights.groupBy(
        week_start("scheduled_arrival_date").alias("week_start"), "origin_icao"
    ).agg(
        count("*").alias("late_flights"),
        two_decimals(F.sum("delay_minutes")).alias("total_delay_minutes"),
    )
    rank_window = Window.partitionBy("week_start").orderBy(
        desc("total_delay_minutes"), "origin_icao"
    )
    origin_window = Window.partitionBy("origin_icao").orderBy(unix_date("week_start"))
    ranked = weekly.withColumn("place", row_number().over(rank_window))
    return ranked.select(
        "week_start",
        "place",
        "origin_icao",
        "late_flights",
        "total_delay_minutes",
        F.max("place").over(origin_window.rangeBetween(-7, -7)).alias("previous_place"),
    ).filter(col("place") <= top_n)


def group_origin_aliases(snapshots: DataFrame) -> DataFrame:
    """Group origin codes linked by shared names and identify each group's current code.

    Codes and names are trimmed and compared case-insensitively. The current code is the most
    recently seen. Each code is linked only to the minimum code with the same name, which avoids
    pairwise edges for common names.
    """
    code_name_counts = snapshots.groupBy("origin_icao", "origin_name").agg(
        count("*").alias("snapshots"), F.max("ingested_at").alias("last_seen_at")
    )
    normalized = code_name_counts.select(
        upper(trim_white_space("origin_icao")).alias("node"),
        lower(trim_white_space("origin_name")).alias("name"),
        "snapshots",
        "last_seen_at",
    )
    code_usage = checkpoint(normalized.filter(col("node") != ""))

    named_codes = code_usage.filter(col("name") != "").select("node", "name")
    min_code_per_name = named_codes.groupBy("name").agg(F.min("node").alias("other"))
    components = connected_components(
        join_lookup(named_codes, min_code_per_name, ["name"])
    )

    codes = (
        code_usage.groupBy("node")
        .agg(
            F.sum("snapshots").alias("snapshots"),
            F.max("last_seen_at").alias("last_seen_at"),
        )
        .join(components, "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    latest_first_key = struct(
        isnull("last_seen_at"), -unix_micros("last_seen_at"), "node"
    )
    groups = codes.groupBy("component").agg(
        min_by("node", latest_first_key).alias("current_icao"),
        count("*").alias("group_size"),
    )
    return join_lookup(codes, groups, ["component"]).select(
        col("node").alias("origin_icao"),
        "current_icao",
        "group_size",
        "snapshots",
        "last_seen_at",
    )
