"""Approximate percentiles and distinct counts from bounded-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    percentile_approx,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from apronlake.functions.times import week_start
from apronlake.operators.frames import filter_not_null
from apronlake.schemas import (
    BINARY,
    DATE,
    FLIGHT_KEY,
    LONG,
    SNAPSHOT_KEY,
    STRING,
    record,
)

DAILY_SKETCH_SCHEMA = record(
    origin_icao=STRING, ingested_date=DATE, snapshots=LONG, flights=BINARY
)

# A sketch retains at most 2**14 hashes. It is exact up to that many flights, and has a standard
# error of 0.8% above that.
SKETCH_SIZE_BITS = 14

# The reciprocal of the maximum relative rank error of an approximate percentile.
PERCENTILE_ACCURACY = 2000


def compute_delay_percentiles(flights: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 delay per origin. Results are observed values, not interpolated."""
    percentiles = (50, 90, 99)
    estimates = percentile_approx(
        "delay_minutes",
        [percentile / 100 for percentile in percentiles],
        PERCENTILE_ACCURACY,
    )
    percentile_aggs = [
        estimates[i].alias(f"p{percentile}_delay_minutes")
        for i, percentile in enumerate(percentiles)
    ]
    measured_flights = filter_not_null(flights, "delay_minutes")
    return measured_flights.groupBy("origin_icao").agg(
        count("*").alias("flights"), *percentile_aggs
    )


def build_daily_flight_sketches(
    staged: DataFrame, size_bits: int = SKETCH_SIZE_BITS
) -> DataFrame:
    """Build a mergeable sketch of distinct flights per origin and ingestion day.

    A theta sketch retains the smallest hashes of its set, so unlike a running HyperLogLog estimate
    it is unaffected by row order, duplicates or partitioning.
    """
    return (
        filter_not_null(staged, *SNAPSHOT_KEY, "origin_icao")
        .groupBy("origin_icao", "ingested_date")
        .agg(
            count("*").alias("snapshots"),
            theta_sketch_agg(xxhash64(*FLIGHT_KEY), size_bits).alias("flights"),
        )
    )


def estimate_distinct_flights(
    sketches: DataFrame, size_bits: int = SKETCH_SIZE_BITS
) -> DataFrame:
    """Merge daily sketches to estimate each origin's daily, weekly and overall distinct flights."""
    day = col("ingested_date")
    period_starts = {"day": day, "week": week_start(day), "all": lit(None).cast("date")}
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    merged_sketch = theta_union_agg("flights", size_bits)
    return (
        sketches.select("*", inline(array(*periods)))
        .groupBy("origin_icao", "grain", "period_start")
        .agg(
            F.sum("snapshots").alias("snapshots"),
            theta_sketch_estimate(merged_sketch).alias("approx_flights"),
        )
    )
