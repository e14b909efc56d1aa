"""Predict a flight's final delay by correcting the bias in the provider's first estimate.

Early estimates understate delay, and the bias grows with lead time and estimate size. The model
is a sum of lookup tables, each holding the median residuals of the preceding stages. The median
minimizes absolute error and is robust to outliers such as delays that are off by a day.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from apronlake.analytics.histories import get_completed_flights
from apronlake.functions.delays import band, is_estimate
from apronlake.functions.times import MINUTE, elapsed_time
from apronlake.operators.frames import join_lookup
from apronlake.operators.quantiles import quantile, add_rank_ranges
from apronlake.operators.snapshots import observations
from apronlake.schemas import FLIGHT_KEY
from apronlake.session import cached
from apronlake.sources.scratch import checkpoint

# Inclusive upper bin edges, in minutes, for lead time and estimated delay.
LEAD_TIME_BIN_EDGES = (-15, 0, 15, 30, 60, 120, 180)
ESTIMATE_BIN_EDGES = (-15, -5, 0, 5, 15, 30, 60, 120)

# Each stage's grouping keys and smoothing count: the flight count at which a group's weight is 0.5.
STAGES = (
    (("lead_band", "estimate_band"), 3),
    (("airline_icao", "lead_band"), 20),
)


def get_first_estimates(staged_df: DataFrame) -> DataFrame:
    """Return each flight's earliest estimate with its airline, lead time bin and estimate bin."""
    first_estimates = (
        observations(staged_df)
        .filter(is_estimate())
        .groupBy(*FLIGHT_KEY)
        .agg(
            F.min(struct("ingested_at", "delay_minutes", "airline_icao")).alias("first")
        )
    )
    estimate = col("first.delay_minutes")
    lead_time = elapsed_time("first.ingested_at", "scheduled_arrival_utc", MINUTE)
    return first_estimates.select(
        *FLIGHT_KEY,
        "first.airline_icao",
        estimate.alias("first_estimate_minutes"),
        band(lead_time, LEAD_TIME_BIN_EDGES).alias("lead_band"),
        band(estimate, ESTIMATE_BIN_EDGES).alias("estimate_band"),
    )


def predict_final_delay(train_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Add ``predicted_delay_minutes`` to the first estimates in ``scoring_df``.

    ``train_df`` contains first estimates labeled with the actual ``final_delay_minutes``.
    """
    prediction = col("predicted_delay_minutes")
    residual = (col("final_delay_minutes") - prediction).alias("unexplained")

    with cached(train_df):
        train_df, scoring_df = (
            df.withColumn("predicted_delay_minutes", col("first_estimate_minutes"))
            for df in (train_df, scoring_df)
        )
        for keys, smoothing_count in STAGES:
            residual_counts = train_df.groupBy(*keys, residual).count()
            ranked_df = add_rank_ranges(residual_counts, keys, "unexplained", "count")
            weight = F.sum("count") / (F.sum("count") + smoothing_count)
            correction = (quantile("unexplained", 0.5) * weight).alias("correction")
            corrections_df = checkpoint(ranked_df.groupBy(*keys).agg(correction))
            corrected_prediction = prediction + coalesce("correction", lit(0.0))
            train_df, scoring_df = (
                join_lookup(df, corrections_df, keys, "left")
                .withColumn("predicted_delay_minutes", corrected_prediction)
                .drop("correction")
                for df in (train_df, scoring_df)
            )
    return scoring_df


def backtest_final_delay(staged_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on flights scheduled before ``cutoff``; return predictions and actuals for the rest."""
    final_delays = get_completed_flights(staged_df).select(
        *FLIGHT_KEY, col("delay_minutes").alias("final_delay_minutes")
    )
    labeled_df = get_first_estimates(staged_df).join(final_delays, list(FLIGHT_KEY))
    is_train = col("scheduled_arrival_utc") < cutoff
    return predict_final_delay(
        labeled_df.filter(is_train), labeled_df.filter(~is_train)
    ).select(
        *FLIGHT_KEY,
        "first_estimate_minutes",
        "final_delay_minutes",
        "predicted_delay_minutes",
    )
