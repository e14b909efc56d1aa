"""Delay models. Predictive models are trained on data before a cutoff and evaluated after it."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from apronlake.learning import clusters, effects
from apronlake.learning.delay_risk import backtest_delay_risk
from apronlake.learning.final_delay import backtest_final_delay
from apronlake.learning.forecast import backtest_forecast
from apronlake.sources.dataset import Dataset

DEFAULT_CUTOFF = datetime(2026, 3, 16, tzinfo=UTC)


def origin_airline_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the delay minutes attributable to each origin and each airline."""
    return effects.origin_airline_effects(Dataset(spark, data_dir).flights())


def origin_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group origins into four clusters by their time-of-day delay profile."""
    dataset = Dataset(spark, data_dir)
    profiles = clusters.build_origin_profiles(
        dataset.flights(), dataset.table("airports")
    )
    return clusters.cluster_profiles(profiles)


def delay_risk_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the delay probability of each flight after the cutoff from its schedule."""
    return backtest_delay_risk(Dataset(spark, data_dir).flights(), cutoff)


def final_delay_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the final delay of each flight after the cutoff from its first estimate."""
    return backtest_final_delay(Dataset(spark, data_dir).snapshots(), cutoff)


def hourly_delay_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast the number of delayed arrivals per hour for the two weeks after the cutoff."""
    return backtest_forecast(Dataset(spark, data_dir).flights(), cutoff)
