"""Reports on airlines, origins, routes and weekly patterns."""

from pyspark.sql import DataFrame, SparkSession

from apronlake.analytics import congestion, origins, punctuality, sketches
from apronlake.sources.dataset import Dataset
from apronlake.sources.scratch import create_scratch_folder
from apronlake.sources.tables import FolderTable


def airline_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cancellations, punctuality under both rules and typical and tail delay by airline."""
    dataset = Dataset(spark, data_dir)
    return punctuality.airline_punctuality(dataset.flights(), dataset.table("airlines"))


def delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each origin's delay distribution across severity bands."""
    return punctuality.delay_histogram(Dataset(spark, data_dir).flights())


def delay_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate flights and delays in a cube over origin, airline and date."""
    return punctuality.delay_cube(Dataset(spark, data_dir).flights())


def weekday_hour_profile(
    spark: SparkSession, data_dir: str, time_zone: str = "Europe/Paris"
) -> DataFrame:
    """Report traffic and delay by weekday and hour in the airport's local time zone."""
    return punctuality.weekday_hour_profile(
        Dataset(spark, data_dir).flights(), time_zone
    )


def frequent_delayed_routes(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Return the airline-origin pairs that account for a notable share of all delayed flights."""
    routes = punctuality.frequent_delayed_routes(
        Dataset(spark, data_dir).flights(), min_share
    )
    return routes.withColumnRenamed("delayed_flights", "approx_delayed_flights")


def arrival_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's delay with surrounding traffic and the delays of preceding arrivals."""
    return congestion.arrival_congestion(Dataset(spark, data_dir).flights())


def origin_rolling_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each origin's delay over a rolling seven-day window."""
    return origins.compute_rolling_delay(Dataset(spark, data_dir).flights())


def weekly_origin_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top ten origins by delay minutes, with their previous week's rank."""
    return origins.rank_origins_by_week(Dataset(spark, data_dir).flights())


def origin_delay_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which an origin's delay was far above its recent baseline."""
    return origins.detect_delay_anomalies(Dataset(spark, data_dir).flights())


def origin_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group origin codes that refer to the same airport, based on shared names."""
    return origins.group_origin_aliases(Dataset(spark, data_dir).table("raw_arrivals"))


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate delay percentiles for each origin."""
    return sketches.compute_delay_percentiles(Dataset(spark, data_dir).flights())


def approx_distinct_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches per origin and estimate daily, weekly and total distinct flights."""
    sketch_table = FolderTable(
        spark, create_scratch_folder(spark, "sketches"), sketches.DAILY_SKETCH_SCHEMA
    )
    sketch_table.replace(
        sketches.build_daily_flight_sketches(Dataset(spark, data_dir).snapshots())
    )
    return sketches.estimate_distinct_flights(sketch_table.read())
