"""Cluster origin airports by their delay rates across the day."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, coalesce, col, count, floor, lit, when

from apronlake.functions.delays import has_known_bucket, is_delayed
from apronlake.operators.frames import filter_not_null
from apronlake.sources.scratch import checkpoint

# One feature per six-hour period of the UTC day, starting at midnight.
PROFILE_COLUMNS = ("night_share", "morning_share", "afternoon_share", "evening_share")

# K-means initialization samples each partition, so reproducibility requires fixed partitioning.
# There is at most one profile per airport in the reference table, regardless of flight volume.
_NUM_PARTITIONS = 4
_SEED = 7


def build_origin_profiles(
    flights: DataFrame, airports: DataFrame, min_flights: int = 10
) -> DataFrame:
    """Compute each known origin's delay rate per six-hour period, defaulting to its overall rate."""
    delayed_flag = is_delayed().cast("int")
    period_index = floor(col("scheduled_arrival_hour") / (24 // len(PROFILE_COLUMNS)))
    delay_rates = [
        coalesce(avg(when(period_index == i, delayed_flag)), avg(delayed_flag)).alias(
            name
        )
        for i, name in enumerate(PROFILE_COLUMNS)
    ]
    return (
        filter_not_null(flights, "scheduled_arrival_utc")
        .filter(has_known_bucket())
        .groupBy("origin_icao")
        .agg(count("*").alias("flights"), *delay_rates)
        .filter(col("flights") >= min_flights)
        .join(airports, col("origin_icao") == col("icao"))
        .select("origin_icao", *PROFILE_COLUMNS)
    )


def cluster_profiles(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Assign a ``cluster_id`` by running k-means to convergence. Results are deterministic."""
    features_df = checkpoint(
        profiles.repartition(_NUM_PARTITIONS, "origin_icao")
        .sortWithinPartitions("origin_icao")
        .withColumn("features", array_to_vector(array(*PROFILE_COLUMNS)))
    )
    if features_df.isEmpty():
        return profiles.withColumn("cluster_id", lit(0))
    kmeans = KMeans(
        k=num_clusters,
        seed=_SEED,
        initSteps=4,
        maxIter=200,
        tol=1e-9,
        predictionCol="cluster_id",
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")
