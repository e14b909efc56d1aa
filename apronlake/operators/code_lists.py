"""Enrichment from the airport and airline code lookup tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


def join_code_list(
    df: DataFrame, join_key: str, code_list: DataFrame, **fields: Column
) -> DataFrame:
    """Left join ``fields`` from ``code_list`` on an exact match of ``join_key`` to ``icao``.

    Unmatched rows get nulls. No broadcast hint is set: Spark broadcasts the table if it is within
    ``spark.sql.autoBroadcastJoinThreshold``, and otherwise shuffles and splits skewed partitions.
    """
    lookup = code_list.select(
        col("icao").alias("_icao"),
        *(value.alias(name) for name, value in fields.items())
    )
    return df.join(lookup, col(join_key) == col("_icao"), "left").drop("_icao")


def add_iata_codes(
    snapshots: DataFrame, airports: DataFrame, airlines: DataFrame
) -> DataFrame:
    """Add the passenger-facing ``origin_iata`` and ``airline_iata`` codes."""
    with_origin = join_code_list(
        snapshots, "origin_icao", airports, origin_iata=col("iata")
    )
    return join_code_list(
        with_origin, "airline_icao", airlines, airline_iata=col("iata")
    )
