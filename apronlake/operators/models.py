"""Registry of the five warehouse models: two views over the raw table and three marts."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit
from pyspark.sql.types import StructType

from apronlake import schemas
from apronlake.functions.delays import flight_count_aggs
from apronlake.operators import marts
from apronlake.operators.frames import union_all
from apronlake.operators.snapshots import latest, stage


@dataclass(frozen=True)
class Mart:
    """A materialized model's schema and the function that builds it from the latest state."""

    schema: StructType
    build: Callable[[DataFrame], DataFrame]


STAGING_VIEW = "stage_arrivals"
LATEST_VIEW = "latest_arrivals"
ARRIVALS_MART = "recent_arrivals"
MARTS = {
    ARRIVALS_MART: Mart(schemas.RECENT_ARRIVALS, marts.recent_arrivals),
    "delay_distribution": Mart(schemas.DELAY_DISTRIBUTION, marts.delay_distribution),
    "delay_trend": Mart(schemas.DELAY_TREND, marts.delay_trend),
}


def define_views(raw: DataFrame) -> dict[str, DataFrame]:
    """Define the staging and latest-state views over a raw table."""
    staged = stage(raw)
    return {STAGING_VIEW: staged, LATEST_VIEW: latest(staged)}


def define_models(raw: DataFrame) -> dict[str, DataFrame]:
    """Define all five models over a raw table without materializing them."""
    views = define_views(raw)
    return views | {
        name: mart.build(views[LATEST_VIEW]) for name, mart in MARTS.items()
    }


def control_totals(model: DataFrame) -> list[Column]:
    """Return aggregates for a model's row count and the total and delayed flights it represents."""
    if "total_flights" in model.columns:
        flight_aggs = [
            coalesce(F.sum(name), lit(0)).alias(name)
            for name in ("total_flights", "delayed_flights")
        ]
    else:
        flight_aggs = flight_count_aggs()
    return [count("*").alias("row_count"), *flight_aggs]


def summarize_models(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return control totals per model. Flight totals must reconcile downstream of staging."""
    return union_all(
        model.agg(*control_totals(model)).select(
            lit(name).alias("model"),
            lit("table" if name in MARTS else "view").alias("materialized"),
            "*",
        )
        for name, model in models.items()
    )
