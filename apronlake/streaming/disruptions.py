"""Sessionize delayed flight snapshots into disruption episodes per origin airport."""

from collections.abc import Collection
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    exists,
    explode,
    lag,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    transform,
    when,
)

from apronlake.functions.delays import INDUSTRY_THRESHOLD_MINUTES
from apronlake.functions.times import HOUR, SECOND, periods_since_epoch, shift_timestamp
from apronlake.operators.frames import join_lookup, filter_not_null
from apronlake.plans.incremental import merge_into
from apronlake.schemas import DOUBLE, FLIGHT_KEY, TIMESTAMP, LONG, STRING, record
from apronlake.session import cached
from apronlake.sources.periods import (
    Period,
    collect_distinct_periods,
    format_utc_hour,
    in_periods,
)
from apronlake.streaming.live_tables import (
    FLIGHT_KEY_SCHEMA,
    LiveTable,
    create_hourly_table,
)

MAX_GAP = timedelta(minutes=30)

_EPOCH = datetime(1970, 1, 1)

DELAY_OBSERVATION_SCHEMA = record(
    *FLIGHT_KEY_SCHEMA,
    origin_icao=STRING,
    slot=LONG,
    first_seen_at=TIMESTAMP,
    last_seen_at=TIMESTAMP,
    delay_minutes=DOUBLE,
)
EPISODE_SCHEMA = record(
    origin_icao=STRING,
    started_at=TIMESTAMP,
    last_seen_at=TIMESTAMP,
    flights=LONG,
    peak_delay_minutes=DOUBLE,
)


class LiveDisruptions(LiveTable):
    """Sessionizes each origin's delayed snapshots into episodes, split at gaps over ``max_gap``.

    Time is bucketed into slots of length ``max_gap``, so each slot belongs to a single episode.
    The state holds one observation per origin, slot and flight. Unlike ``session_window``, which
    sorts all rows of an origin in one task, this sorts only the slots' first and last timestamps.
    Episodes are partitioned by end hour, so updates never scan those that ended long before.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        threshold_minutes: float = INDUSTRY_THRESHOLD_MINUTES,
        max_gap: timedelta = MAX_GAP,
    ):
        super().__init__(spark, folder)
        self._threshold = threshold_minutes
        self._gap = max_gap
        self._sightings = create_hourly_table(
            spark, f"{folder}/sightings", DELAY_OBSERVATION_SCHEMA
        )
        self._episodes = create_hourly_table(
            spark, f"{folder}/episodes", EPISODE_SCHEMA
        )

    def absorb(self, staged_df: DataFrame, batch_id: str) -> None:
        delayed_df = staged_df.filter(col("delay_minutes") > self._threshold)
        observations_df = filter_not_null(
            delayed_df, "origin_icao", "ingested_at"
        ).withColumns(
            {
                "hour": format_utc_hour("ingested_at"),
                "slot": periods_since_epoch("ingested_at", self._gap),
                "first_seen_at": col("ingested_at"),
                "last_seen_at": col("ingested_at"),
            }
        )
        merge_into(self._sightings, observations_df, self._per_sighting, self._regroup)

    def read(self) -> DataFrame:
        return self._episodes.read().drop("hour")

    @staticmethod
    def _per_sighting(observations_df: DataFrame) -> DataFrame:
        return observations_df.groupBy("hour", "origin_icao", "slot", *FLIGHT_KEY).agg(
            F.min("first_seen_at").alias("first_seen_at"),
            F.max("last_seen_at").alias("last_seen_at"),
            F.max("delay_minutes").alias("delay_minutes"),
        )

    def _regroup(self, observations_df: DataFrame, hours: list[Period]) -> None:
        """Recompute episodes within ``max_gap`` of the changed hours; no others can be affected.

        These episodes may span additional hours, whose observations are also read. Any episode
        truncated by this partial read is not near a changed hour, so its existing row is kept.
        """
        start_hour = _lookback_start_hour(min(hours), self._gap)
        recent_df = self._episodes.read_periods(
            [h for h in self._episodes.periods() if h >= start_hour]
        )
        is_affected = self._near(hours)
        existing_df = recent_df.filter(is_affected)
        epoch_hours = sequence(
            *(
                periods_since_epoch(column, HOUR)
                for column in ("started_at", "last_seen_at")
            )
        )
        hour_array = transform(
            epoch_hours,
            lambda n: format_utc_hour(timestamp_seconds(n * (HOUR // SECOND))),
        )
        spanned_hours = collect_distinct_periods(
            existing_df.select(explode(hour_array).alias("hour")), "hour"
        )
        context_df = self._sightings.read_periods({*spanned_hours} - {*hours})

        with cached(
            self._group(observations_df.unionByName(context_df)).filter(is_affected)
        ) as recomputed_df:
            row_counts_df = (
                existing_df.unionByName(recomputed_df)
                .groupBy(*existing_df.columns)
                .count()
            )
            if changed_hours := collect_distinct_periods(
                row_counts_df.filter("count = 1"), "hour"
            ):
                episodes_df = recent_df.filter(~is_affected).unionByName(recomputed_df)
                self._episodes.replace_periods(
                    episodes_df.filter(in_periods("hour", changed_hours)), changed_hours
                )

    def _near(self, hours: Collection[Period]) -> Column:
        first_hour = periods_since_epoch(
            shift_timestamp("started_at", -self._gap), HOUR
        )
        last_hour = periods_since_epoch(
            shift_timestamp("last_seen_at", self._gap), HOUR
        )
        epoch_hours = [
            (datetime.fromisoformat(hour) - _EPOCH) // HOUR for hour in hours
        ]
        return exists(
            lit(epoch_hours), lambda hour: hour.between(first_hour, last_hour)
        )

    def _group(self, observations_df: DataFrame) -> DataFrame:
        slot_key = ["origin_icao", "slot"]
        slots_df = observations_df.groupBy(*slot_key).agg(
            F.min("first_seen_at").alias("first"), F.max("last_seen_at").alias("last")
        )
        window = Window.partitionBy("origin_icao").orderBy("slot")
        is_within_gap = col("first") <= shift_timestamp(
            lag("last").over(window), self._gap
        )
        boundaries_df = slots_df.withColumn(
            "opens_at", when(is_within_gap, None).otherwise(col("first"))
        )
        starts_df = boundaries_df.select(
            *slot_key, F.max("opens_at").over(window).alias("started_at")
        )
        return (
            join_lookup(observations_df, starts_df, slot_key)
            .groupBy("origin_icao", "started_at")
            .agg(
                F.max("last_seen_at").alias("last_seen_at"),
                count_distinct(struct(*FLIGHT_KEY)).alias("flights"),
                F.max("delay_minutes").alias("peak_delay_minutes"),
            )
            .withColumn("hour", format_utc_hour("last_seen_at"))
        )


def _lookback_start_hour(hour: str, gap: timedelta) -> str:
    start = max(datetime.fromisoformat(hour), datetime.min + gap)
    return (start - gap).isoformat(timespec="hours")
