"""Streaming tables updated directly from the topic, independently of the warehouse refresh.

Snapshots can arrive days late and none may be dropped, so a watermark could never evict state.
These jobs therefore keep their state in tables partitioned by hour, not in Spark's state store.
Each micro-batch reads only the affected partitions and writes only those it changes, regardless of
history size. All state is merged with min and max, so the result is unaffected by duplicates,
delivery order and batch retries.
"""

from abc import ABC, abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    struct,
    timestamp_seconds,
    unix_date,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from apronlake import schemas
from apronlake.functions.delays import INDUSTRY_THRESHOLD_MINUTES, is_delayed
from apronlake.operators import marts
from apronlake.operators.code_lists import join_code_list
from apronlake.operators.frames import filter_not_null
from apronlake.operators.messages import decode, parse_timestamps, rejected_messages
from apronlake.operators.snapshots import (
    DEDUP_ORDER_COLUMNS,
    latest,
    stage,
    add_calendar_columns,
)
from apronlake.plans.incremental import merge_into
from apronlake.schemas import (
    DOUBLE,
    BOOLEAN,
    FLIGHT_KEY,
    TIMESTAMP,
    LONG,
    STRING,
    record,
)
from apronlake.session import cached, precomputed, run_concurrently
from apronlake.sources.batches import BatchFolder
from apronlake.sources.periods import Period, collect_distinct_periods, format_utc_hour
from apronlake.sources.tables import FolderTable
from apronlake.sources.versions import VersionedTable
from apronlake.streaming.runs import start_foreach_batch
from apronlake.timings import COMMIT_INTERVAL

FLIGHT_KEY_SCHEMA = record(*(schemas.SNAPSHOT[name] for name in FLIGHT_KEY))


def create_hourly_table(
    spark: SparkSession, path: str, schema: StructType
) -> VersionedTable:
    """Create a versioned table with ``schema`` plus an ``hour`` partition column."""
    return VersionedTable(spark, path, record(*schema, hour=STRING), "hour")


def _add_scheduled_hour(df: DataFrame) -> DataFrame:
    return df.withColumn("hour", format_utc_hour("scheduled_arrival_utc"))


def _get_latest_snapshots(snapshots: DataFrame) -> DataFrame:
    return _add_scheduled_hour(latest(snapshots))


class LiveTable(ABC):
    """A topic consumer that stores its tables, quarantine and checkpoint under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._progress = f"{folder}/progress"
        self.rejected = BatchFolder(
            spark, f"{folder}/rejected", schemas.REJECTED_MESSAGE
        )

    @abstractmethod
    def absorb(self, staged: DataFrame, batch_name: str) -> None:
        """Merge a micro-batch of staged snapshots into the stored tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table as of the last completed batch."""

    def start(
        self, messages: DataFrame, interval: timedelta | None = COMMIT_INTERVAL
    ) -> StreamingQuery:
        return start_foreach_batch(messages, self._progress, interval, self._on_batch)

    def _on_batch(self, messages: DataFrame, batch_name: str) -> None:
        payload_if_rejected = when(~col("accepted"), col("payload")).alias("payload")
        decoded = parse_timestamps(decode(messages)).select(
            "message_id",
            "appended_at",
            "accepted",
            payload_if_rejected,
            *schemas.SNAPSHOT.names,
        )
        with precomputed(decoded):
            run_concurrently(
                decoded.sparkSession,
                lambda: self._quarantine(rejected_messages(decoded), batch_name),
                lambda: self.absorb(stage(decoded.filter("accepted")), batch_name),
            )

    def _quarantine(self, rejected: DataFrame, batch_name: str) -> None:
        if not rejected.isEmpty():
            self.rejected.append(rejected, batch_name)


class LiveArrivals(LiveTable):
    """The arrivals table, holding the latest snapshot of each flight."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._flights = create_hourly_table(
            spark, f"{folder}/flights", schemas.RECENT_ARRIVALS
        )

    def absorb(self, staged: DataFrame, batch_name: str) -> None:
        merge_into(self._flights, _add_scheduled_hour(staged), _get_latest_snapshots)

    def read(self) -> DataFrame:
        return self._flights.read().drop("hour")


class SnapshotDeduplicator(LiveTable):
    """Emits each distinct snapshot exactly once to ``output``, which downstream jobs can stream.

    A batch is written to the output before it is recorded as sent, and output writes are idempotent
    per batch, so a failure between the two causes no data loss or duplicates. Duplicates are removed
    before the shuffle, whereas a streaming ``dropDuplicates`` would send all rows of a hot key to
    one task.
    """

    REMEMBERED = record(*schemas.RECENT_ARRIVALS, hour=STRING)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._sent = FolderTable(spark, f"{folder}/sent", self.REMEMBERED, "hour")
        self.output = BatchFolder(spark, f"{folder}/output", schemas.RECENT_ARRIVALS)

    def absorb(self, staged: DataFrame, batch_name: str) -> None:
        snapshots = staged.withColumn("hour", format_utc_hour("ingested_at")).select(
            *self.REMEMBERED.names
        )
        sent_snapshots = self._sent.read_periods(
            collect_distinct_periods(snapshots, "hour")
        )
        with cached(snapshots.distinct().subtract(sent_snapshots)) as new_snapshots:
            if not new_snapshots.isEmpty():
                self.output.append(new_snapshots, batch_name)
                self._sent.append(new_snapshots, batch_name)

    def read(self) -> DataFrame:
        return self.output.read()


class LiveHourlyTrend(LiveTable):
    """The hourly delay trend. Affected hours are recomputed, so revised delays replace old ones."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._flights = create_hourly_table(
            spark, f"{folder}/flights", schemas.RECENT_ARRIVALS
        )
        self._trend = create_hourly_table(
            spark, f"{folder}/trend", schemas.HOURLY_TREND
        )

    def absorb(self, staged: DataFrame, batch_name: str) -> None:
        merge_into(
            self._flights,
            _add_scheduled_hour(staged),
            _get_latest_snapshots,
            self._recount,
        )

    def read(self) -> DataFrame:
        return self._trend.read().drop("hour")

    def _recount(self, flights: DataFrame, _hours: list[Period]) -> None:
        epoch_hours = unix_date("scheduled_arrival_date") * 24 + col(
            "scheduled_arrival_hour"
        )
        hour_start = timestamp_seconds(epoch_hours * 3600)
        trend = marts.delay_by_hour(add_calendar_columns(flights))
        self._trend.replace_periods(
            trend.withColumn("hour", format_utc_hour(hour_start))
        )


class LiveDelayAlerts(LiveTable):
    """Maintains one alert per flight that ever exceeded the delay threshold, with its latest state.

    Flights without an alert are tracked too: a late-arriving older snapshot can raise one,
    and the alert must then show the newer state that was already processed.
    """

    TRACKED_FLIGHT = record(
        *FLIGHT_KEY_SCHEMA,
        raised_at=TIMESTAMP,
        peak_delay_minutes=DOUBLE,
        newest=record(*(schemas.SNAPSHOT[name] for name in DEDUP_ORDER_COLUMNS)),
    )
    ALERT = record(
        *FLIGHT_KEY_SCHEMA,
        raised_at=TIMESTAMP,
        peak_delay_minutes=DOUBLE,
        current_status=STRING,
        current_delay_minutes=DOUBLE,
        still_delayed=BOOLEAN,
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        threshold_minutes: float = INDUSTRY_THRESHOLD_MINUTES,
    ):
        super().__init__(spark, folder)
        self._threshold = threshold_minutes
        self._tracked = create_hourly_table(
            spark, f"{folder}/flights", self.TRACKED_FLIGHT
        )
        self._alerts = create_hourly_table(spark, f"{folder}/alerts", self.ALERT)

    def absorb(self, staged: DataFrame, batch_name: str) -> None:
        exceeds_threshold = col("delay_minutes") > self._threshold
        observations = filter_not_null(staged, *schemas.SNAPSHOT_KEY).withColumns(
            {
                "raised_at": when(exceeds_threshold, col("ingested_at")),
                "peak_delay_minutes": when(exceeds_threshold, col("delay_minutes")),
                "newest": struct(*DEDUP_ORDER_COLUMNS),
            }
        )
        merge_into(
            self._tracked,
            _add_scheduled_hour(observations),
            self._per_flight,
            self._raise_alerts,
        )

    def read(self) -> DataFrame:
        return self._alerts.read().drop("hour")

    @staticmethod
    def _per_flight(observations: DataFrame) -> DataFrame:
        return observations.groupBy(*FLIGHT_KEY, "hour").agg(
            F.min("raised_at").alias("raised_at"),
            F.max("peak_delay_minutes").alias("peak_delay_minutes"),
            F.max("newest").alias("newest"),
        )

    def _raise_alerts(self, tracked_flights: DataFrame, _hours: list[Period]) -> None:
        current_delay = col("newest.delay_minutes")
        alerts = filter_not_null(tracked_flights, "raised_at").withColumns(
            {
                "current_status": col("newest.status"),
                "current_delay_minutes": current_delay,
                "still_delayed": (current_delay > self._threshold).eqNullSafe(True),
            }
        )
        self._alerts.replace_periods(alerts)


class LiveCountryWindows(LiveTable):
    """Counts total and delayed flights per origin country over sliding windows of poll time.

    The state has one row per window, country and flight. Distinct flights are therefore counted
    as rows, and a high-traffic country's flights are never collected into a single set.
    """

    WINDOW_FLIGHT = record(
        *FLIGHT_KEY_SCHEMA,
        window_start=TIMESTAMP,
        country=STRING,
        delayed=BOOLEAN,
        delay_minutes=DOUBLE,
    )
    COUNTRY_WINDOW = record(
        window_start=TIMESTAMP,
        country=STRING,
        flights=LONG,
        delayed_flights=LONG,
        max_delay_minutes=DOUBLE,
    )
    _GROUP = ("hour", "window_start", "country")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        airports: DataFrame,
        window_duration: str = "60 minutes",
        step: str = "15 minutes",
    ):
        super().__init__(spark, folder)
        self._airports = airports
        self._window = window("ingested_at", window_duration, step)
        self._seen = create_hourly_table(spark, f"{folder}/flights", self.WINDOW_FLIGHT)
        self._windows = create_hourly_table(
            spark, f"{folder}/windows", self.COUNTRY_WINDOW
        )

    def absorb(self, staged: DataFrame, batch_name: str) -> None:
        keyed_snapshots = filter_not_null(staged, *schemas.SNAPSHOT_KEY)
        observations = (
            join_code_list(
                keyed_snapshots, "origin_icao", self._airports, country=col("country")
            )
            .withColumn("window_start", self._window["start"])
            .withColumns(
                {"hour": format_utc_hour("window_start"), "delayed": is_delayed()}
            )
        )
        merge_into(self._seen, observations, self._per_flight, self._recount)

    def read(self) -> DataFrame:
        return self._windows.read().drop("hour")

    def _per_flight(self, observations: DataFrame) -> DataFrame:
        return observations.groupBy(*self._GROUP, *FLIGHT_KEY).agg(
            bool_or("delayed").alias("delayed"),
            F.max("delay_minutes").alias("delay_minutes"),
        )

    def _recount(self, flights: DataFrame, _hours: list[Period]) -> None:
        windows = flights.groupBy(*self._GROUP).agg(
            count("*").alias("flights"),
            count_if("delayed").alias("delayed_flights"),
            F.max("delay_minutes").alias("max_delay_minutes"),
        )
        self._windows.replace_periods(windows)
