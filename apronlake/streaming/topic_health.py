"""Topic health metrics aggregated over tumbling windows."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, window
from pyspark.sql.streaming import StreamingQuery

from apronlake.functions.times import shift_timestamp, utc_date
from apronlake.operators.checks import (
    BUCKET_CHECK,
    FLIGHT_NUMBER_CHECK,
    POLL_TIME_CHECK,
)
from apronlake.operators.messages import decode, parse_timestamps
from apronlake.operators.snapshots import clean_snapshots
from apronlake.plans.incremental import merge_into
from apronlake.schemas import DATE, TIMESTAMP, LONG, record
from apronlake.session import cached, session_settings
from apronlake.sources.versions import VersionedTable
from apronlake.streaming.runs import start_foreach_batch
from apronlake.timings import COMMIT_INTERVAL, REFRESH_INTERVAL

# Use few partitions: only partial aggregates are shuffled, and each shuffle partition commits
# a state store per batch.
_STATE_PARTITION_SETTINGS = {"spark.sql.shuffle.partitions": "4"}


class TopicHealthMonitor:
    """Counts messages, rejects, late snapshots and failed staging checks per window of broker time.

    Running totals are kept in Spark's state store, so each message is counted once across restarts.
    There is no watermark, so late messages are never dropped; state is still one row per window.
    """

    COUNTS = (
        "messages",
        "rejected",
        "null_flight_number",
        "null_ingested_at",
        "bad_bucket",
        "late_snapshots",
    )
    WINDOW = record(
        window_start=TIMESTAMP, **dict.fromkeys(COUNTS, LONG), window_date=DATE
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window_duration: str = "5 minutes",
        late_after: timedelta = REFRESH_INTERVAL,
    ):
        self._progress = f"{folder}/progress"
        self._length = window_duration
        self._late_after = late_after
        self._windows = VersionedTable(
            spark, f"{folder}/windows", self.WINDOW, "window_date"
        )

    def start(
        self, messages: DataFrame, interval: timedelta | None = COMMIT_INTERVAL
    ) -> StreamingQuery:
        is_accepted = col("accepted")
        is_late = col("appended_at") > shift_timestamp("ingested_at", self._late_after)
        windows = (
            clean_snapshots(parse_timestamps(decode(messages), ("ingested_at",)))
            .groupBy(window("appended_at", self._length)["start"].alias("window_start"))
            .agg(
                count("*").alias("messages"),
                count_if(~is_accepted).alias("rejected"),
                count_if(is_accepted & FLIGHT_NUMBER_CHECK.violated()).alias(
                    "null_flight_number"
                ),
                count_if(is_accepted & POLL_TIME_CHECK.violated()).alias(
                    "null_ingested_at"
                ),
                count_if(BUCKET_CHECK.violated()).alias("bad_bucket"),
                count_if(is_late).alias("late_snapshots"),
            )
            .withColumn("window_date", utc_date("window_start"))
        )
        with session_settings(messages.sparkSession, _STATE_PARTITION_SETTINGS):
            return start_foreach_batch(
                windows, self._progress, interval, self._store, "update"
            )

    def read(self) -> DataFrame:
        return self._windows.read().drop("window_date")

    def _store(self, updated_windows: DataFrame, _batch_name: str) -> None:
        with cached(updated_windows):
            merge_into(self._windows, updated_windows, self._newest_totals)

    def _newest_totals(self, windows: DataFrame) -> DataFrame:
        """Return the latest totals per window. Totals never decrease, so the max is the latest."""
        totals = [F.max(name).alias(name) for name in self.COUNTS]
        return windows.groupBy("window_date", "window_start").agg(*totals)
