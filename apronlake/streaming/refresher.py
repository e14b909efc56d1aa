"""Periodic warehouse refresh, scheduled by a streaming trigger."""

import logging
import math
import threading
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from apronlake.sources.scratch import create_scratch_folder
from apronlake.streaming.runs import build_stream_writer
from apronlake.timings import REFRESH_INTERVAL

log = logging.getLogger(__name__)


class RefreshScheduler:
    """Runs a full or incremental ``refresh`` at a fixed interval.

    Spark's trigger never overlaps batches and does not backfill missed ones, so neither a slow
    refresh nor downtime creates a backlog. A failed refresh is logged and leaves the published
    marts readable; it is retried on the next trigger.
    """

    def __init__(self, spark: SparkSession, refresh: Callable[[], object]):
        self._spark = spark
        self._refresh = refresh
        self._query: StreamingQuery | None = None
        self._changed = threading.Condition()
        self._begun = self._ended = 0
        self._last = math.inf
        self._failure: Exception | None = None

    def start(self, interval: timedelta = REFRESH_INTERVAL) -> StreamingQuery:
        ticks = (
            self._spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        writer = build_stream_writer(
            ticks, create_scratch_folder(self._spark, "ticks"), interval
        )
        self._last = math.inf
        self._query = writer.foreachBatch(self._on_tick).start()
        return self._query

    def await_next(self, last: bool = False) -> None:
        """Block until a refresh that starts after this call finishes, re-raising any error.

        If ``last`` is true, no further refresh starts after it.
        """
        with self._changed:
            target_run = self._begun + 1
            if last:
                self._last = target_run
            while not self._changed.wait_for(
                lambda: self._ended >= target_run, timeout=1
            ):
                if not self._query.isActive:
                    raise self._query.exception() or RuntimeError(
                        "the refresher was stopped"
                    )
            if self._failure:
                raise self._failure

    def stop(self) -> None:
        """Wait for any running refresh to finish, then stop the query."""
        with self._changed:
            self._last = self._begun
            self._changed.wait_for(lambda: self._ended == self._begun)
        self._query.stop()

    def _on_tick(self, _batch_df: DataFrame, _batch_id: int) -> None:
        with self._changed:
            if self._begun >= self._last:
                return
            self._begun += 1
        failure = None
        try:
            self._refresh()
        except Exception as error:
            log.exception("refresh failed; the next one will try again")
            failure = error
        with self._changed:
            self._ended += 1
            self._failure = failure
            self._changed.notify_all()
