"""The end-to-end pipeline in one application: from responses to topic, lake and warehouse."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import StreamingQuery

from apronlake.functions.delays import STRICT_THRESHOLD_MINUTES
from apronlake.operators.frames import union_all
from apronlake.operators.models import (
    LATEST_VIEW,
    MARTS,
    STAGING_VIEW,
    summarize_models,
)
from apronlake.plans.incremental_warehouse import IncrementalWarehouse
from apronlake.plans.raw_load import RAW_TABLE_NAME
from apronlake.plans.warehouse import Warehouse, refresh
from apronlake.sources.lakes import FolderLake
from apronlake.sources.topics import FolderTopic, Topic
from apronlake.streaming.lake_follower import refresh_incrementally
from apronlake.streaming.lake_writer import start_lake_writer
from apronlake.streaming.publisher import Publisher
from apronlake.streaming.refresher import RefreshScheduler
from apronlake.streaming.runs import AVAILABLE_NOW, finish
from apronlake.timings import COMMIT_INTERVAL, POLL_INTERVAL, REFRESH_INTERVAL


@dataclass(frozen=True)
class TriggerIntervals:
    """Trigger intervals for the publisher, lake writer and warehouse refresh."""

    publish: timedelta = POLL_INTERVAL
    commit: timedelta = COMMIT_INTERVAL
    refresh: timedelta = REFRESH_INTERVAL


@dataclass(frozen=True)
class RunningJobs:
    """Handles to the three running jobs."""

    publisher: StreamingQuery
    lake_writer: StreamingQuery
    refresher: RefreshScheduler

    def settle(self, last: bool = False) -> None:
        """Block until the marts reflect all landed responses; ``last`` stops further refreshes."""
        self.publisher.processAllAvailable()
        self.lake_writer.processAllAvailable()
        self.refresher.await_next(last)

    def await_termination(self) -> None:
        """Block until the publisher or the lake writer terminates, re-raising any error."""
        while not (
            self.publisher.awaitTermination(1) or self.lake_writer.awaitTermination(1)
        ):
            continue


@dataclass(frozen=True)
class SystemSettings:
    """Pipeline configuration. Lake and warehouse paths default to subfolders of the system folder."""

    threshold_minutes: float = STRICT_THRESHOLD_MINUTES
    # The lake is append-only, so once this limit is exceeded, every later refresh fails.
    max_bad_lines: int | None = None
    incremental: bool = False
    database: str | None = None
    lake: str | None = None
    warehouse: str | None = None


class ArrivalsSystem:
    """Runs the publisher, lake writer and refresh, which share data only via the topic and lake."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        topic: Topic | None = None,
        settings: SystemSettings = SystemSettings(),
    ):
        self._spark = spark
        self._database = settings.database
        self.topic = topic or FolderTopic(spark, f"{folder}/topic", compressed=True)
        self.publisher = Publisher(
            spark, f"{folder}/publisher", self.topic, settings.threshold_minutes
        )
        self.lake = FolderLake(spark, settings.lake or f"{folder}/lake")
        warehouse_dir = settings.warehouse or f"{folder}/warehouse"
        max_bad_lines = settings.max_bad_lines
        if settings.incremental:
            self.warehouse = IncrementalWarehouse(
                spark, warehouse_dir, max_bad_lines, settings.database
            )
            self._refresh = partial(refresh_incrementally, self.lake, self.warehouse)
        else:
            self.warehouse = Warehouse.in_folder(
                spark, warehouse_dir, database=settings.database
            )
            self._refresh = partial(refresh, self.lake, self.warehouse, max_bad_lines)

    def catch_up(self, responses: DataFrame) -> bool:
        """Process new responses through all layers and return whether all checks passed."""
        finish(self.publisher.start(responses, AVAILABLE_NOW))
        finish(start_lake_writer(self.topic.read_stream(), self.lake, AVAILABLE_NOW))
        return self._refresh()

    @contextmanager
    def running(
        self, responses: DataFrame, intervals: TriggerIntervals
    ) -> Iterator[RunningJobs]:
        """Run the three jobs concurrently for the duration of a ``with`` block.

        A refresh reads only committed lake files and swaps each mart atomically, so the marts can
        be read at any time.
        """
        with ExitStack() as stack:
            publisher = self.publisher.start(responses, intervals.publish)
            stack.callback(publisher.stop)
            lake_writer = start_lake_writer(
                self.topic.read_stream(), self.lake, intervals.commit
            )
            stack.callback(lake_writer.stop)
            refresher = RefreshScheduler(self._spark, self._refresh)
            refresher.start(intervals.refresh)
            stack.callback(refresher.stop)
            yield RunningJobs(publisher, lake_writer, refresher)

    def account(self) -> DataFrame:
        """Return row counts per ``layer`` after a refresh, plus delayed flight counts per model.

        Counts must reconcile: topic = rejected messages + lake, and lake = bad lines + raw table.
        If a database is set, the raw table and models are read by the catalog names clients use.
        """
        if self._database:
            table_names = (RAW_TABLE_NAME, STAGING_VIEW, LATEST_VIEW, *MARTS)
            models = {
                name: self._spark.table(f"{self._database}.{name}")
                for name in table_names
            }
            raw = models.pop(RAW_TABLE_NAME)
        else:
            models = self.warehouse.publish_views() | self.warehouse.read_marts()
            raw = self.warehouse.raw.read()
        layers = {
            "failed_polls": self.publisher.failed_polls.read(),
            "topic": self.topic.read(),
            "rejected_messages": self.lake.rejected_messages(),
            "lake": self.lake.lines(),
            "bad_lines": self.warehouse.bad_lines.read(),
            "raw_table": raw,
        }
        layer_counts = [
            df.select(lit(name).alias("layer"), count("*").alias("row_count"))
            for name, df in layers.items()
        ]
        model_totals = summarize_models(models).withColumnRenamed("model", "layer")
        return union_all([*layer_counts, model_totals]).select(
            "layer", "row_count", "delayed_flights"
        )
