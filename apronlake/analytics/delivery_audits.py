"""Data delivery audits: polling gaps, ingestion lag and data loss between layers."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnull,
    lit,
    max_by,
    sha2,
    struct,
    unhex,
    when,
)

from apronlake.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    elapsed_time,
    period_start,
    utc_date,
)
from apronlake.operators.frames import join_lookup, filter_not_null, union_all
from apronlake.operators.lake_lines import validate_lines, is_valid_line
from apronlake.operators.polls import is_failed_poll
from apronlake.operators.quantiles import quantile, add_rank_ranges
from apronlake.operators.sequences import add_sequence_columns
from apronlake.operators.snapshots import DEDUP_ORDER_COLUMNS, clean_snapshots
from apronlake.schemas import FLIGHT_KEY, SNAPSHOT_KEY
from apronlake.sources.scratch import checkpoint
from apronlake.timings import POLL_INTERVAL, REFRESH_INTERVAL

# Default watermark delays evaluated by ``compute_late_data_loss``.
ALLOWED_LATENESS = (REFRESH_INTERVAL, HOUR, DAY)


def poll_outages(polls: DataFrame, coverage: timedelta = POLL_INTERVAL) -> DataFrame:
    """Find gaps between a feed's successful polls, each covering ``coverage`` on either side.

    Failed polls are never retried, so flights in such a gap may have been missed. A gap with zero
    ``failed_polls`` means that no poll attempts were recorded.
    """
    attempts = polls.groupBy("feed_id", "polled_at").agg(
        bool_or(~is_failed_poll()).alias("ok")
    )
    sequenced = add_sequence_columns(
        checkpoint(attempts),
        ["feed_id"],
        "polled_at",
        col("ok"),
        starts_run=lambda _previous, succeeded: succeeded,
    ).withColumnRenamed("state", "ok")
    gaps = sequenced.groupBy("feed_id", "run_no").agg(
        F.max(when(col("ok"), col("polled_at"))).alias("last_success_at"),
        max_by("next_at", "polled_at").alias("next_success_at"),
        count_if(~col("ok")).alias("failed_polls"),
    )
    uncovered_seconds = elapsed_time(
        "last_success_at", "next_success_at", SECOND
    ) - 2 * (coverage / SECOND)
    return gaps.filter(uncovered_seconds > 0).select(
        "feed_id",
        "last_success_at",
        "next_success_at",
        uncovered_seconds.alias("uncovered_seconds"),
        "failed_polls",
    )


def lake_freshness(
    lake_rows: DataFrame, lag_threshold: timedelta = REFRESH_INTERVAL
) -> DataFrame:
    """Compute exact ``ingested_at`` to ``committed_at`` lag, in seconds, per ingestion hour."""
    lag_counts = (
        filter_not_null(lake_rows, "ingested_at")
        .groupBy(
            period_start("ingested_at", HOUR).alias("ingested_hour"),
            elapsed_time("ingested_at", "committed_at", SECOND).alias("lag"),
        )
        .count()
    )
    late_count = when(col("lag") > lag_threshold / SECOND, col("count")).otherwise(0)
    return (
        add_rank_ranges(lag_counts, ["ingested_hour"], "lag", "count")
        .groupBy("ingested_hour")
        .agg(
            F.sum("count").alias("snapshots"),
            F.sum(late_count).alias("late_snapshots"),
            quantile("lag", 0.5).alias("median_lag_seconds"),
            quantile("lag", 0.95).alias("p95_lag_seconds"),
            F.max("lag").alias("max_lag_seconds"),
        )
    )


def count_rows_by_source(
    sources: Mapping[str, DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Count rows per key, with one column named after each source. Null keys compare equal.

    Uses a union and a single aggregation instead of joining the sources.
    """
    unioned = union_all(
        df.select(*keys, lit(name).alias("side")) for name, df in sources.items()
    )
    count_aggs = [count_if(col("side") == name).alias(name) for name in sources]
    return unioned.groupBy(*keys).agg(*count_aggs)


def get_latest_with_snapshot_counts(staged: DataFrame) -> DataFrame:
    """Return the latest snapshot per flight, with the flight's snapshot count in ``snapshots``."""
    per_flight = staged.groupBy(*FLIGHT_KEY).agg(
        F.max(struct(*DEDUP_ORDER_COLUMNS)).alias("newest"),
        count("*").alias("snapshots"),
    )
    return per_flight.select(*FLIGHT_KEY, "newest.*", "snapshots")


def compute_late_data_loss(
    delivered: DataFrame, watermark_delays: Sequence[timedelta] = ALLOWED_LATENESS
) -> DataFrame:
    """Measure the data a consumer would lose by dropping snapshots that reach the topic late.

    A snapshot is late if its ``appended_at`` is more than the watermark delay after its poll. A
    flight is *missing* if all its snapshots are late, and *outdated* if its latest on-time snapshot
    differs from its latest overall. All watermark delays share one aggregation per flight.
    """
    snapshot = struct(*DEDUP_ORDER_COLUMNS)
    lag = elapsed_time("ingested_at", "appended_at", MINUTE)

    def build_outcome_agg(watermark_delay: timedelta) -> Column:
        is_late = (lag > watermark_delay / MINUTE).eqNullSafe(True)
        return struct(
            lit(watermark_delay / MINUTE).alias("allowed_minutes"),
            count_if(is_late).alias("late_snapshots"),
            (F.max(when(~is_late, snapshot)) != F.max(snapshot)).alias("outdated"),
        )

    outcomes = array(*map(build_outcome_agg, watermark_delays)).alias("outcomes")
    per_flight = (
        clean_snapshots(delivered)
        .groupBy(*FLIGHT_KEY)
        .agg(outcomes)
        .select(inline("outcomes"))
    )
    return per_flight.groupBy("allowed_minutes").agg(
        F.sum("late_snapshots").alias("late_snapshots"),
        count("*").alias("flights"),
        count_if(isnull("outdated")).alias("missing_flights"),
        count_if("outdated").alias("outdated_flights"),
    )


def find_uncommitted_lines(uncommitted: DataFrame, committed: DataFrame) -> DataFrame:
    """Return valid lines from uncommitted files whose text is not in any committed file.

    Committed lines are hashed and deduplicated before the anti join, so only their digests are
    shuffled.
    """
    digest = unhex(sha2("line_text", 256)).alias("digest")
    candidates = (
        validate_lines(uncommitted)
        .filter(is_valid_line())
        .select(*uncommitted.columns, digest)
    )
    committed_digests = committed.select(digest).distinct()
    return join_lookup(candidates, committed_digests, ["digest"], "left_anti").drop(
        "digest"
    )


def layer_reconciliation(
    topic: DataFrame, lake: DataFrame, raw: DataFrame
) -> DataFrame:
    """Count each layer's missing and extra snapshots against its upstream, per ingestion day."""
    layers = {
        "topic": clean_snapshots(topic),
        "lake": clean_snapshots(lake),
        "raw": clean_snapshots(raw),
    }
    key_counts = count_rows_by_source(layers, SNAPSHOT_KEY)

    def count_extra_rows(layer: str, relative_to: str) -> Column:
        return F.sum(greatest(col(layer) - col(relative_to), lit(0)))

    return key_counts.groupBy(utc_date("ingested_at").alias("ingested_date")).agg(
        *(F.sum(name).alias(f"{name}_rows") for name in layers),
        count_extra_rows("topic", relative_to="lake").alias("missing_in_lake"),
        count_extra_rows("lake", relative_to="topic").alias("extra_in_lake"),
        count_extra_rows("lake", relative_to="raw").alias("missing_in_raw"),
        count_extra_rows("raw", relative_to="lake").alias("extra_in_raw"),
    )
