"""Flight state history across polls, and flight number delay history across days."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnull,
    max_by,
    struct,
)

from apronlake.functions.delays import FINAL_STATUSES, band, is_delayed, is_estimate
from apronlake.functions.times import (
    HOUR,
    MINUTE,
    elapsed_time,
    period_start,
    shift_timestamp,
)
from apronlake.operators.frames import join_lookup, filter_not_null
from apronlake.operators.sequences import add_sequence_columns
from apronlake.operators.snapshots import (
    latest,
    latest_first_order,
    get_latest_per_key,
    observations,
)
from apronlake.schemas import FLIGHT_KEY, SNAPSHOT_KEY
from apronlake.sources.scratch import checkpoint

# Upper bounds of the lead-time bins, in minutes before the scheduled arrival.
LEAD_TIME_BIN_EDGES = (0, 15, 30, 60, 120)

_TRACKED_COLUMNS = ("status", "status_bucket", "revised_arrival_utc", "delay_minutes")


def build_hourly_boards(staged: DataFrame) -> DataFrame:
    """Reconstruct the arrivals board as of each whole hour from the polls made up to that time.

    A board lists the flights scheduled from an hour before it (inclusive) to an hour after
    (exclusive). Each snapshot is exploded to its flight's two board times to avoid a range join.
    """
    first_board_time = period_start("scheduled_arrival_utc", HOUR)
    candidates = (
        filter_not_null(staged, *SNAPSHOT_KEY)
        .withColumn(
            "board_time",
            explode(array(first_board_time, shift_timestamp(first_board_time, HOUR))),
        )
        .filter(col("ingested_at") <= col("board_time"))
    )
    board_columns = [
        "status",
        "status_bucket",
        "origin_icao",
        "delay_minutes",
        "ingested_at",
    ]
    return get_latest_per_key(candidates, [*FLIGHT_KEY, "board_time"]).select(
        "board_time", *FLIGHT_KEY, *board_columns
    )


def _get_ordered_observations(staged: DataFrame, state: Column) -> DataFrame:
    """Return each flight's observations with sequence columns based on ingestion time."""
    valid_snapshots = filter_not_null(staged, *SNAPSHOT_KEY)
    tie_break_order = latest_first_order(SNAPSHOT_KEY)
    return add_sequence_columns(
        valid_snapshots, FLIGHT_KEY, "ingested_at", state, tie_break=tie_break_order
    )


def build_state_history(staged: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per flight state version, with its validity period."""
    sequenced = _get_ordered_observations(staged, struct(*_TRACKED_COLUMNS))
    version_keys = [*FLIGHT_KEY, col("run_no").cast("int").alias("version_no")]
    return (
        sequenced.select("*", "state.*")
        .groupBy(*version_keys, *_TRACKED_COLUMNS)
        .agg(
            F.min("ingested_at").alias("valid_from"),
            max_by("next_at", "ingested_at").alias("valid_to"),
            count("*").alias("observations"),
        )
    )


def status_transitions(staged: DataFrame) -> DataFrame:
    """Count status transitions between consecutive polls, including self-transitions."""
    transitions = filter_not_null(
        _get_ordered_observations(staged, col("status")), "previous"
    )
    transition_keys = [
        col("previous.state").alias("from_status"),
        col("state").alias("to_status"),
    ]
    per_flight = transitions.groupBy(*transition_keys, *FLIGHT_KEY).agg(
        count("*").alias("transitions"),
        F.sum(elapsed_time("previous.at", "ingested_at", MINUTE)).alias("gap_minutes"),
    )
    totals = per_flight.groupBy("from_status", "to_status").agg(
        F.sum("transitions").alias("transitions"),
        count("*").alias("flights"),
        F.sum("gap_minutes").alias("gap_minutes"),
    )
    from_status_total = F.sum("transitions").over(Window.partitionBy("from_status"))
    return totals.withColumns(
        {
            "share": col("transitions") / from_status_total,
            "avg_gap_minutes": col("gap_minutes") / col("transitions"),
        }
    ).drop("gap_minutes")


def get_completed_flights(staged: DataFrame) -> DataFrame:
    """Return the latest snapshot of each arrived flight with a known, therefore final, delay."""
    latest_snapshots = latest(filter_not_null(staged, *SNAPSHOT_KEY))
    return filter_not_null(latest_snapshots, "delay_minutes").filter(
        col("status") == "arrived"
    )


def estimate_accuracy(
    staged: DataFrame, lead_time_edges: Sequence[float] = LEAD_TIME_BIN_EDGES
) -> DataFrame:
    """Compare pre-arrival delay estimates with the final delay, by airline and lead time."""
    lead_minutes = elapsed_time("ingested_at", "scheduled_arrival_utc", MINUTE)
    estimates = (
        observations(staged)
        .filter(is_estimate())
        .select(
            *FLIGHT_KEY,
            "delay_minutes",
            band(lead_minutes, lead_time_edges).alias("lead_band"),
        )
    )
    final_delays = get_completed_flights(staged).select(
        *FLIGHT_KEY, "airline_icao", col("delay_minutes").alias("final_delay")
    )
    error = col("delay_minutes") - col("final_delay")
    return (
        join_lookup(estimates, final_delays, FLIGHT_KEY)
        .groupBy("airline_icao", "lead_band")
        .agg(
            count("*").alias("estimates"),
            avg(error).alias("mean_error_minutes"),
            avg(F.abs(error)).alias("mean_abs_error_minutes"),
        )
    )


def unfinished_flights(staged: DataFrame, grace_period: timedelta = HOUR) -> DataFrame:
    """Find flights overdue by more than ``grace_period`` that are neither arrived nor cancelled.

    The reference time is the latest poll rather than the wall clock, for reproducibility.
    """
    as_of_time = staged.select(F.max("ingested_at")).scalar()
    overdue = (
        latest(staged)
        .filter(col("status").isNull() | ~col("status").isin(*FINAL_STATUSES))
        .select(
            *FLIGHT_KEY,
            "status",
            "origin_icao",
            "ingested_at",
            coalesce("revised_arrival_utc", "scheduled_arrival_utc").alias("due_at"),
        )
        .withColumn("overdue_minutes", elapsed_time("due_at", as_of_time, MINUTE))
        .filter(col("overdue_minutes") > grace_period / MINUTE)
    )
    poll_counts = staged.groupBy(*FLIGHT_KEY).agg(
        count_distinct("ingested_at").alias("polls_seen")
    )
    return join_lookup(overdue, poll_counts, FLIGHT_KEY)


def find_delay_streaks(flights: DataFrame, min_flights: int = 3) -> DataFrame:
    """Find streaks of at least ``min_flights`` consecutive delays per flight number."""
    number_col, schedule_col = FLIGHT_KEY
    valid_flights = filter_not_null(flights, schedule_col).filter(col(number_col) != "")
    outcome = struct(is_delayed().alias("delayed"), "delay_minutes").alias("outcome")
    sequenced = add_sequence_columns(
        checkpoint(valid_flights.select(*FLIGHT_KEY, outcome)),
        [number_col],
        schedule_col,
        col("outcome"),
        starts_run=lambda previous, current: previous["delayed"] != current["delayed"],
    )
    runs = sequenced.groupBy(number_col, "run_no").agg(
        F.min(schedule_col).alias("first_scheduled_utc"),
        F.max(schedule_col).alias("last_scheduled_utc"),
        count_if("state.delayed").alias("flights"),
        F.max("state.delay_minutes").alias("max_delay_minutes"),
        bool_or(isnull("next_at")).alias("ongoing"),
    )
    return runs.filter(col("flights") >= min_flights).drop("run_no")
