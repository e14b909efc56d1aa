"""Lag, lead and run-number columns, with skew handling for keys too large for one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnull, lag, lead, struct

from apronlake.operators.frames import first_row_per_group
from apronlake.operators.skew import SLICE_ROWS, Slicer, apply_with_skew_handling

RunStartPredicate = Callable[[Column, Column], Column]


def state_changed(previous: Column, current: Column) -> Column:
    """Return whether the state changed (null-safe). This is the default run-start predicate."""
    return ~previous.eqNullSafe(current)


def add_sequence_columns(
    df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    state: Column,
    starts_run: RunStartPredicate = state_changed,
    tie_break: Sequence[str] = (),
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Return the ``state`` for each key and timestamp, with these sequence columns:

    * ``previous``: the previous row's ``at`` (timestamp) and ``state``, null for the first row;
    * ``next_at``: the next row's timestamp, null for the last row;
    * ``run_no``: starts at 1 and increments whenever ``starts_run(previous state, state)`` is true.

    Keys and timestamps must not be null. If a key can have duplicate timestamps, pass SQL sort
    expressions as ``tie_break``; only the first row in that order is kept.

    Deduplication runs before the shuffle by key. Hot keys are split into slices that are sorted in
    parallel and then linked at their boundaries. ``df`` is scanned more than once.
    """

    def compute_sequence(subset: DataFrame, slicer: Slicer | None) -> DataFrame:
        if tie_break:
            subset = first_row_per_group(subset, [*keys, time_column], tie_break)
        states = subset.select(*keys, time_column, state.alias("state"))
        if slicer is None:
            return _add_window_columns(states, keys, time_column, starts_run)
        slices = _add_window_columns(
            slicer(states, keys, [time_column]),
            [*keys, "slice"],
            time_column,
            starts_run,
        )
        return _link_adjacent_slices(slices, keys, time_column, starts_run)

    return apply_with_skew_handling(df, keys, compute_sequence, slice_rows)


def _state_struct(time_column: str) -> Column:
    return struct(col(time_column).alias("at"), "state")


def _add_window_columns(
    states: DataFrame,
    keys: Sequence[str],
    time_column: str,
    starts_run: RunStartPredicate,
) -> DataFrame:
    """Add the sequence columns, treating each window partition as a complete history."""
    window = Window.partitionBy(*keys).orderBy(time_column)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_run_start = isnull("previous") | starts_run(col("previous.state"), col("state"))
    return states.withColumns(
        {
            "previous": lag(_state_struct(time_column)).over(window),
            "next_at": lead(time_column).over(window),
        }
    ).withColumn("run_no", count_if(is_run_start).over(cumulative_window))


def _link_adjacent_slices(
    slices: DataFrame,
    keys: Sequence[str],
    time_column: str,
    starts_run: RunStartPredicate,
) -> DataFrame:
    """Correct sequence columns across slice boundaries, sorting only one summary row per slice."""
    slice_keys = [*keys, "slice"]
    summaries = (
        slices.filter(isnull("previous") | isnull("next_at"))
        .groupBy(*slice_keys)
        .agg(
            F.min(_state_struct(time_column)).alias("first"),
            F.max(_state_struct(time_column)).alias("last"),
            F.max("run_no").alias("runs"),
        )
    )
    window = Window.partitionBy(*keys).orderBy("slice")
    is_run_start = isnull("_before") | starts_run(
        col("_before.state"), col("first.state")
    )
    cumulative_runs = count_if(is_run_start).over(window) + F.sum(col("runs") - 1).over(
        window
    )
    boundaries = summaries.withColumn("_before", lag("last").over(window)).select(
        *slice_keys,
        "_before",
        lead("first.at").over(window).alias("_after"),
        (cumulative_runs - col("runs")).alias("_earlier_runs"),
    )
    corrected_columns = {
        "previous": coalesce("previous", "_before"),
        "next_at": coalesce("next_at", "_after"),
        "run_no": col("_earlier_runs") + col("run_no"),
    }
    return (
        slices.join(boundaries, slice_keys)
        .withColumns(corrected_columns)
        .select(*slices.drop("slice").columns)
    )
