"""Data skew handling: detect hot keys too large for one task and split their rows into slices.

A window function sorts all rows of a key in one task. Order-dependent operators therefore accept
an optional *slicer*, which lets them process contiguous ranges of a key's rows in parallel.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, sequence, spark_partition_id

from apronlake.functions.times import SECOND, periods_since_epoch, shift_timestamp
from apronlake.sources.scratch import checkpoint, materialize

SortOrder = Sequence[Column | str]

# Takes (df, keys, order_by) and adds a ``slice`` ID that is non-decreasing per key in that order.
Slicer = Callable[[DataFrame, Sequence[str], SortOrder], DataFrame]

# Hot key threshold: keys with at most this many rows are not worth splitting.
SLICE_ROWS = 50_000


def apply_with_skew_handling(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, Slicer | None], DataFrame],
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Apply ``transform`` with a slicer to any hot keys, and without one to all other keys."""
    non_skewed, skewed = split_hot_keys(df, keys, slice_rows)
    result = transform(non_skewed, None)
    return (
        result
        if skewed is None
        else result.unionByName(transform(skewed, in_even_slices))
    )


def split_hot_keys(
    df: DataFrame, keys: Sequence[str], slice_rows: int = SLICE_ROWS
) -> tuple[DataFrame, DataFrame | None]:
    """Return ``(non-skewed, skewed)`` rows; the latter is None if no key exceeds ``slice_rows``.

    Costs a row count per key. Hot keys stay in a DataFrame, which Spark broadcasts if small enough.
    """
    aliases = [f"_hot_{key}" for key in keys]
    key_counts = df.groupBy(*keys).count().toDF(*aliases, "size")
    hot_keys = materialize(
        key_counts.filter(col("size") > slice_rows).drop("size"), "hot-keys"
    )
    if hot_keys.isEmpty():
        return df, None
    join_condition = [
        col(key).eqNullSafe(col(alias))
        for key, alias in zip(keys, aliases, strict=True)
    ]
    return df.join(hot_keys, join_condition, "left_anti"), df.join(
        hot_keys, join_condition, "left_semi"
    )


def in_even_slices(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Range-partition rows into evenly sized slices, regardless of the sort key distribution.

    Spark resamples the range boundaries for every consumer, so a checkpoint keeps them stable.
    """
    partitioned = df.repartitionByRange(*keys, *order_by)
    return checkpoint(partitioned.withColumn("slice", spark_partition_id()))


def by_second(df: DataFrame, _keys: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Slice per-timestamp totals by second. Needs no sampling: a second has only 1M timestamps."""
    return df.withColumn("slice", periods_since_epoch(order_by[0], SECOND))


def explode_overlapping_periods(
    df: DataFrame, time_column: str, overlap: timedelta, period_length: timedelta
) -> DataFrame:
    """Replicate each row to every ``period`` within ``overlap``; ``at_home`` flags its own period.

    For ``at_home`` rows, a range window bounded by ``overlap`` gives the same result within a
    period as over the full time range, so periods can be processed in parallel.
    """
    first, last = (
        periods_since_epoch(shift_timestamp(time_column, offset), period_length)
        for offset in (-overlap, overlap)
    )
    exploded = df.withColumn("period", explode(sequence(first, last)))
    return exploded.withColumn(
        "at_home", col("period") == periods_since_epoch(time_column, period_length)
    )
