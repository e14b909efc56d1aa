"""Exact quantiles without collecting all of a group's values in one task.

Spark's ``percentile`` keeps every distinct value of a group in one in-memory map. This module
counts values, ranks them in slices, and selects by rank in a regular aggregation::

    ranked = add_rank_ranges(counts, ["airline"], "delay", "flights")
    ranked.groupBy("airline").agg(quantile("delay", 0.5))
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, when

from apronlake.operators.frames import join_lookup
from apronlake.operators.running import running
from apronlake.operators.skew import SLICE_ROWS, Slicer, apply_with_skew_handling
from apronlake.sources.scratch import checkpoint


def add_rank_ranges(
    counts: DataFrame,
    keys: Sequence[str],
    value_column: str,
    count_column: str,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Add each value's rank range in its group, ``[rank_from, rank_until)``, and ``group_size``.

    ``counts`` has one row per group and finite value, with its frequency in ``count_column``.
    A row with a count of 0 has an empty range, and its value may be null.
    """

    def add_ranks(df: DataFrame, slicer: Slicer | None) -> DataFrame:
        initialized = df.withColumn("rank_until", col(count_column))
        ranked = running(
            initialized, keys, [value_column], F.sum, ["rank_until"], slicer
        )
        return ranked.withColumn("rank_from", col("rank_until") - col(count_column))

    counts = checkpoint(counts)
    group_sizes = counts.groupBy(*keys).agg(F.sum(count_column).alias("group_size"))
    return join_lookup(
        apply_with_skew_handling(counts, keys, add_ranks, slice_rows), group_sizes, keys
    )


def quantile(value_column: str, fraction: float) -> Column:
    """Aggregate ranked values to the linearly interpolated value at ``fraction * (n - 1)``."""

    def get_value_at_rank(rank: Column) -> Column:
        contains_rank = (col("rank_from") <= rank) & (rank < col("rank_until"))
        return F.max(when(contains_rank, col(value_column)))

    position = (col("group_size") - 1) * fraction
    lower = get_value_at_rank(floor(position))
    upper = get_value_at_rank(ceil(position))
    return lower + (upper - lower) * F.max(position - floor(position))
