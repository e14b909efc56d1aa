"""Running aggregates per key, computed in a single window or per slice if a slicer is given."""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    explode,
    isnotnull,
    lit,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from apronlake.functions.times import to_micros
from apronlake.operators.frames import union_all
from apronlake.operators.skew import SortOrder, Slicer


def running(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    agg_func: Callable[[str], Column],
    columns: Sequence[str],
    slicer: Slicer | None = None,
) -> DataFrame:
    """Replace ``columns`` with their cumulative ``agg_func`` per key, including the current row.

    ``agg_func`` must be able to merge its own partial results, like ``sum``, ``min`` and ``max``.
    Each slice is seeded with an extra row holding the aggregate of all preceding slices.
    """

    def accumulate(
        input_df: DataFrame,
        partition_keys: Sequence[str],
        sort_order: SortOrder,
        end: int,
    ) -> DataFrame:
        window = Window.partitionBy(*partition_keys).orderBy(*sort_order)
        cumulative_window = window.rowsBetween(Window.unboundedPreceding, end)
        return input_df.withColumns(
            {name: agg_func(name).over(cumulative_window) for name in columns}
        )

    if slicer is None:
        return accumulate(df, keys, order_by, Window.currentRow)

    sliced = slicer(df, keys, order_by)
    slice_keys = [*keys, "slice"]
    slice_aggs = sliced.groupBy(*slice_keys).agg(
        *(agg_func(name).alias(name) for name in columns)
    )
    seed_rows = accumulate(slice_aggs, keys, ["slice"], end=-1)
    seeded = union_all([sliced.withColumn("_own", lit(True)), seed_rows])
    result = accumulate(
        seeded, slice_keys, [asc_nulls_first("_own"), *order_by], Window.currentRow
    )
    return result.filter("_own").select(*df.columns)


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    totals: Mapping[str, tuple[str, timedelta]],
    slicer: Slicer | None = None,
) -> DataFrame:
    """Add ``totals``, each a column's cumulative sum per key up to the row's time plus an offset.

    Requires one row per key and timestamp. The upper bound is inclusive. Subtracting two totals
    gives the sum over a time range without a self-join. A window cannot span slices, so with a
    slicer each row emits a probe row per offset to read the running sum at that timestamp.
    """
    if slicer is None:
        time_window = Window.partitionBy(*keys).orderBy(unix_micros(time_column))

        def sum_to_offset(column: str, offset: timedelta) -> Column:
            range_window = time_window.rangeBetween(
                Window.unboundedPreceding, to_micros(offset)
            )
            return zeroifnull(F.sum(column).over(range_window))

        return df.withColumns(
            {name: sum_to_offset(*spec) for name, spec in totals.items()}
        )

    offsets = sorted({to_micros(offset) for _, offset in totals.values()})
    is_probe = isnotnull("_offset")
    probe_offset = col("_offset")
    sum_inputs = {
        f"_{name}": when(is_probe, 0).otherwise(col(name))
        for name, _ in totals.values()
    }
    shifted_time = timestamp_micros(unix_micros(time_column) + zeroifnull(probe_offset))
    with_probes = df.withColumn("_offset", explode(lit([None, *offsets])))
    with_probes = with_probes.withColumns({"_place": shifted_time, **sum_inputs})
    probe_aggs = [
        F.max(when(probe_offset == to_micros(offset), col(f"_{column}"))).alias(name)
        for name, (column, offset) in totals.items()
    ]
    running_sums = running(
        with_probes, keys, ["_place", is_probe], F.sum, list(sum_inputs), slicer
    )
    return running_sums.groupBy(*df.columns).agg(*probe_aggs)
