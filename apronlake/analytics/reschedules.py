"""Detection of rescheduled flights, which appear in the latest state once per scheduled time.

A *listing* is a flight number with one scheduled time. Its *successor* is the listing with the same
number and a nearby scheduled time that first appeared soonest after the original was last seen.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    desc,
    explode,
    expr,
    floor,
    inline,
    length,
    lit,
    sequence,
    struct,
    when,
)

from apronlake.functions.times import MICROSECOND, MINUTE, elapsed_time
from apronlake.operators.frames import filter_not_null
from apronlake.operators.graphs import resolve_chains
from apronlake.operators.running import running, add_running_totals
from apronlake.operators.skew import SLICE_ROWS, Slicer, apply_with_skew_handling
from apronlake.schemas import FLIGHT_KEY, SNAPSHOT_KEY
from apronlake.session import cached

MAX_SHIFT = timedelta(minutes=180)

_NUMBER, _SCHEDULE = FLIGHT_KEY


def rescheduled_flights(
    staged: DataFrame, max_shift: timedelta = MAX_SHIFT, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Return each listing that has a successor, with its next and final schedule and hop count."""

    def build_edges(df: DataFrame, slicer: Slicer | None) -> DataFrame:
        return _find_successors(
            _add_neighbour_ranges(df, max_shift, slicer), slicer
        ).select(
            struct(_NUMBER, _SCHEDULE).alias("node"),
            struct(_NUMBER, col("next_scheduled_utc").alias(_SCHEDULE)).alias(
                "successor"
            ),
        )

    listings = (
        filter_not_null(staged, *SNAPSHOT_KEY)
        .filter(col(_NUMBER) != "")
        .groupBy(*FLIGHT_KEY)
        .agg(
            F.min("ingested_at").alias("first_seen"),
            F.max("ingested_at").alias("last_seen"),
        )
    )
    with cached(listings):
        chains = resolve_chains(
            apply_with_skew_handling(listings, [_NUMBER], build_edges, slice_rows)
        )
    final_schedule = col("end")[_SCHEDULE]
    return chains.select(
        "node.*",
        col("successor")[_SCHEDULE].alias("next_scheduled_utc"),
        final_schedule.alias("final_scheduled_utc"),
        "hops",
        elapsed_time(col("node")[_SCHEDULE], final_schedule, MINUTE).alias(
            "shift_minutes"
        ),
    )


def _add_neighbour_ranges(
    listings: DataFrame, max_shift: timedelta, slicer: Slicer | None
) -> DataFrame:
    """Index each flight number's listings by schedule and add their neighbours' position range.

    Listings within ``max_shift`` occupy positions ``[low, high)``. Most listings have no neighbours
    and are dropped here. ``span`` bounds the length of any range that contains the listing.
    """
    offsets = {
        "position": -MICROSECOND,
        "low": -max_shift - MICROSECOND,
        "high": max_shift,
        "lowest": -2 * max_shift - MICROSECOND,
        "highest": 2 * max_shift,
    }
    total_specs = {name: ("listings", offset) for name, offset in offsets.items()}
    with_counts = listings.withColumn("listings", lit(1))
    indexed = add_running_totals(with_counts, [_NUMBER], _SCHEDULE, total_specs, slicer)
    return indexed.filter("high - low > 1").withColumn("span", expr("highest - lowest"))


def _find_successors(listings: DataFrame, slicer: Slicer | None) -> DataFrame:
    """Find each listing's successor using a segment tree decomposition of its neighbour range.

    Positions are grouped into aligned power-of-two blocks, and any range is covered by at most two
    blocks per level. Each listing emits a *candidate* event at ``first_seen`` in its own block at
    each level, and a *query* event at ``last_seen`` in each block covering its range. A running
    minimum over each block, in descending time order, gives each query its earliest later
    candidate. For ``n`` nearby listings this takes O(n log n) rows, versus O(n^2) for a self-join.
    """
    level = explode(sequence(lit(0), length(F.bin("span")) - 1))
    block_size = F.pow(2, "level")
    start_block = ceil(col("low") / block_size)
    end_block = floor(col("high") / block_size)

    def build_event(block: Column, is_query: bool) -> Column:
        event_time = col("last_seen" if is_query else "first_seen")
        return struct(
            block.alias("block"), event_time.alias("at"), lit(is_query).alias("asks")
        )

    listing_events = array(
        build_event(floor(col("position") / block_size), is_query=False),
        when(
            (start_block < end_block) & (start_block % 2 == 1),
            build_event(start_block, is_query=True),
        ),
        when(
            (start_block < end_block) & (end_block % 2 == 1),
            build_event(end_block - 1, is_query=True),
        ),
    )
    events = (
        listings.withColumn("level", level)
        .select(*FLIGHT_KEY, "level", inline(listing_events))
        .filter("block IS NOT NULL")
        .withColumn("best", when(~col("asks"), struct("at", _SCHEDULE)))
    )
    reverse_time_order = [desc("at"), desc("asks"), _SCHEDULE]
    return (
        running(
            events,
            [_NUMBER, "level", "block"],
            reverse_time_order,
            F.min,
            ["best"],
            slicer,
        )
        .filter("asks AND best IS NOT NULL")
        .groupBy(*FLIGHT_KEY)
        .agg(F.min("best")[_SCHEDULE].alias("next_scheduled_utc"))
    )
