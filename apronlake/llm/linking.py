"""From candidate cells to groups of near duplicates, without ever listing all pairs of a group."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from apronlake.operators.frames import join_lookup
from apronlake.operators.graphs import connected_components
from apronlake.sources.scratch import materialize

# About how many stored rows and how many probes one comparison holds in memory.
TILE_ROWS = 1024

Comparison = Callable[[pa.Table, pa.Table], list[np.ndarray]]


def compare_in_tiles(
    rows: DataFrame, compare: Comparison, result_schema: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Let every stored row of a cell meet every probe of that cell in exactly one comparison.

    ``rows`` has a ``cell``, a ``node``, the flag ``stored`` and any payload. A cell with more than
    ``tile_rows`` on a side is cut into a grid of tiles, which go to different tasks. ``compare``
    gets the stored rows and the probes of a tile and returns the columns of ``result_schema``.
    """
    stored = col("stored")
    grids = rows.groupBy("cell").agg(
        ceil(count_if(stored) / tile_rows).alias("_height"),
        ceil(count_if(~stored) / tile_rows).alias("_width"),
    )
    # Stored, the grids have a known size; if it is small, the rows are not shuffled to meet them.
    grids = materialize(grids.where("_height > 0 AND _width > 0"), "grids")
    placed = join_lookup(rows, grids, ["cell"])
    across = when(stored, col("_width")).otherwise(col("_height"))
    copies = placed.withColumn("_copy", explode(sequence(lit(0), across - 1)))

    def position(on_own_side: Column, size: str) -> Column:
        return when(on_own_side, pmod(xxhash64("node"), size)).otherwise(col("_copy"))

    tile = position(stored, "_height") * col("_width") + position(~stored, "_width")
    arrow_schema = to_arrow_schema(StructType.fromDDL(result_schema))

    def compare_sides(members: pa.Table) -> pa.Table:
        sides = members.filter(members["stored"]), members.filter(
            pc.invert(members["stored"])
        )
        if not all(map(len, sides)):
            return arrow_schema.empty_table()
        return pa.Table.from_arrays(compare(*sides), schema=arrow_schema)

    tiles = copies.select(*rows.columns, tile.alias("tile")).groupBy("cell", "tile")
    return tiles.applyInArrow(compare_sides, result_schema)


def label_components(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For the nodes 0 to ``size - 1``, the least node that each reaches by the given links."""
    least = np.arange(size)
    while len(left):
        np.minimum.at(least, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(shortcut := least[least], least):
            least = shortcut
        left, right = least[left], least[right]
        apart = left != right
        left, right = left[apart], right[apart]
    return least


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add to ``(node, least_id)`` rows the ``component_id``: the least id that ``edges`` reach."""
    components = connected_components(edges)
    roots = components.select(col("component").alias("node"), "component").distinct()
    members = components.unionByName(roots)
    per_component = members.join(nodes, "node").groupBy("component")
    ids = materialize(
        per_component.agg(F.min("least_id").alias("component_id")), "component-ids"
    )
    linked = join_lookup(members, ids, ["component"]).drop("component")
    return nodes.join(linked, "node", "left").withColumn(
        "component_id", coalesce("component_id", "least_id")
    )
