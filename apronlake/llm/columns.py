"""Column expressions shared by several operators. All of them run in the JVM."""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    element_at,
    flatten,
    from_json,
    inline,
    lit,
    sequence,
    size,
    transform,
)

_PREFIX_SUM_BLOCK_SIZE = 256


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings."""
    return coalesce(col(name).cast("string"), lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(
    df: DataFrame, struct_col: Column, names: Iterable[str]
) -> DataFrame:
    """Expand a struct, evaluated once per row, into columns, replacing any with the same names."""
    replaced = {name.lower() for name in names}
    retained = [
        name.replace("`", "``") for name in df.columns if name.lower() not in replaced
    ]
    return df.select(*(f"`{name}`" for name in retained), inline(array(struct_col)))


def large_literal(value: list, data_type: str) -> Column:
    """Send a large constant to the JVM as one JSON string, which Catalyst folds into a literal."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_sums(numbers: Column) -> Column:
    """Compute the prefix sums of a non-empty integer array.

    Appending to an array copies it, so the sums are built block by block, not in one long fold.
    """

    def running_totals(values: Column, initial: Column) -> Column:
        def append_sum(acc: Column, value: Column) -> Column:
            return concat(acc, array(element_at(acc, -1) + value))

        return aggregate(values, array(initial).cast("array<int>"), append_sum)

    def split_into_blocks(values: Column) -> Column:
        starts = sequence(lit(1), size(values), lit(_PREFIX_SUM_BLOCK_SIZE))
        return transform(
            starts, lambda start: F.slice(values, start, _PREFIX_SUM_BLOCK_SIZE)
        )

    def scan_blocks(blocks: Column) -> Column:
        def scan_from_offsets(offsets: Column) -> Column:
            return transform(
                blocks,
                lambda block, i: F.slice(
                    running_totals(block, offsets[i]), 2, _PREFIX_SUM_BLOCK_SIZE
                ),
            )

        block_sums = transform(
            blocks, lambda block: aggregate(block, lit(0), lambda a, b: a + b)
        )
        return flatten(let(running_totals(block_sums, lit(0)), scan_from_offsets))

    return let(let(numbers, split_into_blocks), scan_blocks)
