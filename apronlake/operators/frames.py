"""General DataFrame helpers shared by the other operators."""

from collections.abc import Iterable, Sequence
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, struct, when
from pyspark.sql.types import StructType

from apronlake.functions.json_text import is_json_object, parse_json_object


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows with no nulls in ``columns``. Unlike ``dropna``, this pushes down to Parquet."""
    return df.filter(
        reduce(Column.__and__, (col(name).isNotNull() for name in columns))
    )


def row_number_sql(keys: Sequence[str], order_by: Sequence[str]) -> str:
    """Build ``row_number()`` SQL, partitioned by ``keys`` and sorted by the SQL in ``order_by``."""
    return f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)})"


def first_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``. Null keys also form groups.

    Spark plans the rank and its filter as a window group limit on both sides of the shuffle, so
    each map task emits one row per group regardless of group size.
    """
    ranked = df.selectExpr("*", f"{row_number_sql(keys, order_by)} AS _rank")
    return ranked.filter("_rank = 1").drop("_rank")


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, ensuring each is evaluated only once per row.

    Catalyst pushes a filter through a projection by inlining the projected expressions, which
    would re-parse the same JSON for every reference. It does not push a filter through the
    generator that produces the filtered column, so the values come from a single-row generator.
    """
    values = struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", inline(array(values)))


def with_json_object(df: DataFrame, text_column: str, schema: StructType) -> DataFrame:
    """Parse the text into ``members`` using ``schema``; null unless it is a single JSON object."""
    parsed = df.withColumn("_attempt", parse_json_object(col(text_column), schema))
    return evaluate_once(parsed, members=_parsed_object_or_null(text_column)).drop(
        "_attempt"
    )


@cache
def _parsed_object_or_null(text_column: str) -> Column:
    parsed = col("_attempt")
    return when(is_json_object(col(text_column), parsed), parsed)


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table with one row per key, using null-safe equality.

    Use this when ``df`` may be skewed on the join keys. Adaptive query execution broadcasts a small
    lookup table and otherwise splits skewed partitions. It can only split a join that shuffles both
    sides itself, not one that reuses the partitioning of the aggregate that built the lookup.
    Null-safe equality changes the join key expressions, which forces those shuffles.
    """
    aliases = {key: f"_table_{key}" for key in keys}
    join_condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return df.join(lookup.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )
