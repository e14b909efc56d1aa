"""Hash-based sampling of training data, deterministic regardless of partitioning and retries."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, lit, pmod, row_number, xxhash64

from apronlake.operators.frames import join_lookup
from apronlake.sources.scratch import materialize

_HASH_RANGE = 2**40


def _sampling_key(df: DataFrame) -> Column:
    return pmod(xxhash64(*df.columns), lit(_HASH_RANGE)) / _HASH_RANGE


def sample_by_hash(df: DataFrame, target_size: int) -> DataFrame:
    """Sample about ``target_size`` rows, or all if the input is no larger, and deduplicate them."""
    return df.filter(_sampling_key(df) * df.count() < target_size).distinct()


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Sample at most ``limit`` distinct rows, ordered by sampling key."""
    return sample_by_hash(df, 2 * limit).orderBy(_sampling_key(df)).limit(limit)


def stratified_sample(df: DataFrame, label: str, limit: int) -> DataFrame:
    """Sample at most ``limit`` distinct rows per ``label``, so that rare labels are represented."""
    # Materialize the counts so Spark knows their size and broadcasts them before any shuffle.
    counts = materialize(
        df.groupBy(label).agg(count("*").alias("_rows")), "label-counts"
    )
    sampled = join_lookup(df, counts, [label]).filter(
        _sampling_key(df) * col("_rows") < 2 * limit
    )
    row_num = row_number().over(Window.partitionBy(label).orderBy(_sampling_key(df)))
    ranked = sampled.select(*df.columns).distinct().withColumn("_place", row_num)
    return ranked.filter(col("_place") <= limit).drop("_place")
