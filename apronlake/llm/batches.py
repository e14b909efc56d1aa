"""Helpers for running Python functions as Arrow UDFs."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Maximum number of rows converted to Python objects at a time.
_SLICE_ROWS = 256

# Spark's default allows text batches of up to 64 MB, and each task holds several off-heap copies.
# This lower limit applies unless the session sets its own.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20


def apply_batch_udf(
    function: Callable[..., Iterable], result_type: str, *inputs: Column | str
) -> Column:
    """Apply a function that takes one list per input column and returns one result per row.

    Return structs as tuples, and arrays as lists or numpy arrays.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _SLICE_ROWS):
                columns = batch.slice(start, _SLICE_ROWS).flatten()
                results = function(*(column.to_pylist() for column in columns))
                yield pa.array(list(results), arrow_type)

    return arrow_udf(apply, spark_type)(struct(*inputs))


def apply_row_udf(
    function: Callable[..., object], result_type: str, *inputs: Column | str
) -> Column:
    """Like ``apply_batch_udf``, but call ``function`` once per row."""
    return apply_batch_udf(
        lambda *columns: map(function, *columns), result_type, *inputs
    )
