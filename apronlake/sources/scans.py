"""Parquet scans with a capped split size, so tasks stay small regardless of table size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SPLIT_SIZE_CONF_KEY = "spark.sql.files.maxPartitionBytes"

# Snapshots expand to about 15x their Parquet size in memory, and each task sorts its whole input
# to find the latest snapshot per flight. Spark's default 128 MB split would grow to gigabytes.
MAX_SPLIT_BYTES = 16 * 1024**2


def read_parquet(
    spark: SparkSession, schema: StructType, *paths: str, **options: str
) -> DataFrame:
    """Read ``paths`` in splits of at most ``MAX_SPLIT_BYTES``. Row groups are never split.

    Spark has no per-table split size: a scan reads the setting at execution time from the session
    that opened the files. The files are therefore opened in a separate session, and a union with
    an empty DataFrame binds the scan to ``spark`` without changing its configuration.
    """
    scan_df = (
        _get_scan_session(spark).read.schema(schema).options(**options).parquet(*paths)
    )
    return _bind_to_session(spark, scan_df)


def read_view(spark: SparkSession, view_name: str) -> DataFrame:
    """Read a database-qualified view with the same split size limit as ``read_parquet``."""
    scan_session = _get_scan_session(spark)
    scan_session.catalog.setCurrentCatalog(spark.catalog.currentCatalog())
    return _bind_to_session(spark, scan_session.table(view_name))


def _bind_to_session(spark: SparkSession, scan_df: DataFrame) -> DataFrame:
    return (
        spark.range(0).select().limit(0).unionByName(scan_df, allowMissingColumns=True)
    )


def _get_scan_session(spark: SparkSession) -> SparkSession:
    """Return a session with ``spark``'s SQL and file system settings and a capped split size."""
    java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
    if (
        java_utils.byteStringAsBytes(spark.conf.get(SPLIT_SIZE_CONF_KEY))
        <= MAX_SPLIT_BYTES
    ):
        return spark
    scan_session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if not key.startswith("spark.") or spark.conf.isModifiable(key):
            scan_session.conf.set(key, value)
    scan_session.conf.set(SPLIT_SIZE_CONF_KEY, MAX_SPLIT_BYTES)
    return scan_session
