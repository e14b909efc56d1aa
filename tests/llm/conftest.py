import pytest

from apronlake.session import session_settings


@pytest.fixture
def many_partitions(spark):
    """Force many shuffle partitions even for tiny inputs, which AQE would coalesce into one."""
    settings = {
        "spark.sql.shuffle.partitions": "13",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield
