"""Tests that multi-step jobs return complete results when executors are lost between steps."""

import pytest

from apronlake.queries import get_all_queries
from apronlake.sources.batches import BatchFolder
from apronlake.sources.scratch import IterationStore
from apronlake.sources.versions import VersionedTable
from tests.support import assert_matches_sql


def simulate_executor_loss(spark) -> int:
    """Drop all cached blocks and shuffle outputs; return the number of RDDs and shuffles affected."""
    spark_env = spark._jsc.sc().env()
    map_output_tracker = spark_env.mapOutputTracker()
    map_output_tracker.removeOutputsOnExecutor(spark_env.executorId())
    cached_rdd_ids = list(spark._jsc.getPersistentRDDs())
    for rdd_id in cached_rdd_ids:
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    return len(cached_rdd_ids) + map_output_tracker.shuffleStatuses().size()


@pytest.fixture
def lose_executors_after(spark, monkeypatch):
    """Yield a helper that patches a method to simulate losing all executors after each call."""
    loss_counts = []

    def patch(target, method_name):
        original_method = getattr(target, method_name)

        def call_with_executor_loss(*args, **kwargs):
            result = original_method(*args, **kwargs)
            loss_counts.append(simulate_executor_loss(spark))
            return result

        monkeypatch.setattr(target, method_name, call_with_executor_loss)

    yield patch
    assert any(loss_counts)


@pytest.mark.parametrize("name", ["rescheduled_flights", "origin_alias_groups"])
def test_iterative_queries_resume_from_checkpoints(
    spark, messy_dir, lose_executors_after, name
):
    lose_executors_after(IterationStore, "save")
    assert_matches_sql(get_all_queries()[name](spark, messy_dir), messy_dir, name)


@pytest.mark.parametrize(
    ("name", "table", "write"),
    [
        ("warehouse_refresh", VersionedTable, "replace"),
        ("marts_incremental_refresh", BatchFolder, "append"),
    ],
)
def test_load_recomputes_validated_lines_after_executor_loss(
    spark, messy_dir, lose_executors_after, name, table, write
):
    lose_executors_after(table, write)
    assert_matches_sql(get_all_queries()[name](spark, messy_dir), messy_dir, name)
