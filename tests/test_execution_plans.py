"""Tests for the physical plan properties that queries need in order to scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rand, when

from apronlake.operators.frames import join_lookup
from apronlake.queries import get_all_queries
from apronlake.session import session_settings
from tests.support import get_executed_plan

QUERIES = get_all_queries()
LAZY_QUERIES = """
    poll_window flight_selection normalize_arrivals poll_counts poll_outages rejected_messages
    message_schema_drift lake_freshness layer_reconciliation quality_report not_null_failures
    snapshot_key_repeats business_rule_audit airline_punctuality delay_cube weekday_hour_profile
    frequent_delayed_routes arrival_congestion arrivals_board_as_of flight_state_history
    status_transitions estimate_accuracy unfinished_flights flight_delay_streaks
    hourly_delay_forecast late_snapshots stranded_lake_lines
""".split()


@pytest.fixture
def plan(spark, messy_dir):
    """Return a function that plans a query with auto-broadcast off, to simulate large tables."""

    def get_physical_plan(name):
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            return (
                QUERIES[name](spark, messy_dir)
                ._jdf.queryExecution()
                .executedPlan()
                .toString()
            )

    return get_physical_plan


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_plan_has_no_cross_join_broadcast_python_udf_or_unbounded_aggregate(plan, name):
    assert not re.search(
        "Cartesian|Broadcast|Python|collect_(list|set)|percentile", plan(name)
    )


@pytest.mark.parametrize(
    "name",
    [
        "normalize_arrivals",
        "poll_counts",
        "poll_window",
        "topic_snapshots",
        "stage_arrivals",
    ],
)
def test_narrow_transformations_do_not_shuffle(plan, name):
    assert "Exchange" not in plan(name)


def test_latest_arrivals_applies_partial_window_limit_before_single_shuffle(plan):
    post_shuffle, pre_shuffle = plan("latest_arrivals").split("Exchange")
    assert "WindowGroupLimit" in post_shuffle
    assert re.search("WindowGroupLimit.*Partial", pre_shuffle)


def test_filter_on_decoded_messages_does_not_reparse_json(plan):
    assert plan("topic_snapshots").count("from_json(StructField(flight_number") == 1


@pytest.mark.parametrize("name", ["quality_report", "not_null_failures"])
def test_models_downstream_of_staging_share_one_ranking_window(spark, messy_dir, name):
    executed_plan = get_executed_plan(QUERIES[name](spark, messy_dir))
    assert len(re.findall("WindowGroupLimit.*Partial", executed_plan)) == 1


def test_scans_use_column_pruning_and_predicate_pushdown(plan):
    assert "ReadSchema: struct<status_bucket:string>" in plan(
        "accepted_values_failures"
    )
    assert "LessThan(scheduled_arrival_utc" in plan("hourly_delay_forecast")


def test_lookup_against_aggregate_uses_skew_join(spark):
    key = when(col("id") % 3 > 0, col("id") % 5000)
    facts_df = spark.range(300_000, numPartitions=8).select(
        key.alias("key"), rand(1).alias("value")
    )
    lookup_df = facts_df.groupBy("key").agg(F.max("value").alias("greatest"))
    skew_settings = {
        "spark.sql.shuffle.partitions": "50",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    }
    with session_settings(spark, skew_settings):
        assert "skew=true" in get_executed_plan(
            join_lookup(facts_df, lookup_df, ["key"])
        )
