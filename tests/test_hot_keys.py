"""Test operators that split hot keys against simple, single-threaded reference implementations."""

import random
from datetime import timedelta
from itertools import groupby, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, when

from apronlake.analytics.congestion import arrival_congestion
from apronlake.analytics.histories import build_state_history, status_transitions
from apronlake.analytics.reschedules import rescheduled_flights
from apronlake.operators.graphs import connected_components, resolve_chains
from apronlake.operators.quantiles import quantile, add_rank_ranges
from apronlake.operators.sequences import add_sequence_columns
from apronlake.operators.skew import SLICE_ROWS, in_even_slices, split_hot_keys
from apronlake.schemas import DOUBLE, TIMESTAMP, LONG, STRING, record
from apronlake.session import session_settings
from apronlake.sources.dataset import Dataset
from tests.support import (
    START,
    assert_matches_sql,
    assert_same_rows,
    make_df,
    append_to_table,
    collect_rows,
    make_snapshot,
)


@pytest.fixture(autouse=True)
def slices(request, spark):
    """Split even tiny inputs into many partitions, which Spark would otherwise coalesce into one."""
    settings = {
        "spark.sql.shuffle.partitions": str(getattr(request, "param", 10)),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.mark.parametrize(
    ("slice_rows", "slices"), [(0, 306), (45, 7), (100_000, 7)], indirect=["slices"]
)
def test_sequence_columns_are_independent_of_slice_size(spark, slice_rows):
    rng = random.Random(3)
    events = sorted(
        (key, START + timedelta(minutes=minute), rng.choice(["a", "a", "a", "b", None]))
        for key, length in (("hot", 300), ("short", 5), ("single", 1))
        for minute in rng.sample(range(1000), length)
    )
    expected = []
    for _, history in groupby(events, key=lambda event: event[0]):
        padded, run_no = [None, *history, None], 0
        for prev_event, event, next_event in zip(
            padded, padded[1:], padded[2:], strict=False
        ):
            run_no += prev_event is None or prev_event[2] != event[2]
            expected.append(
                (
                    *event,
                    *(prev_event or [None] * 3)[1:],
                    next_event and next_event[1],
                    run_no,
                )
            )

    result_df = add_sequence_columns(
        make_df(spark, events, record(key=STRING, time=TIMESTAMP, value=STRING)),
        ["key"],
        "time",
        col("value"),
        slice_rows=slice_rows,
    ).selectExpr("key", "time", "state AS value", "previous.*", "next_at", "run_no")
    assert_same_rows(collect_rows(result_df), expected)


def test_hot_key_is_detected_by_absolute_row_count_in_large_input(spark):
    key = when(col("id") >= 1500, floor(col("id") / 50))
    regular_df, hot_df = split_hot_keys(
        spark.range(10_001_500).select(key.alias("key")), ["key"], 50
    )
    assert collect_rows(hot_df.groupBy("key").count()) == [(None, 1500)]
    assert regular_df.count() == 10_000_000


def test_hot_key_is_split_evenly_despite_skewed_timestamps(spark):
    burst_rows = [("hot", START + timedelta(microseconds=n)) for n in range(900)]
    sparse_rows = [("hot", START + timedelta(days=n)) for n in range(1, 101)]
    regular_rows = [(f"key {n}", START) for n in range(20)]
    events_df = make_df(
        spark,
        burst_rows + sparse_rows + regular_rows,
        record(key=STRING, time=TIMESTAMP),
    )
    regular_df, hot_df = split_hot_keys(events_df, ["key"], slice_rows=100)
    assert_same_rows(collect_rows(regular_df), regular_rows)
    sliced_df = in_even_slices(hot_df, ["key"], ["time"])
    sizes = [size for _, size in collect_rows(sliced_df.groupBy("slice").count())]
    assert sum(sizes) == 1000 and max(sizes) <= 150
    assert split_hot_keys(events_df, ["key"], slice_rows=1000)[1] is None


def test_hot_key_flight_history_matches_single_window_reference(spark, tmp_path):
    rng = random.Random(8)
    hot_key_snapshots = [
        make_snapshot(
            ingested_at=START + timedelta(milliseconds=rng.randrange(SLICE_ROWS)),
            status=rng.choice(["expected"] * 20 + ["delayed", "unknown", None]),
        )
        for _ in range(SLICE_ROWS + 1)
    ]
    append_to_table(
        tmp_path,
        "raw_arrivals",
        [*hot_key_snapshots, make_snapshot(flight_number="B 2"), {}],
    )
    staged_df = Dataset(spark, str(tmp_path)).snapshots()
    assert_matches_sql(build_state_history(staged_df), tmp_path, "flight_state_history")
    assert_matches_sql(status_transitions(staged_df), tmp_path, "status_transitions")


@pytest.mark.parametrize("slice_rows", [1, SLICE_ROWS])
def test_quantiles_are_exact(spark, slice_rows):
    rng = random.Random(4)
    groups = {
        "spread": [rng.gauss(0, 1) * 10 ** rng.randint(-3, 6) for _ in range(500)],
        "narrow": [1000 + rng.random() for _ in range(200)],
        "repeats": [rng.choice([-1.0, -0.0, 0.0, 5.0]) for _ in range(101)],
        "single": [3.0],
        None: [1.0, 2.0],
    }
    fractions = [0.0, 0.25, 0.5, 0.95, 1.0]
    rows = [(key, value) for key, values in groups.items() for value in values]
    counts_df = (
        make_df(spark, rows, record(key=STRING, value=DOUBLE))
        .groupBy("key", "value")
        .count()
    )
    result_df = (
        add_rank_ranges(counts_df, ["key"], "value", "count", slice_rows)
        .groupBy("key")
        .agg(
            *(
                quantile("value", fraction).alias(str(fraction))
                for fraction in fractions
            )
        )
    )
    expected = [
        (key, *np.quantile(values, fractions).tolist())
        for key, values in groups.items()
    ]
    assert_same_rows(collect_rows(result_df), expected)


def test_chains_resolve_to_terminal_node(spark):
    successors = {node: node + 1 for node in range(40)} | {100: 20, 101: 100, 200: 201}
    expected = []
    for node, successor in successors.items():
        terminal_node, hops = successor, 1
        while terminal_node in successors:
            terminal_node = successors[terminal_node]
            hops = hops + 1
        expected.append((node, successor, terminal_node, hops))
    edges_df = make_df(
        spark, list(successors.items()), record(node=LONG, successor=LONG)
    )
    assert_same_rows(collect_rows(resolve_chains(edges_df)), expected)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(6)
    edges = list(pairwise(rng.sample(range(60), 60)))
    edges += [(199, leaf) for leaf in range(100, 140)] + [(500, 500)]
    edges += [(rng.randrange(300, 360), rng.randrange(300, 360)) for _ in range(50)]
    labels = {node: node for edge in edges for node in edge}
    for _ in labels:
        for src, dst in edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    result_df = connected_components(
        make_df(spark, edges, record(node=LONG, other=LONG))
    )
    assert_same_rows(
        collect_rows(result_df), [pair for pair in labels.items() if pair[0] != pair[1]]
    )


def test_long_path_forms_single_component(spark):
    edges_df = spark.range(10_000).selectExpr("id AS node", "id + 1 AS other")
    assert collect_rows(
        connected_components(edges_df).groupBy("component").count()
    ) == [(0, 10_000)]


@pytest.fixture(scope="module")
def crowded(spark, tmp_path_factory):
    """Build a skewed dataset: one flight number with 400 arrivals scheduled around midnight."""
    rng = random.Random(7)
    data_dir = tmp_path_factory.mktemp("crowded")
    snapshots = [
        make_snapshot(
            scheduled_arrival_utc=START
            + timedelta(minutes=minute, microseconds=minute % 3 // 2),
            ingested_at=START + timedelta(minutes=first_seen + rng.randrange(3)),
            status_bucket=rng.choice(["delayed", "on_time"]),
        )
        for minute in rng.sample(range(-500, 500), 400)
        for first_seen in [rng.randrange(100)] * 2
    ]
    append_to_table(data_dir, "raw_arrivals", snapshots)
    return Dataset(spark, str(data_dir))


@pytest.mark.parametrize("slice_rows", [1, SLICE_ROWS])
def test_hot_key_reschedules_match_all_pairs_reference(crowded, slice_rows):
    result_df = rescheduled_flights(crowded.snapshots(), slice_rows=slice_rows)
    assert_matches_sql(result_df, crowded.folder, "rescheduled_flights")


def test_sliced_congestion_matches_unpartitioned_reference(crowded):
    assert_matches_sql(
        arrival_congestion(crowded.flights()), crowded.folder, "arrival_congestion"
    )
