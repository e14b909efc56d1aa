"""Tests for full and incremental warehouse refreshes. Malformed lines are synthetic."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from apronlake import schemas
from apronlake.operators.models import MARTS, define_models
from apronlake.operators.snapshots import latest, stage
from apronlake.plans.backfills import backfill_raw_table
from apronlake.plans.incremental import (
    SCHEDULED_DATE_COLUMN,
    IncrementalMarts,
    create_daily_table,
    upsert_latest,
)
from apronlake.plans.raw_load import TooManyBadLinesError
from apronlake.plans.warehouse import Warehouse, refresh
from apronlake.sources.dataset import Dataset
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_same_rows,
    at,
    list_data_files,
    make_df,
    payload,
    collect_rows,
    make_snapshot,
    stop,
    make_table_lake,
)


@pytest.fixture(params=["folder", "database"])
def warehouse(request, spark, tmp_path):
    if request.param == "folder":
        return Warehouse.in_folder(spark, str(tmp_path))
    return Warehouse.in_database(spark, request.getfixturevalue("database"))


def numbers(warehouse) -> set:
    arrivals_df = warehouse.marts["recent_arrivals"].read()
    return {
        flight_number for (flight_number,) in collect_rows(arrivals_df, "flight_number")
    }


def test_marts_update_after_failed_checks_but_not_after_rejected_load(spark, warehouse):
    assert refresh(make_table_lake(spark, [payload()]), warehouse)
    assert not refresh(
        make_table_lake(spark, [payload(), payload(flight_number=None)]), warehouse
    )
    assert numbers(warehouse) == {"A 1", None}
    prefix = f"{warehouse.database}." if warehouse.database else ""
    assert spark.sql(f"SELECT * FROM {prefix}latest_arrivals").count() == 2
    with pytest.raises(TooManyBadLinesError):
        refresh(
            make_table_lake(spark, [payload(flight_number="B 2"), "{bad"]), warehouse
        )
    assert numbers(warehouse) == {"A 1", None}


def test_rerun_recovers_from_crash_during_mart_writes(spark, warehouse, monkeypatch):
    lake = make_table_lake(spark, [payload(), payload(flight_number="B 2")])
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(warehouse.marts["delay_trend"], "replace", stop)
        patch.setattr(warehouse.report, "replace", pytest.fail)
        refresh(lake, warehouse)
    assert refresh(lake, warehouse)
    assert collect_rows(warehouse.marts["delay_trend"].read(), "total_flights") == [
        (2,)
    ]
    assert warehouse.raw.read().count() == 2


def test_views_stay_readable_during_refreshes_and_after_failed_write(spark, warehouse):
    prefix = f"{warehouse.database}." if warehouse.database else ""

    def run_refreshes(*row_counts: int) -> None:
        for row_count in row_counts:
            lines = [
                payload(flight_number=f"A {number}") for number in range(row_count)
            ]
            refresh(make_table_lake(spark, lines), warehouse)

    def get_view_row_counts() -> set[int]:
        views = ("stage_arrivals", "latest_arrivals")
        return {len(collect_rows(spark.table(prefix + view))) for view in views}

    run_refreshes(1)
    with ThreadPoolExecutor() as pool:
        refresh_future = pool.submit(run_refreshes, 2, 3, 4)
        while not refresh_future.done():
            assert get_view_row_counts() <= {1, 2, 3, 4}
        refresh_future.result()
    with pytest.raises(PySparkException):
        failing_col = raise_error(lit("lost")).cast("string")
        warehouse.raw.replace(warehouse.raw.read().withColumn("status", failing_col))
    assert get_view_row_counts() == {4}


def test_database_views_reflect_raw_table_updates_in_other_sessions(
    spark, messy_dir, database
):
    warehouse = Warehouse.in_database(spark, database)
    backfill_raw_table(make_df(spark, [make_snapshot()]), warehouse.raw)
    warehouse.publish_views()
    backfill_raw_table(Dataset(spark, messy_dir).table("raw_arrivals"), warehouse.raw)
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    for view in ("stage_arrivals", "latest_arrivals"):
        assert_matches_sql(
            other_session.sql(f"SELECT * FROM {database}.{view}"), messy_dir, view
        )


def test_upsert_latest_is_idempotent_and_order_independent(spark, messy_dir, tmp_path):
    staged_df = Dataset(spark, messy_dir).snapshots()
    batches = staged_df.randomSplit([1.0, 1.0, 1.0], seed=1)
    state_table = create_daily_table(spark, str(tmp_path), schemas.STAGED)
    for batch_index in (2, 0, 2, 1):
        upsert_latest(state_table, batches[batch_index])
    assert_same_rows(collect_rows(state_table.read()), collect_rows(latest(staged_df)))


def test_incremental_marts_rewrite_only_affected_date_partitions(spark, tmp_path):
    existing_snapshots = [
        make_snapshot(),
        make_snapshot(scheduled_arrival_utc=at("10:00", day=1)),
    ]
    new_snapshots = [make_snapshot(origin_icao="OR02", ingested_at=at("10:00")), {}]
    marts = IncrementalMarts(spark, str(tmp_path))
    marts.rebuild(stage(make_df(spark, existing_snapshots)))
    unaffected_files = list_data_files(
        tmp_path, f"**/{SCHEDULED_DATE_COLUMN}=2026-03-02/part-*"
    )
    full_rebuild = define_models(make_df(spark, existing_snapshots + new_snapshots))
    for _ in range(2):
        assert marts.absorb(stage(make_df(spark, new_snapshots))) == [
            "2026-03-01",
            None,
        ]
        for name, mart in MARTS.items():
            stored_rows = collect_rows(marts.tables[name].read(), *mart.schema.names)
            assert_same_rows(stored_rows, collect_rows(full_rebuild[name]))
    assert len(unaffected_files) == len(MARTS)
    assert (
        list_data_files(tmp_path, f"**/{SCHEDULED_DATE_COLUMN}=2026-03-02/part-*")
        == unaffected_files
    )
