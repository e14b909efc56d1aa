"""Tests for lake loading and compaction. Malformed lines are synthetic."""

import random
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from apronlake import schemas
from apronlake.operators.lake_lines import validate_lines, to_raw_rows
from apronlake.plans.backfills import migrate_to_iata
from apronlake.plans.compaction import CompactionMismatchError, compact_lake
from apronlake.plans.raw_load import (
    IncrementalLoad,
    TooManyBadLinesError,
    raw_table,
    reload_raw,
)
from apronlake.queries.lake import DEFAULT_CUTOFFS, lake_compaction
from apronlake.session import session_settings
from apronlake.sources.dataset import Dataset
from apronlake.sources.lakes import DatePartitionedLake, FolderLake
from apronlake.sources.tables import FolderTable
from tests.support import (
    assert_matches_sql,
    at,
    list_data_files,
    collect_dicts,
    payload,
    collect_rows,
    make_table_lake,
)


@pytest.fixture
def raw(spark, tmp_path):
    return raw_table(spark, str(tmp_path / "raw"))


@pytest.fixture
def quarantine(spark, tmp_path):
    return FolderTable(spark, str(tmp_path / "quarantine"), schemas.BAD_LINE)


def test_reload_overwrites_entire_table(spark, raw, quarantine):
    reload_raw(
        make_table_lake(spark, [payload(ingested_at=at("09:00", day=-5))]),
        raw,
        quarantine,
    )
    for _ in range(2):
        assert (
            reload_raw(
                make_table_lake(spark, [payload(), " ", payload()]), raw, quarantine
            )
            == 0
        )
        assert collect_rows(raw.read(), "ingested_at") == [(at("09:55"),)] * 2


def test_exceeding_max_bad_lines_fails_load_and_quarantines_all_bad_lines(
    spark, tmp_path, raw, quarantine
):
    reload_raw(make_table_lake(spark, [payload()]), raw, quarantine)
    files_before = list_data_files(tmp_path / "raw")
    lake = make_table_lake(
        spark, ["{}", "{bad"], [payload(revised_arrival_utc="", ingested_at="junk")]
    )
    with pytest.raises(TooManyBadLinesError) as exc_info:
        reload_raw(lake, raw, quarantine, max_bad_lines=1)
    assert exc_info.value.bad_lines == 2
    assert list_data_files(tmp_path / "raw") == files_before
    assert sorted(
        collect_rows(quarantine.read(), "file_id", "line_no", "reason", "bad_field")
    ) == [
        ("1", 2, "not_object", None),
        ("2", 1, "bad_time", "revised_arrival_utc"),
    ]
    assert reload_raw(lake, raw, quarantine, max_bad_lines=2) == 2
    assert collect_rows(raw.read()) == [(None,) * len(schemas.RAW_TABLE)]


def test_raw_table_is_partitioned_and_clustered(
    spark, messy_dir, tmp_path, raw, quarantine
):
    reload_raw(Dataset(spark, messy_dir).lake(), raw, quarantine, max_bad_lines=None)
    files = list_data_files(tmp_path / "raw", "ingested_date=*/*.parquet")
    assert len(files) == raw.read().select("ingested_date").distinct().count()
    for file in files:
        keys = collect_rows(pq.ParquetFile(file).read(), "origin_icao", "status_bucket")
        assert keys == sorted(keys, key=lambda key: [(v is not None, v) for v in key])


def test_large_date_partition_is_split_into_files_by_origin_range(
    spark, tmp_path, raw, quarantine
):
    origins = [f"OR{i % 40:02d}" for i in range(400)] + ["OR20"] * 400
    shuffle_settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, shuffle_settings):
        lake = make_table_lake(
            spark, [payload(origin_icao=origin) for origin in origins]
        )
        reload_raw(lake, raw, quarantine)
    origins_per_file = [
        pq.ParquetFile(file).read()["origin_icao"]
        for file in list_data_files(tmp_path / "raw")
    ]
    ranges = sorted(
        (column[0].as_py(), column[-1].as_py()) for column in origins_per_file
    )
    assert len(origins_per_file) == 8 and max(map(len, origins_per_file)) < 200
    assert all(previous[1] <= current[0] for previous, current in pairwise(ranges))
    assert ranges.count(("OR20", "OR20")) >= 2


def test_reload_and_compaction_do_not_cache(
    spark, tmp_path, raw, quarantine, monkeypatch
):
    lake = make_table_lake(spark, [payload(), "{bad"])
    monkeypatch.setattr(type(lake.all_lines), "persist", pytest.fail)
    assert reload_raw(lake, raw, quarantine, max_bad_lines=1) == 1
    assert (
        compact_lake(
            lake, DatePartitionedLake(spark, str(tmp_path / "dated")), quarantine
        ).count()
        == 1
    )


def test_line_numbers_are_preserved_across_input_splits(
    spark, tmp_path, raw, quarantine
):
    rng, folder = random.Random(2), tmp_path / "lake"
    lines = [rng.choice([payload()] * 8 + ["", f"bad line {n}"]) for n in range(1, 400)]
    (folder / "nested").mkdir(parents=True)
    (folder / "nested/large").write_text("\n".join(lines))
    (folder / "small").write_text("{}\r\nbad line 2\n")
    (folder / ".in-progress").write_text("torn")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        reload_raw(FolderLake(spark, str(folder)), raw, quarantine, max_bad_lines=None)
    bad_lines = collect_rows(quarantine.read(), "line_no", "line_text")
    assert len(bad_lines) == 1 + sum(line.startswith("bad") for line in lines)
    assert all(text == f"bad line {line_no}" for line_no, text in bad_lines)
    assert raw.read().count() == 1 + lines.count(payload())


def test_incremental_load_is_idempotent_and_matches_full_reload(
    spark, messy_dir, tmp_path
):
    load = IncrementalLoad.in_folder(spark, str(tmp_path))
    increments = Dataset(spark, messy_dir).lake().increments(DEFAULT_CUTOFFS)
    for increment_id in (0, 1, 1, 2):
        load.add(increments[increment_id], increment_id)
    assert_matches_sql(load.raw.read(), messy_dir, "raw_reload")
    assert (
        load.quarantine.read().count() == load.quarantine.read().distinct().count() > 0
    )


def test_increment_rewrites_only_affected_partitions(spark, tmp_path):
    load = IncrementalLoad.in_folder(spark, str(tmp_path))
    load.add(
        make_table_lake(spark, [payload(), payload(ingested_at=at("09:00", day=1))]), 1
    )
    second_day_files = list_data_files(
        tmp_path, "**/ingested_date=2026-03-02/**/part-*"
    )
    assert load.add(make_table_lake(spark, [payload(), "{}"]), 2) == [
        "2026-03-01",
        None,
    ]
    assert (
        list_data_files(tmp_path, "**/ingested_date=2026-03-02/**/part-*")
        == second_day_files
    )
    assert load.raw.read().count() == 4


def test_compaction_reports_per_partition_stats(spark, sample_dir):
    report_df = lake_compaction(spark, sample_dir)
    assert_matches_sql(report_df.drop("output_files"), sample_dir, "lake_lines_by_date")
    assert set(collect_rows(report_df, "output_files")) == {(1,)}


def test_repeated_compaction_yields_same_raw_table(
    spark, messy_dir, tmp_path, quarantine
):
    target = DatePartitionedLake(spark, str(tmp_path / "dated"))
    for _ in range(2):
        compact_lake(Dataset(spark, messy_dir).lake(), target, quarantine)
    folder_lake = FolderLake(spark, str(tmp_path / "dated"))
    assert_matches_sql(
        to_raw_rows(validate_lines(folder_lake.lines())), messy_dir, "raw_reload"
    )


def test_compaction_preserves_bytes_and_splits_only_large_partitions(
    spark, tmp_path, quarantine
):
    edge_case_line = ' {"extra" : "é\\u00e9"}\r'
    lake = make_table_lake(spark, *[[payload()] * 20] * 5, [edge_case_line] * 200)
    target = DatePartitionedLake(spark, str(tmp_path / "dated"))
    report = collect_dicts(compact_lake(lake, target, quarantine, file_bytes=1000))
    output_file_counts = {row["source_files"]: row["output_files"] for row in report}
    assert output_file_counts[1] == 1 < output_file_counts[5] <= 5
    (null_partition_file,) = list_data_files(tmp_path / "dated", "*DEFAULT*/*/part-*")
    assert (
        Path(null_partition_file).read_bytes() == f"{edge_case_line}\n".encode() * 200
    )


def test_compaction_quarantines_original_lines_with_embedded_newlines(
    spark, tmp_path, quarantine
):
    target = DatePartitionedLake(spark, str(tmp_path / "dated"))
    compact_lake(make_table_lake(spark, ["{\n}", "{\n"]), target, quarantine)
    assert collect_rows(target.lines(), "line_text") == [("{ }",)]
    quarantined_rows = sorted(
        collect_rows(quarantine.read(), "line_no", "reason", "line_text")
    )
    assert quarantined_rows == [(1, "line_feed", "{\n}"), (2, "not_object", "{\n")]


def test_compaction_detects_unexpected_lines_in_target(spark, tmp_path, quarantine):
    unexpected_partition = tmp_path / "dated/ingested_date=2020-01-01/increment=0"
    unexpected_partition.mkdir(parents=True)
    (unexpected_partition / "part-0").write_text("{}\n")
    target = DatePartitionedLake(spark, str(tmp_path / "dated"))
    with pytest.raises(CompactionMismatchError, match="2020-01-01"):
        compact_lake(make_table_lake(spark, [payload()]), target, quarantine)


def test_iata_migration_is_compatible_with_existing_readers(spark, messy_dir, raw):
    dataset = Dataset(spark, messy_dir)
    migrate_to_iata(
        *map(dataset.table, ("raw_arrivals", "airports", "airlines")), raw.location
    )
    assert_matches_sql(raw.read().drop("ingested_date"), messy_dir, "raw_snapshots")
