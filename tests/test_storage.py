"""Tests for tables, batch folders, topics and scratch storage."""

import gzip
import uuid
from datetime import date, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from apronlake.queries.topic import republish_snapshots
from apronlake.schemas import BINARY, DATE, TIMESTAMP, INT, LONG, STRING, record
from apronlake.sources.batches import BatchFolder
from apronlake.sources.files import Location
from apronlake.sources.scratch import create_scratch_folder, get_shared_folder
from apronlake.sources.tables import FolderTable
from apronlake.sources.topics import (
    MESSAGES_PER_FILE,
    FolderTopic,
    kafka_records_to_messages,
)
from apronlake.sources.versions import VersionedTable, find_expired_paths
from tests.support import (
    at,
    list_data_files,
    make_df,
    append_to_table,
    collect_rows,
    make_snapshot,
)

SCHEMA = record(day=DATE, value=LONG)
FIRST, SECOND = date(2026, 3, 1), date(2026, 3, 2)


def values(df) -> list[int]:
    return sorted(value for (value,) in collect_rows(df, "value"))


@pytest.fixture
def three_days(spark):
    return make_df(spark, [(FIRST, 1), (SECOND, 2), (None, 3)], SCHEMA)


@pytest.fixture(params=[FolderTable, VersionedTable])
def table(request, spark, tmp_path, three_days):
    partitioned_table = request.param(spark, str(tmp_path / "t"), SCHEMA, "day")
    partitioned_table.replace(three_days)
    return partitioned_table


def test_replace_overwrites_entire_table(spark, table):
    table.replace(make_df(spark, [(SECOND, 4)], SCHEMA))
    assert collect_rows(table.read()) == [(SECOND, 4)]
    table.replace(make_df(spark, [], SCHEMA))
    assert collect_rows(table.read()) == []


def test_partition_overwrite_preserves_files_in_other_partitions(spark, table):
    untouched_files = {file for file in table.read().inputFiles() if str(FIRST) in file}
    table.replace_periods(make_df(spark, [(SECOND, 4), (None, 5)], SCHEMA))
    assert values(table.read()) == [1, 4, 5]
    assert untouched_files and untouched_files < set(table.read().inputFiles())


def test_read_periods_returns_only_requested_partitions(table):
    assert values(table.read_periods([str(FIRST), None, "2030-01-01"])) == [1, 3]
    assert values(table.read_periods([])) == []


def test_versioned_table_self_overwrite_preserves_reader_snapshot(
    spark, tmp_path, three_days
):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, "day")
    table.replace(three_days)
    original_df = table.read()
    table.replace_periods(table.read().withColumn("value", col("value") * 10))
    assert values(original_df) == [1, 2, 3]
    assert values(table.read()) == [10, 20, 30]


def test_failed_write_leaves_versioned_table_unchanged(spark, tmp_path, three_days):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    table.replace(three_days)
    failing_expr = when(col("value") == 2, raise_error(lit("lost"))).otherwise(0)
    with pytest.raises(PySparkException):
        table.replace(table.read().withColumn("value", failing_expr))
    assert values(table.read()) == [1, 2, 3]


def test_versioned_table_partition_can_be_truncated(spark, tmp_path, three_days):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, "day")
    table.replace(three_days)
    table.replace_periods(
        make_df(spark, [(FIRST, 4)], SCHEMA), emptying=[str(FIRST), None]
    )
    assert values(table.read()) == [2, 4]


def test_writer_expires_only_its_own_unused_versions(spark, tmp_path, three_days):
    VersionedTable(spark, str(tmp_path), SCHEMA, "day").replace(three_days)
    previous_writer_paths = [
        *tmp_path.glob("_current/*.json"),
        *tmp_path.glob("version=*"),
    ]
    table = VersionedTable(spark, str(tmp_path), SCHEMA, "day", retention=timedelta(0))
    table.replace(three_days)
    table.replace_periods(make_df(spark, [(FIRST, 4)], SCHEMA))
    table.replace_periods(make_df(spark, [(FIRST, 5)], SCHEMA))
    assert values(table.read()) == [2, 3, 5]
    assert find_expired_paths(Location(spark, str(tmp_path)), timedelta(0)) == list(
        map(str, previous_writer_paths)
    )


def test_expired_paths_respect_retention_and_exclude_in_progress_writes(
    spark, tmp_path, three_days
):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, "day")
    table.replace(three_days)
    replaced_paths = [
        *tmp_path.glob("_current/*.json"),
        *tmp_path.glob(f"version=*/day={FIRST}"),
    ]
    table.replace_periods(make_df(spark, [(FIRST, 4)], SCHEMA))
    (tmp_path / "version=running").mkdir()
    assert find_expired_paths(Location(spark, str(tmp_path))) == []
    assert find_expired_paths(Location(spark, str(tmp_path)), timedelta(0)) == list(
        map(str, replaced_paths)
    )


@pytest.mark.parametrize("period_column", [None, "day"])
def test_catalog_table_tracks_latest_version_and_retains_old_files(
    spark, tmp_path, three_days, period_column
):
    name = f"t_{uuid.uuid4().hex}"
    folder = str(tmp_path / "the team's table")
    table = VersionedTable(spark, folder, SCHEMA, period_column, catalog_name=name)
    table.replace(three_days)
    files_before = list_data_files(tmp_path)
    assert values(spark.table(name)) == [1, 2, 3]
    table.replace(make_df(spark, [(SECOND, 4), (None, 5)], SCHEMA))
    assert set(collect_rows(spark.newSession().table(name), "day", "value")) == {
        (SECOND, 4),
        (None, 5),
    }
    table.replace(make_df(spark, [(FIRST, 6)], SCHEMA))
    assert values(spark.table(name)) == [6]
    assert files_before.items() < list_data_files(tmp_path).items()


def test_existing_managed_table_is_not_overwritten(spark, tmp_path, three_days):
    name = f"t_{uuid.uuid4().hex}"
    three_days.write.partitionBy("day").saveAsTable(name)
    table = VersionedTable(spark, str(tmp_path), SCHEMA, "day", catalog_name=name)
    with pytest.raises(ValueError, match="is taken"):
        table.replace(make_df(spark, [], SCHEMA))
    assert values(spark.table(name)) == [1, 2, 3]


def test_catalog_name_cannot_be_reused_with_different_partitioning(
    spark, tmp_path, three_days
):
    name = f"t_{uuid.uuid4().hex}"
    VersionedTable(
        spark, str(tmp_path / "a"), SCHEMA, "day", catalog_name=name
    ).replace(three_days)
    with pytest.raises(ValueError, match="another layout"):
        VersionedTable(spark, str(tmp_path / "b"), SCHEMA, catalog_name=name).replace(
            three_days
        )


def test_retried_append_completes_partial_batch_without_duplicates(
    spark, tmp_path, three_days
):
    table = FolderTable(spark, str(tmp_path), SCHEMA, "day")
    table.append(three_days.filter("value = 1"), "a")
    assert table.append(three_days, "a") == [str(FIRST), str(SECOND), None]
    assert table.append(three_days.filter("value = 3"), "b") == [None]
    assert values(table.read()) == [1, 2, 3, 3]
    assert values(table.read_periods([None])) == [3, 3]


def test_batch_append_is_idempotent_and_atomic(spark, tmp_path, three_days):
    folder = BatchFolder(spark, str(tmp_path / "batches"), SCHEMA)
    assert collect_rows(folder.read()) == []
    folder.append(three_days, "a")
    files_before = list_data_files(tmp_path)
    folder.append(three_days, "a")
    assert list_data_files(tmp_path) == files_before
    failing_expr = when(col("value") == 2, raise_error(lit("lost"))).otherwise(
        col("value")
    )
    with pytest.raises(PySparkException):
        folder.append(folder.read().withColumn("value", failing_expr), "b")
    assert values(folder.read()) == [1, 2, 3]
    folder.append(three_days, "b")
    assert values(folder.read()) == [1, 1, 2, 2, 3, 3]


def test_folder_topic_writes_one_message_per_line(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path))
    topic.publish(make_df(spark, [('{"a":"é"}',)], record(payload=STRING)), "only")
    assert (
        "".join(Path(file).read_text("utf-8") for file in list_data_files(tmp_path))
        == '{"a":"é"}\n'
    )
    assert topic.read().columns == ["message_id", "appended_at", "payload"]


def test_republished_messages_are_compressed_on_disk(spark, tmp_path):
    flight_numbers = [f"É {number}" for number in range(2000)]
    append_to_table(
        tmp_path,
        "raw_arrivals",
        [make_snapshot(flight_number=number) for number in flight_numbers],
    )
    messages_df = republish_snapshots(spark, str(tmp_path))
    assert sorted(collect_rows(messages_df, "flight_number")) == sorted(
        zip(flight_numbers)
    )
    stored_bytes = sum(
        Path(file.removeprefix("file:")).stat().st_size
        for file in messages_df.inputFiles()
    )
    assert (
        0
        < stored_bytes
        < sum(len(text) for (text,) in collect_rows(messages_df, "payload")) / 5
    )


def test_compressed_batches_are_split_into_files_and_read_with_uncompressed_batches(
    spark, tmp_path
):
    uncompressed_topic = FolderTopic(spark, str(tmp_path))
    uncompressed_topic.publish(make_df(spark, [("é",)], record(payload=STRING)), "live")
    history_df = spark.range(MESSAGES_PER_FILE + 1, numPartitions=1).selectExpr(
        "string(id) payload"
    )
    FolderTopic(spark, str(tmp_path), compressed=True).publish(history_df, "history")
    file_contents = [
        gzip.decompress(file.read_bytes())
        for file in tmp_path.glob("batch-history/part-*")
    ]
    assert sorted(content.count(b"\n") for content in file_contents) == [
        1,
        MESSAGES_PER_FILE,
    ]
    assert sorted(collect_rows(uncompressed_topic.read().select("payload"))) == sorted(
        [("é",), *collect_rows(history_df)]
    )


def test_kafka_records_convert_to_messages_with_unique_ids(spark):
    schema = record(partition=INT, offset=LONG, timestamp=TIMESTAMP, value=BINARY)
    records_df = make_df(
        spark, [(0, 7, at("10:00"), "é".encode()), (1, 7, at("10:01"), None)], schema
    )
    assert collect_rows(kafka_records_to_messages(records_df)) == [
        (7, at("10:00"), "é"),
        (2**48 + 7, at("10:01"), None),
    ]


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    first = create_scratch_folder(spark, "job")
    second = create_scratch_folder(spark, "job")
    assert first != second
    assert first.startswith(get_shared_folder(spark).rstrip("/"))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
