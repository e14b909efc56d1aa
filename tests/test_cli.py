"""End-to-end CLI tests, from landed responses to the marts. Malformed inputs are synthetic."""

import json
from datetime import timedelta

import pytest

from apronlake.cli import build_parser, main
from apronlake.plans.compaction import COMPACTION_REPORT_SCHEMA
from apronlake.plans.incremental_warehouse import IncrementalWarehouse
from apronlake.plans.raw_load import IncrementalLoad
from apronlake.plans.warehouse import Warehouse
from apronlake.schemas import REJECTED_MESSAGE
from apronlake.sources.topics import FolderTopic
from apronlake.sources.versions import VersionedTable
from apronlake.streaming.live_tables import LiveArrivals
from tests.support import (
    LISTING,
    assert_matches_sql,
    at,
    list_data_files,
    append_to_table,
    payload,
    collect_rows,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to the test's temporary directory."""
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()], spark
    )


def test_jobs_run_end_to_end_through_shared_directories(spark, tmp_path, database, run):
    response = {"response_id": 1, "feed_id": 1, "polled_at": "2026-03-01T09:55:00"}
    response |= {"http_status": 200, "body": json.dumps({"arrivals": [LISTING]})}
    (tmp_path / "responses").mkdir()
    (tmp_path / "responses/1.json").write_text(json.dumps(response))

    commands = [
        "publish --responses @responses --format json --topic @topic --folder @publisher --once",
        "write-lake --topic @topic --lake @lake --once",
        "live arrivals --topic @topic --folder @live --once",
        f"follow-lake --lake @lake --folder @following --database {database} --once",
        "load-days --lake @lake --folder @days --once",
        "compact-lake --lake @lake --output @compact --quarantine @quarantine",
        "load-raw --lake @compact --warehouse @warehouse",
        "build-models --warehouse @warehouse",
        "check --warehouse @warehouse",
        "list-unused --folder @warehouse",
        "republish --warehouse @warehouse --topic @topic",
    ]
    assert [run(command) for command in commands] == [0] * len(commands)

    mart_df = (
        Warehouse.in_folder(spark, str(tmp_path / "warehouse"))
        .marts["recent_arrivals"]
        .read()
    )
    assert collect_rows(mart_df, "flight_number", "ingested_at") == [
        ("A 1", at("09:55"))
    ]
    assert collect_rows(
        LiveArrivals(spark, str(tmp_path / "live")).read()
    ) == collect_rows(mart_df)
    incremental_warehouse = IncrementalWarehouse(spark, str(tmp_path / "following"))
    assert collect_rows(
        spark.table(f"{database}.recent_arrivals"), *mart_df.columns
    ) == collect_rows(mart_df)
    client = spark.newSession()
    assert collect_rows(client.table(f"{database}.raw_arrivals")) == collect_rows(
        incremental_warehouse.raw.read()
    )
    for view in ("stage_arrivals", "latest_arrivals"):
        assert collect_rows(
            client.table(f"{database}.{view}"), *mart_df.columns
        ) == collect_rows(mart_df)
    daily_load = IncrementalLoad.in_folder(spark, str(tmp_path / "days"))
    assert collect_rows(daily_load.raw.read()) == collect_rows(
        incremental_warehouse.raw.read()
    )
    assert collect_rows(daily_load.summary(), "row_count", "times_loaded") == [(1, 1)]
    original, republished = collect_rows(
        FolderTopic(spark, str(tmp_path / "topic")).read(), "payload"
    )
    assert republished == original


@pytest.mark.parametrize("refresh", ["full", "incremental"])
def test_run_command_starts_and_resumes_full_pipeline(
    spark, tmp_path, database, run, refresh
):
    (tmp_path / "topic").mkdir()
    (tmp_path / "topic/foreign").write_text(payload(ingested_at="TBD") + "\n{torn\n")
    command = (
        "run --responses @poll_responses.parquet --topic @topic --lake @lake --warehouse @warehouse"
        f" --folder @jobs --database {database} --refresh {refresh} --threshold 15 --once"
    )
    for poll_count, poll_time in enumerate(["09:50", "09:55"], 1):
        body = json.dumps({"arrivals": [LISTING]})
        append_to_table(
            tmp_path, "poll_responses", [(poll_count, 1, at(poll_time), 200, body)]
        )
        assert run(command) == 0
        client = spark.newSession()
        assert client.table(f"{database}.raw_arrivals").count() == poll_count
        latest_rows = collect_rows(
            client.table(f"{database}.latest_arrivals"), "status_bucket", "ingested_at"
        )
        assert latest_rows == [("on_time", at(poll_time))]
        assert client.table(f"{database}.check_report").filter("passed").count() == 8


def test_repair_backfills_missing_snapshots_idempotently(spark, tmp_path, run):
    reformatted = payload(ingested_at="2026-03-01 10:55+01:00", delay_minutes=5)
    missing = [payload(ingested_at=at("10:00")), *[payload(flight_number="B 2")] * 2]
    invalid = [payload(ingested_at="TBD"), "[]"]
    for dir_name, lines in {
        "lake": [payload()],
        "topic": [reformatted, *missing, *invalid],
    }.items():
        (tmp_path / dir_name).mkdir()
        (tmp_path / dir_name / "part-0").write_text("\n".join(lines))

    command = "repair-lake --topic @topic --lake @lake --warehouse @warehouse --folder @repair"
    files_before = list_data_files(tmp_path / "lake")
    assert run(command) == 0
    files_after = list_data_files(tmp_path / "lake")
    assert run(command) == 0
    assert (
        files_before.items()
        < files_after.items()
        == list_data_files(tmp_path / "lake").items()
    )

    flights_df = spark.read.parquet(f"{tmp_path}/repair/repaired_flights")
    rejected_table = VersionedTable(
        spark, f"{tmp_path}/repair/unusable_messages", REJECTED_MESSAGE
    )
    effects = sorted(
        collect_rows(flights_df, "flight_number", "restored_snapshots", "effect")
    )
    assert effects == [("A 1", 1, "corrected"), ("B 2", 1, "added")]
    assert sorted(collect_rows(rejected_table.read(), "reason")) == [
        ("bad_time",),
        ("not_object",),
    ]


def test_compaction_report_is_stored_and_printed_in_full(spark, tmp_path, run, capsys):
    (tmp_path / "lake").mkdir()
    lines = [payload(ingested_at=at("09:00", day)) for day in range(30)]
    (tmp_path / "lake/lines").write_text("\n".join(lines))
    assert (
        run("compact-lake --lake @lake --output @compact --quarantine @quarantine") == 0
    )
    report = VersionedTable(
        spark, f"{tmp_path}/compact/_report", COMPACTION_REPORT_SCHEMA
    )
    assert report.read().count() == 30
    assert capsys.readouterr().out.count("2026-03-") == 30


def test_rejected_load_or_failed_check_exits_nonzero(tmp_path, run):
    (tmp_path / "lake").mkdir()
    (tmp_path / "lake/torn").write_text("{bad")
    command = "refresh --lake @lake --warehouse @warehouse --once"
    assert run(command) == 1
    assert run(f"{command} --max-bad-lines any") == 0
    (tmp_path / "lake/hollow").write_text("{}")
    assert run(f"{command} --max-bad-lines 1") == 1


def test_query_writes_result_to_output_path(spark, tmp_path, messy_dir, run):
    assert run(f"query delay_by_day --data {messy_dir} --output @result") == 0
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")), messy_dir, "delay_by_day"
    )


@pytest.mark.parametrize(
    ("command", "seconds"),
    [
        ("publish --responses r --topic t --folder f", 300),
        ("write-lake --topic t --lake l", 5),
        ("write-lake --topic t --lake l --interval 0.5", 0.5),
        ("refresh --lake l --database d", 300),
    ],
)
def test_interval_defaults_and_overrides(command, seconds):
    assert build_parser().parse_args(command.split()).interval == timedelta(
        seconds=seconds
    )
