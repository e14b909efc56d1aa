"""Command line for the jobs. Exits with 1 if a load is refused or a data check fails."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import SparkSession

from apronlake import schemas
from apronlake.functions.delays import STRICT_THRESHOLD_MINUTES
from apronlake.plans.backfills import migrate_to_iata, republish
from apronlake.plans.compaction import COMPACTION_REPORT_SCHEMA, compact_lake
from apronlake.plans.incremental_warehouse import IncrementalWarehouse
from apronlake.plans.lake_repair import repair_lake
from apronlake.plans.raw_load import (
    RAW_TABLE_NAME,
    IncrementalLoad,
    TooManyBadLinesError,
    reload_raw,
)
from apronlake.plans.warehouse import Warehouse, build_models, refresh, run_checks
from apronlake.queries import get_all_queries
from apronlake.session import build_session
from apronlake.sources.files import Location
from apronlake.sources.lakes import DatePartitionedLake, FolderLake
from apronlake.sources.responses import stream_responses
from apronlake.sources.topics import FolderTopic, KafkaTopic, Topic
from apronlake.sources.versions import VersionedTable, find_expired_paths
from apronlake.streaming import live_tables
from apronlake.streaming.disruptions import LiveDisruptions
from apronlake.streaming.lake_follower import follow_lake, refresh_incrementally
from apronlake.streaming.lake_writer import DEFAULT_SUBMISSION, start_lake_writer
from apronlake.streaming.publisher import Publisher
from apronlake.streaming.refresher import RefreshScheduler
from apronlake.streaming.runs import AVAILABLE_NOW, finish
from apronlake.streaming.system import ArrivalsSystem, TriggerIntervals, SystemSettings
from apronlake.streaming.topic_health import TopicHealthMonitor
from apronlake.timings import COMMIT_INTERVAL, POLL_INTERVAL, REFRESH_INTERVAL

log = logging.getLogger(__name__)

Settings = argparse.Namespace
Parser = argparse.ArgumentParser

# Whether a job's data checks passed; None if it has none.
CommandResult = bool | None

LIVE_TABLES = {
    "arrivals": live_tables.LiveArrivals,
    "unique-snapshots": live_tables.SnapshotDeduplicator,
    "hourly-trend": live_tables.LiveHourlyTrend,
    "delay-alerts": live_tables.LiveDelayAlerts,
    "disruptions": LiveDisruptions,
    "topic-health": TopicHealthMonitor,
}


def _topic(spark: SparkSession, settings: Settings, compressed: bool = False) -> Topic:
    if settings.brokers:
        return KafkaTopic(
            spark, settings.brokers, settings.topic, dict(settings.broker_option)
        )
    return FolderTopic(spark, settings.topic, compressed)


def _create_warehouse(spark: SparkSession, settings: Settings) -> Warehouse:
    if settings.database:
        return Warehouse.in_database(spark, settings.database, settings.raw_table)
    return Warehouse.in_folder(spark, settings.warehouse, settings.raw_table)


def _publish(spark: SparkSession, settings: Settings) -> None:
    """Turn landed provider responses into messages on the topic."""
    responses = stream_responses(spark, settings.responses, settings.format)
    publisher = Publisher(
        spark, settings.folder, _topic(spark, settings), settings.threshold
    )
    finish(publisher.start(responses, settings.interval))


def _write_lake(spark: SparkSession, settings: Settings) -> None:
    """Append the topic's messages to the lake."""
    messages = _topic(spark, settings).read_stream()
    lake = FolderLake(spark, settings.lake)
    finish(start_lake_writer(messages, lake, settings.interval, settings.submission))


def _load_raw(spark: SparkSession, settings: Settings) -> None:
    """Replace the raw table from the lake."""
    lake = FolderLake(spark, settings.lake)
    warehouse = _create_warehouse(spark, settings)
    reload_raw(lake, warehouse.raw, warehouse.bad_lines, settings.max_bad_lines)


def _build_models(spark: SparkSession, settings: Settings) -> None:
    """Publish the views and marts from the raw table, and print their control totals."""
    build_models(_create_warehouse(spark, settings)).show(truncate=False)


def _run_checks(spark: SparkSession, settings: Settings) -> bool:
    """Run the data checks and print their report."""
    warehouse = _create_warehouse(spark, settings)
    passed = run_checks(warehouse)
    warehouse.report.read().show(truncate=False)
    return passed


def _run_with_trigger(
    spark: SparkSession, settings: Settings, job: Callable[[], CommandResult]
) -> CommandResult:
    if settings.interval is AVAILABLE_NOW:
        return job()
    finish(RefreshScheduler(spark, job).start(settings.interval))
    return None


def _refresh(spark: SparkSession, settings: Settings) -> CommandResult:
    """Load the raw table, build the models and run the checks."""
    lake = FolderLake(spark, settings.lake)
    warehouse = _create_warehouse(spark, settings)
    return _run_with_trigger(
        spark, settings, partial(refresh, lake, warehouse, settings.max_bad_lines)
    )


def _follow_lake(spark: SparkSession, settings: Settings) -> CommandResult:
    """Keep raw table, marts and checks current from the new lake files alone."""
    warehouse = IncrementalWarehouse(
        spark, settings.folder, settings.max_bad_lines, settings.database
    )
    lake = FolderLake(spark, settings.lake)
    return _run_with_trigger(
        spark, settings, partial(refresh_incrementally, lake, warehouse)
    )


def _run(spark: SparkSession, settings: Settings) -> CommandResult:
    """Run publisher, lake writer and refresh together; with --once, print each layer's records."""
    system_settings = SystemSettings(
        threshold_minutes=settings.threshold,
        max_bad_lines=settings.max_bad_lines,
        incremental=settings.refresh == "incremental",
        database=settings.database,
        lake=settings.lake,
        warehouse=settings.warehouse,
    )
    system = ArrivalsSystem(
        spark, settings.folder, _topic(spark, settings), system_settings
    )
    responses = stream_responses(spark, settings.responses, settings.format)
    if settings.interval is AVAILABLE_NOW:
        passed = system.catch_up(responses)
        system.account().show(truncate=False)
        return passed
    commit_interval = min(settings.interval, COMMIT_INTERVAL)
    with system.running(
        responses,
        TriggerIntervals(settings.interval, commit_interval, settings.interval),
    ) as jobs:
        jobs.await_termination()
    return None


def _repair_lake(spark: SparkSession, settings: Settings) -> None:
    """Append the topic's snapshots that the lake lacks, and refresh the warehouse."""
    messages = _topic(spark, settings).read()
    lake = FolderLake(spark, settings.lake)
    quarantine = VersionedTable(
        spark, f"{settings.folder}/unusable_messages", schemas.REJECTED_MESSAGE
    )
    repaired_flights = repair_lake(
        messages, lake, _create_warehouse(spark, settings), quarantine
    )
    repaired_flights.write.mode("append").parquet(f"{settings.folder}/repaired_flights")


def _load_days(spark: SparkSession, settings: Settings) -> None:
    """Sort new lake files into date folders, and reload only their days of a raw table."""
    lake = FolderLake(spark, settings.lake)
    loader = IncrementalLoad.in_folder(spark, settings.folder)
    _run_with_trigger(
        spark,
        settings,
        partial(follow_lake, lake, f"{settings.folder}/progress", loader.add),
    )


def _stream_live_table(spark: SparkSession, settings: Settings) -> None:
    """Keep a live table current from the topic."""
    table = LIVE_TABLES[settings.table](spark, settings.folder)
    finish(table.start(_topic(spark, settings).read_stream(), settings.interval))


def _stream_country_delays(spark: SparkSession, settings: Settings) -> None:
    """Keep the delayed flights per country of origin current from the topic."""
    airports = spark.read.schema(schemas.AIRPORT).parquet(settings.airports)
    table = live_tables.LiveCountryWindows(spark, settings.folder, airports)
    finish(table.start(_topic(spark, settings).read_stream(), settings.interval))


def _compact_lake(spark: SparkSession, settings: Settings) -> None:
    """Copy the lake into few files under date folders, with a report on each date in _report."""
    quarantine = VersionedTable(spark, settings.quarantine, schemas.BAD_LINE)
    source = FolderLake(spark, settings.lake)
    target = DatePartitionedLake(spark, settings.output)
    report = compact_lake(source, target, quarantine).orderBy("ingested_date")
    VersionedTable(
        spark, f"{settings.output}/_report", COMPACTION_REPORT_SCHEMA
    ).replace(report)
    report.show(report.count(), truncate=False)


def _republish(spark: SparkSession, settings: Settings) -> None:
    """Send the raw table's snapshots to a topic."""
    republish(
        _create_warehouse(spark, settings).raw.read(),
        _topic(spark, settings, compressed=True),
    )


def _add_iata(spark: SparkSession, settings: Settings) -> None:
    """Copy the raw table, adding the IATA codes of origin and airline."""
    airports = spark.read.schema(schemas.AIRPORT).parquet(settings.airports)
    airlines = spark.read.schema(schemas.AIRLINE).parquet(settings.airlines)
    migrate_to_iata(
        _create_warehouse(spark, settings).raw.read(),
        airports,
        airlines,
        settings.output,
    )


def _list_unused_versions(spark: SparkSession, settings: Settings) -> None:
    """Print the old table versions in a job's or warehouse's folder that are safe to remove."""
    folder = Location(spark, settings.folder)
    for table in folder.names("*"):
        for path in find_expired_paths(folder / table):
            print(path)


def _query(spark: SparkSession, settings: Settings) -> None:
    """Run a ready-made query on a dataset folder."""
    result = get_all_queries()[settings.name](spark, settings.data)
    if settings.output:
        result.write.parquet(settings.output)
    else:
        result.show(truncate=False)


def _add_topic_args(parser: Parser) -> None:
    def parse_option(text: str) -> tuple[str, str]:
        key, value = text.split("=", 1)
        return key, value

    parser.add_argument(
        "--topic", required=True, help="a folder, or with --brokers a topic name"
    )
    parser.add_argument("--brokers", help="Kafka bootstrap servers")
    parser.add_argument(
        "--broker-option",
        type=parse_option,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="an option of Spark's Kafka connector; may be repeated",
    )


def _add_lake_args(parser: Parser) -> None:
    parser.add_argument("--lake", required=True, help="folder of the JSON lake")


def _add_folder_args(parser: Parser) -> None:
    parser.add_argument(
        "--folder", required=True, help="where the job keeps tables and progress"
    )


def _add_warehouse_args(parser: Parser) -> None:
    location_group = parser.add_mutually_exclusive_group(required=True)
    location_group.add_argument("--warehouse", help="folder of the warehouse's tables")
    location_group.add_argument(
        "--database", help="catalog database of the warehouse's tables"
    )
    parser.add_argument(
        "--raw-table", default=RAW_TABLE_NAME, help="default: %(default)s"
    )


def _parse_max_bad_lines(text: str) -> int | None:
    return None if text == "any" else int(text)


def _add_load_args(parser: Parser, allowance: str = "0") -> None:
    _add_lake_args(parser)
    help_text = "a number or 'any'; default: %(default)s"
    parser.add_argument(
        "--max-bad-lines", type=_parse_max_bad_lines, default=allowance, help=help_text
    )


def _add_publisher_args(parser: Parser) -> None:
    _add_topic_args(parser)
    _add_folder_args(parser)
    parser.add_argument("--responses", required=True, help="folder of landed responses")
    parser.add_argument("--format", choices=["parquet", "json"], default="parquet")
    parser.add_argument(
        "--threshold", type=float, default=STRICT_THRESHOLD_MINUTES, help="in minutes"
    )


def _make_trigger_args_adder(default: timedelta) -> Callable[[Parser], None]:
    def parse_seconds(text: str) -> timedelta:
        return timedelta(seconds=float(text))

    def add_trigger_args(parser: Parser) -> None:
        trigger_group = parser.add_mutually_exclusive_group()
        trigger_group.add_argument(
            "--interval",
            type=parse_seconds,
            help=f"seconds; default: {default.seconds}",
        )
        trigger_group.add_argument(
            "--once",
            dest="interval",
            action="store_const",
            const=AVAILABLE_NOW,
            help="catch up and end",
        )
        parser.set_defaults(interval=default)

    return add_trigger_args


def build_parser() -> Parser:
    parser = Parser(prog="apronlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, job: Callable, *arg_adders: Callable[[Parser], None]
    ) -> Parser:
        sub = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
        sub.set_defaults(job=job)
        for add_args in arg_adders:
            add_args(sub)
        return sub

    add_lenient_load_args = partial(_add_load_args, allowance="any")
    sub = add_command(
        "run",
        _run,
        _add_publisher_args,
        add_lenient_load_args,
        _make_trigger_args_adder(REFRESH_INTERVAL),
    )
    sub.add_argument(
        "--warehouse", required=True, help="folder of the warehouse's tables"
    )
    sub.add_argument(
        "--database", help="catalog database in which to list tables and views"
    )
    sub.add_argument(
        "--refresh", choices=["incremental", "full"], default="incremental"
    )

    add_command(
        "publish",
        _publish,
        _add_publisher_args,
        _make_trigger_args_adder(POLL_INTERVAL),
    )

    consumer_args = (_add_topic_args, _make_trigger_args_adder(COMMIT_INTERVAL))
    sub = add_command("write-lake", _write_lake, _add_lake_args, *consumer_args)
    sub.add_argument(
        "--submission", default=DEFAULT_SUBMISSION, help="a new one replays the topic"
    )

    add_command("load-raw", _load_raw, _add_load_args, _add_warehouse_args)
    add_command("build-models", _build_models, _add_warehouse_args)
    add_command("check", _run_checks, _add_warehouse_args)
    add_command(
        "refresh",
        _refresh,
        _add_load_args,
        _add_warehouse_args,
        _make_trigger_args_adder(REFRESH_INTERVAL),
    )

    incremental_args = (_add_folder_args, _make_trigger_args_adder(REFRESH_INTERVAL))
    sub = add_command("follow-lake", _follow_lake, _add_load_args, *incremental_args)
    sub.add_argument(
        "--database", help="catalog database in which to list tables and views"
    )
    add_command("load-days", _load_days, _add_lake_args, *incremental_args)

    sub = add_command("live", _stream_live_table, _add_folder_args, *consumer_args)
    sub.add_argument("table", choices=LIVE_TABLES)
    sub = add_command(
        "live-countries", _stream_country_delays, _add_folder_args, *consumer_args
    )
    sub.add_argument("--airports", required=True, help="Parquet code list")

    sub = add_command("compact-lake", _compact_lake, _add_lake_args)
    sub.add_argument("--output", required=True, help="folder of the new lake")
    sub.add_argument("--quarantine", required=True, help="folder for the bad lines")

    location_args = (
        _add_topic_args,
        _add_lake_args,
        _add_warehouse_args,
        _add_folder_args,
    )
    add_command("repair-lake", _repair_lake, *location_args)
    add_command("republish", _republish, _add_warehouse_args, _add_topic_args)

    sub = add_command("add-iata", _add_iata, _add_warehouse_args)
    sub.add_argument("--airports", required=True, help="Parquet code list")
    sub.add_argument("--airlines", required=True, help="Parquet code list")
    sub.add_argument("--output", required=True, help="folder of the new table")

    add_command("list-unused", _list_unused_versions, _add_folder_args)

    queries = get_all_queries()
    sub = add_command("query", _query)
    sub.add_argument("name", choices=queries, metavar="NAME")
    sub.add_argument("--data", required=True, help="dataset folder")
    sub.add_argument(
        "--output", help="new Parquet folder; without it, some rows are printed"
    )
    sub.formatter_class = argparse.RawDescriptionHelpFormatter
    sub.epilog = "\n".join(
        f"{name}: {inspect.getdoc(query)}" for name, query in queries.items()
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    settings = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("apronlake").setLevel(logging.INFO)
    try:
        passed = settings.job(spark or build_session("apronlake"), settings)
    except TooManyBadLinesError as exc:
        log.error("load refused: %s", exc)
        return 1
    return 1 if passed is False else 0
