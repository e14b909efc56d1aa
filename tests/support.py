"""Helpers for building small test inputs and comparing results."""

import json
import math
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from apronlake import schemas
from apronlake.queries import load_sql_definition
from apronlake.sources.dataset import TABLE_SCHEMAS
from apronlake.sources.lakes import TableLake

START = datetime(2026, 3, 1)

# The synthetic flight from ``make_snapshot`` in the provider's response format.
LISTING = {
    "number": "A 1",
    "status": "Expected",
    "airline": {"name": "Airline 1", "icao": "AL1"},
    "departure": {"airport": {"name": "Origin 1", "icao": "OR01"}},
    "arrival": {
        "scheduledTime": {"utc": "2026-03-01 10:00Z"},
        "revisedTime": {"utc": "2026-03-01 10:05Z"},
    },
}


class SimulatedCrash(Exception):
    """Raised to simulate a killed process."""


def stop(*_args, **_kwargs):
    """Raise ``SimulatedCrash``. Patch this over the step where the process should fail."""
    raise SimulatedCrash


def at(time_of_day: str, day: int = 0) -> datetime:
    """Return the given time, ``day`` days after 1 March 2026. All test times are naive UTC."""
    return datetime.fromisoformat(f"{START.date()} {time_of_day}") + timedelta(days=day)


def make_snapshot(**overrides) -> dict:
    """Build a valid raw snapshot of a synthetic flight, with optional field overrides."""
    return {
        "flight_number": "A 1",
        "status": "expected",
        "airline_name": "Airline 1",
        "origin_name": "Origin 1",
        "scheduled_arrival_utc": at("10:00"),
        "revised_arrival_utc": at("10:05"),
        "origin_icao": "OR01",
        "airline_icao": "AL1",
        "delay_minutes": 5.0,
        "status_bucket": "delayed",
        "ingested_at": at("09:55"),
    } | overrides


def payload(**overrides) -> str:
    """Serialize a snapshot to JSON for use as a topic message or lake line."""
    return json.dumps(
        make_snapshot(**overrides), default=lambda ts: f"{ts.isoformat()}+00:00"
    )


def make_arrow_table(records, schema) -> pa.Table:
    """Build an Arrow table from dicts (missing keys become null) or tuples in ``schema`` order."""
    dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in records
    ]
    return pa.Table.from_pylist(dicts, to_arrow_schema(schema))


def make_df(spark, records, schema=schemas.SNAPSHOT):
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def make_table_lake(spark, *files: list[str]) -> TableLake:
    """Build a lake with one committed file per list of lines. File IDs start at 1."""
    lines = [
        (file_id, line_no, text)
        for file_id, file_lines in enumerate(files, 1)
        for line_no, text in enumerate(file_lines, 1)
    ]
    commits = [(file_id, at("12:00")) for file_id in range(1, len(files) + 1)]
    return TableLake(
        make_df(spark, lines, schemas.LAKE_LINE),
        make_df(spark, commits, schemas.LAKE_COMMIT),
    )


def append_to_table(data_dir: Path, table_name: str, records) -> None:
    """Atomically append one Parquet file to a table of the dataset in ``data_dir``."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    pq.write_table(
        make_arrow_table(records, TABLE_SCHEMAS[table_name]), table_dir / "_landing"
    )
    (table_dir / "_landing").rename(table_dir / f"part-{part_number}.parquet")


def list_data_files(directory: Path, pattern: str = "**/part-*") -> dict[str, int]:
    """Map each data file under a directory to its modification time."""
    return {str(file): file.stat().st_mtime_ns for file in directory.glob(pattern)}


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a dataset's tables registered as views."""
    connection = duckdb.connect()
    for table_name in TABLE_SCHEMAS:
        path = Path(data_dir) / f"{table_name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table_name)
    return connection


def run_reference_sql(data_dir, query_name: str) -> pa.Table:
    """Run a reference SQL query against a dataset in DuckDB."""
    return (
        connect_duckdb(data_dir).sql(load_sql_definition(query_name)).to_arrow_table()
    )


def collect_dicts(result) -> list[dict]:
    """Collect a DataFrame or Arrow table as dicts, with timestamps as naive UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    naive_fields = [
        (
            field.with_type(pa.timestamp("us"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(naive_fields)).to_pylist()


def collect_rows(result, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) of a DataFrame or Arrow table as tuples."""
    return [
        tuple(row[name] for name in columns or row) for row in collect_dicts(result)
    ]


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Compare rows as multisets, allowing for floating-point error from summation order."""

    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    def is_close(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    extra = sorted((Counter(actual) - Counter(expected)).elements(), key=sort_key)
    missing = sorted((Counter(expected) - Counter(actual)).elements(), key=sort_key)
    assert len(extra) == len(missing), f"unexpected {extra[:3]}, missing {missing[:3]}"
    for actual_row, expected_row in zip(extra, missing, strict=True):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            is_close(*pair) for pair in pairs
        ), f"found {actual_row}, expected {expected_row}"


def assert_matches_sql(df, data_dir, query_name: str) -> None:
    """Assert that column names, column types and rows match a reference SQL query."""

    def get_dtypes(table):
        return [
            (field.name, str(field.type).replace(", tz=UTC", ""))
            for field in table.schema
        ]

    actual = df.toArrow()
    expected = run_reference_sql(data_dir, query_name)
    assert get_dtypes(actual) == get_dtypes(
        expected
    ), f"{get_dtypes(actual)} != {get_dtypes(expected)}"
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def get_executed_plan(df) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def delete_last_commit(checkpoint_dir: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash between a batch's write and commit."""
    last_batch_id = max(
        int(file.name) for file in (checkpoint_dir / "commits").glob("[0-9]*")
    )
    (checkpoint_dir / f"commits/{last_batch_id}").unlink()
    (checkpoint_dir / f"commits/.{last_batch_id}.crc").unlink(missing_ok=True)
