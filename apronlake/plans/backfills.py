"""One-off backfill and migration jobs for historical data."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from apronlake import schemas
from apronlake.functions.delays import finite
from apronlake.functions.times import utc_date
from apronlake.operators.code_lists import add_iata_codes
from apronlake.operators.messages import encode
from apronlake.plans.raw_load import raw_table
from apronlake.schemas import DATE, STRING, record
from apronlake.sources.tables import Table
from apronlake.sources.topics import Topic

RAW_TABLE_WITH_IATA_SCHEMA = record(
    *schemas.SNAPSHOT, origin_iata=STRING, airline_iata=STRING, ingested_date=DATE
)


def republish(snapshots: DataFrame, topic: Topic, batch_id: str | None = None) -> None:
    """Republish stored snapshots to a topic. Pass a ``batch_id`` to make retries idempotent."""
    topic.publish(encode(snapshots), batch_id or f"republished-{uuid.uuid4().hex}")


def backfill_raw_table(snapshots: DataFrame, table: Table) -> None:
    """Overwrite a raw table with typed snapshots, such as an export from another warehouse."""
    table.replace(snapshots.withColumn("ingested_date", utc_date("ingested_at")))


def migrate_to_iata(
    snapshots: DataFrame, airports: DataFrame, airlines: DataFrame, path: str
) -> Table:
    """Enrich historical snapshots with IATA codes and write a new raw table at ``path``.

    The new columns are additive, so jobs that use the current schema can read the new table.
    """
    table = raw_table(snapshots.sparkSession, path, schema=RAW_TABLE_WITH_IATA_SCHEMA)
    cleaned = snapshots.withColumn("delay_minutes", finite(col("delay_minutes")))
    backfill_raw_table(add_iata_codes(cleaned, airports, airlines), table)
    return table
