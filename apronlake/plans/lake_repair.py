"""Recover lost lake writes from messages still retained in the topic."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, struct, when

from apronlake import schemas
from apronlake.operators.frames import join_lookup
from apronlake.operators.lake_lines import validate_lines, is_valid_line
from apronlake.operators.messages import encode, build_rejection_record
from apronlake.operators.models import ARRIVALS_MART
from apronlake.operators.snapshots import DEDUP_ORDER_COLUMNS, latest, stage
from apronlake.plans.warehouse import Warehouse, refresh
from apronlake.schemas import FLIGHT_KEY
from apronlake.sources.lakes import FolderLake
from apronlake.sources.scratch import materialize, materialized
from apronlake.sources.tables import Table

log = logging.getLogger(__name__)


def repair_lake(
    messages: DataFrame, lake: FolderLake, warehouse: Warehouse, quarantine: Table
) -> DataFrame:
    """Append snapshots in ``messages`` that are missing from the lake and refresh the warehouse.

    Snapshots are compared by parsed value, regardless of JSON formatting. Missing snapshots are
    committed atomically, so an interrupted repair is safe to retry. ``quarantine`` is overwritten
    with the messages that fail raw table validation.

    Returns each flight with restored snapshots, its published state and the ``effect`` on that
    state: ``added``, ``corrected`` or ``unchanged``.
    """
    validated = validate_lines(messages.withColumnRenamed("payload", "line_text"))
    validated = validated.withColumn(
        "payload", when(~is_valid_line(), col("line_text"))
    )
    with (
        materialized(validated.drop("line_text"), "topic-snapshots") as topic_records,
        materialized(
            _select_valid_snapshots(validate_lines(lake.lines())), "lake-snapshots"
        ) as lake_snapshots,
    ):
        quarantine.replace(_select_unusable_lines(topic_records))
        missing = materialize(
            _select_valid_snapshots(topic_records)
            .distinct()
            .subtract(lake_snapshots.distinct()),
            "missing",
        )
        restored_counts = (
            stage(missing)
            .groupBy(*FLIGHT_KEY)
            .agg(count("*").alias("restored_snapshots"))
        )
        previous_state = latest(stage(lake_snapshots)).select(
            *FLIGHT_KEY, struct(*DEDUP_ORDER_COLUMNS).alias("former")
        )
        repaired = materialize(
            join_lookup(restored_counts, previous_state, FLIGHT_KEY, "left"),
            "repaired-flights",
        )

    if missing_count := missing.count():
        lake.append(encode(missing), "repair")
    log.info("appended %d snapshots to %s", missing_count, lake.root.path)
    refresh(lake, warehouse, max_bad_lines=None)

    effect = (
        when(col("former").isNull(), "added")
        .when(col("former") != struct(*DEDUP_ORDER_COLUMNS), "corrected")
        .otherwise("unchanged")
    )
    return join_lookup(
        repaired, warehouse.marts[ARRIVALS_MART].read(), FLIGHT_KEY
    ).select(
        *FLIGHT_KEY,
        "restored_snapshots",
        "status",
        "status_bucket",
        "delay_minutes",
        "ingested_at",
        effect.alias("effect"),
    )


def _select_valid_snapshots(validated: DataFrame) -> DataFrame:
    return validated.filter(is_valid_line()).select(*schemas.SNAPSHOT.names)


def _select_unusable_lines(validated: DataFrame) -> DataFrame:
    reason = when(col("verdict") == "bad_time", "bad_time").otherwise(
        build_rejection_record()["reason"]
    )
    return validated.filter(~is_valid_line()).withColumn("reason", reason)
