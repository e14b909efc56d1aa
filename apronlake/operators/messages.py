"""JSON serialization and deserialization of snapshots for the topic and the data lake.

Large column expressions are cached to avoid rebuilding them for every streaming micro-batch.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, struct, when

from apronlake import schemas
from apronlake.functions.delays import finite
from apronlake.functions.json_text import (
    get_raw_field,
    is_blank,
    is_json,
    parse_raw_fields,
    serialize_json,
)
from apronlake.functions.times import format_instant, parse_instant
from apronlake.operators.frames import evaluate_once, with_json_object

_TEXT_FIELDS = [name for name in schemas.MESSAGE.names if name != "delay_minutes"]


def serialize_message() -> Column:
    """Serialize a row's message fields as a single line of JSON."""
    return serialize_json(struct(*schemas.MESSAGE.names))


def encode(snapshots: DataFrame) -> DataFrame:
    """Encode each snapshot as a valid JSON ``payload`` with all keys and microsecond timestamps."""
    formatted_fields = {name: format_instant(name) for name in schemas.TIMESTAMP_FIELDS}
    formatted_fields["delay_minutes"] = finite(col("delay_minutes"))
    return snapshots.withColumns(formatted_fields).select(
        serialize_message().alias("payload")
    )


def decode(messages: DataFrame, text_column: str = "payload") -> DataFrame:
    """Add the parsed message fields and an ``accepted`` flag. Never fails on malformed input.

    Any single JSON object is accepted. Missing keys and invalid delays become null, unknown keys
    are ignored, and timestamps remain strings. All message fields are null for rejected rows.
    """
    parsed = with_json_object(messages, text_column, schemas.MESSAGE)
    with_raw_fields = parsed.withColumn("_quoted", _extract_quoted_fields(text_column))
    return with_raw_fields.withColumns(_decoded_fields()).drop("members", "_quoted")


@cache
def _extract_quoted_fields(text_column: str) -> Column:
    return parse_raw_fields(col(text_column), col("members"), _TEXT_FIELDS)


@cache
def _decoded_fields() -> dict[str, Column]:
    members = col("members")
    fields = {name: members[name] for name in schemas.MESSAGE.names}
    for name in _TEXT_FIELDS:
        fields[name] = coalesce(get_raw_field(col("_quoted"), name), members[name])
    fields["delay_minutes"] = finite(members["delay_minutes"])
    return {"accepted": members.isNotNull(), **fields}


def parse_timestamps(
    decoded: DataFrame, columns: tuple[str, ...] = schemas.TIMESTAMP_FIELDS
) -> DataFrame:
    """Parse ``columns`` as timestamps (null if invalid), keeping originals as ``<name>_text``."""
    renames = {name: f"{name}_text" for name in columns}
    return evaluate_once(
        decoded.withColumnsRenamed(renames), **_parsed_timestamp_columns(columns)
    )


@cache
def _parsed_timestamp_columns(columns: tuple[str, ...]) -> dict[str, Column]:
    return {name: parse_instant(col(f"{name}_text")) for name in columns}


def select_accepted_snapshots(decoded: DataFrame) -> DataFrame:
    """Return the accepted messages as typed snapshots."""
    return parse_timestamps(decoded.filter("accepted")).select(*schemas.SNAPSHOT.names)


def build_rejection_record() -> Column:
    """Build the quarantine record for a rejected message, including the rejection reason."""
    payload = col("payload")
    reason = (
        when(is_blank(payload), "empty")
        .when(is_json(payload), "not_object")
        .otherwise("not_json")
    )
    return struct("message_id", "appended_at", reason.alias("reason"), payload)


def rejected_messages(decoded: DataFrame) -> DataFrame:
    """Return the rejected messages with their rejection reasons."""
    return (
        decoded.filter(~col("accepted"))
        .select(build_rejection_record().alias("record"))
        .select("record.*")
    )
