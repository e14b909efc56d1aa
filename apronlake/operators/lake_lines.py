"""Validate JSON lines from the data lake before loading them into the typed raw table."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, when

from apronlake import schemas
from apronlake.functions.json_text import is_blank
from apronlake.functions.times import utc_date
from apronlake.operators.messages import decode, parse_timestamps

INVALID_VERDICTS = ("not_object", "bad_time")


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` into typed raw table columns and add a validation ``verdict``.

    The verdict is ``good``, ``blank`` or one of ``INVALID_VERDICTS``. Validation is stricter than
    the topic decoder: a timestamp that is present but unparseable invalidates the line, and
    ``bad_field`` names the first such field.
    """
    parsed = parse_timestamps(decode(lines, "line_text"))
    return parsed.select(*lines.columns, *_validation_columns())


@cache
def _validation_columns() -> tuple[Column, ...]:
    unparseable_fields = [
        when(isnotnull(f"{name}_text") & isnull(name), name)
        for name in schemas.TIMESTAMP_FIELDS
    ]
    bad_field = coalesce(*unparseable_fields)
    verdict = (
        when(bad_field.isNotNull(), "bad_time")
        .when(col("accepted"), "good")
        .when(is_blank(col("line_text")), "blank")
        .otherwise("not_object")
    )
    return (
        verdict.alias("verdict"),
        bad_field.alias("bad_field"),
        *map(col, schemas.SNAPSHOT.names),
        utc_date("ingested_at").alias("ingested_date"),
    )


def is_valid_line() -> Column:
    """Return a predicate for validated lines to load into the raw table."""
    return col("verdict") == "good"


def is_invalid_line() -> Column:
    """Return a predicate for lines to quarantine. Blank lines are neither valid nor invalid."""
    return col("verdict").isin(*INVALID_VERDICTS)


def to_raw_rows(validated_lines: DataFrame) -> DataFrame:
    """Keep valid lines and select the raw table columns."""
    return validated_lines.filter(is_valid_line()).select(*schemas.RAW_TABLE.names)
