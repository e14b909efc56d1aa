"""Data quality audits: duplicate keys, rule violations, schema drift and unmapped values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_position,
    col,
    concat,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    reverse,
    struct,
    transform,
)

from apronlake import schemas
from apronlake.functions.delays import (
    INDUSTRY_THRESHOLD_MINUTES,
    STATUSES,
    STRICT_THRESHOLD_MINUTES,
    delay_bucket,
    normalize_status,
)
from apronlake.functions.json_text import member_types
from apronlake.functions.times import MINUTE, elapsed_time, parse_instant
from apronlake.operators.code_lists import join_code_list
from apronlake.operators.frames import join_lookup
from apronlake.schemas import FLIGHT_KEY, SNAPSHOT_KEY

DELAY_TOLERANCE_MINUTES = 1e-6


def snapshot_key_repeats(staged: DataFrame) -> DataFrame:
    """Find duplicate snapshot keys.

    A single variant indicates harmless exact duplicates. Multiple variants indicate a conflict,
    which makes the latest state depend on the tie-breaker if ``is_newest`` is true.
    """
    variants = staged.groupBy(*schemas.RECENT_ARRIVALS.names).count()
    duplicates = (
        variants.groupBy(*SNAPSHOT_KEY)
        .agg(F.sum("count").alias("copies"), count("*").alias("variants"))
        .filter(col("copies") > 1)
    )
    latest_ingestion = staged.groupBy(*FLIGHT_KEY).agg(
        F.max("ingested_at").alias("newest")
    )
    return join_lookup(duplicates, latest_ingestion, FLIGHT_KEY).select(
        *duplicates.columns,
        col("ingested_at").eqNullSafe(col("newest")).alias("is_newest"),
    )


def business_rule_audit(
    staged: DataFrame, airports: DataFrame, airlines: DataFrame
) -> DataFrame:
    """Count, per ingestion day, the snapshots that violate each rule or use an unlisted code."""
    stored_delay = col("delay_minutes")
    computed_delay = elapsed_time(
        "scheduled_arrival_utc", "revised_arrival_utc", MINUTE
    )

    def is_bucket_mismatch(threshold_minutes: float) -> Column:
        return ~col("status_bucket").eqNullSafe(
            delay_bucket(stored_delay, threshold_minutes)
        )

    violations = {
        "wrong_delay": (stored_delay.isNull() != computed_delay.isNull())
        | (F.abs(stored_delay - computed_delay) > DELAY_TOLERANCE_MINUTES),
        "wrong_bucket_at_0": is_bucket_mismatch(STRICT_THRESHOLD_MINUTES),
        "wrong_bucket_at_15": is_bucket_mismatch(INDUSTRY_THRESHOLD_MINUTES),
        "wrong_status": isnull("status") | ~col("status").isin(*STATUSES),
        "unlisted_origin": isnotnull("origin_icao") & isnull("listed_origin"),
        "unlisted_airline": isnotnull("airline_icao") & isnull("listed_airline"),
    }
    enriched = join_code_list(
        staged, "origin_icao", airports, listed_origin=col("icao")
    )
    enriched = join_code_list(
        enriched, "airline_icao", airlines, listed_airline=col("icao")
    )
    return enriched.groupBy("ingested_date").agg(
        count("*").alias("snapshots"),
        *(count_if(condition).alias(name) for name, condition in violations.items()),
    )


def message_schema_drift(decoded: DataFrame) -> DataFrame:
    """Report the present and missing top-level fields of accepted messages, by JSON type.

    Each row has a message count and first- and last-seen times. There are few distinct schemas,
    so messages are aggregated by schema before exploding into fields. If a message has duplicate
    keys, the last occurrence is used.
    """
    schema_counts = (
        decoded.filter("accepted")
        .groupBy(member_types(col("payload")).alias("shape"))
        .agg(
            count("*").alias("messages"),
            F.min("appended_at").alias("first_seen"),
            F.max("appended_at").alias("last_seen"),
        )
    )
    declared_names = lit(schemas.MESSAGE.names)
    reversed_fields = reverse("shape")
    present_fields = F.filter(
        reversed_fields,
        lambda field, i: array_position(reversed_fields["name"], field["name"])
        == i + 1,
    )
    missing_fields = transform(
        array_except(declared_names, col("shape.name")),
        lambda name: struct(name.alias("name"), lit("missing").alias("type")),
    )
    return (
        schema_counts.select(
            "*",
            inline(concat(present_fields, missing_fields)).alias(
                "field_name", "json_type"
            ),
        )
        .withColumn("declared", array_contains(declared_names, col("field_name")))
        .groupBy("field_name", "json_type", "declared")
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def provider_status_coverage(listings: DataFrame) -> DataFrame:
    """Report each provider status's normalized value and missing or unparseable timestamps."""
    scheduled = col("scheduled_text")
    revised = col("revised_text")

    def is_unparseable(text: Column) -> Column:
        return text.isNotNull() & parse_instant(text).isNull()

    return listings.groupBy("provider_status").agg(
        normalize_status("provider_status").alias("status"),
        count("*").alias("listings"),
        count_if(scheduled.isNull()).alias("missing_scheduled"),
        count_if(revised.isNull()).alias("missing_revised"),
        count_if(is_unparseable(scheduled)).alias("unreadable_scheduled"),
        count_if(is_unparseable(revised)).alias("unreadable_revised"),
    )
