"""Explicit schemas for every layer. No job relies on schema inference.

A *flight* is identified by its trimmed flight number and scheduled arrival time. A *snapshot* is
the state of a flight in a single poll.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
TIMESTAMP = TimestampType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
BINARY = BinaryType()


def record(*base_fields: StructField, **fields: DataType) -> StructType:
    """Build a struct of nullable fields, optionally extending the fields of another."""
    return StructType(
        [*base_fields, *(StructField(name, dtype) for name, dtype in fields.items())]
    )


# Provider data

LISTING = record(
    number=STRING,
    status=STRING,
    airline=record(name=STRING, icao=STRING),
    departure=record(airport=record(name=STRING, icao=STRING)),
    arrival=record(scheduledTime=record(utc=STRING), revisedTime=record(utc=STRING)),
)
RESPONSE_BODY = record(arrivals=ArrayType(LISTING))
POLL_RESPONSE = record(
    response_id=LONG, feed_id=LONG, polled_at=TIMESTAMP, http_status=INT, body=STRING
)
BOARD_LISTING = record(
    *LISTING,
    direction=STRING,
    is_codeshare=BOOLEAN,
    is_cargo=BOOLEAN,
    is_private=BOOLEAN
)
FLIGHT_BOARD = record(
    board_id=LONG,
    polled_at=TIMESTAMP,
    interval_seconds=INT,
    flights=ArrayType(BOARD_LISTING),
)

# Typed and serialised snapshots

SNAPSHOT = record(
    flight_number=STRING,
    status=STRING,
    airline_name=STRING,
    origin_name=STRING,
    scheduled_arrival_utc=TIMESTAMP,
    revised_arrival_utc=TIMESTAMP,
    origin_icao=STRING,
    airline_icao=STRING,
    delay_minutes=DOUBLE,
    status_bucket=STRING,
    ingested_at=TIMESTAMP,
)
FLIGHT_KEY = ("flight_number", "scheduled_arrival_utc")
SNAPSHOT_KEY = (*FLIGHT_KEY, "ingested_at")
TIMESTAMP_FIELDS = tuple(
    field.name for field in SNAPSHOT if field.dataType == TIMESTAMP
)

MESSAGE = record(
    **{
        field.name: STRING if field.name in TIMESTAMP_FIELDS else field.dataType
        for field in SNAPSHOT
    }
)
TOPIC_MESSAGE = record(message_id=LONG, appended_at=TIMESTAMP, payload=STRING)
REJECTED_MESSAGE = record(
    message_id=LONG, appended_at=TIMESTAMP, reason=STRING, payload=STRING
)

LAKE_LINE = record(file_id=LONG, line_no=INT, line_text=STRING)
LAKE_COMMIT = record(file_id=LONG, committed_at=TIMESTAMP)
BAD_LINE = record(
    file_id=STRING, line_no=LONG, reason=STRING, bad_field=STRING, line_text=STRING
)

# Warehouse

RAW_TABLE = record(*SNAPSHOT, ingested_date=DATE)
RECENT_ARRIVALS = record(
    flight_number=STRING,
    status=STRING,
    status_bucket=STRING,
    airline_name=STRING,
    airline_icao=STRING,
    origin_name=STRING,
    origin_icao=STRING,
    scheduled_arrival_utc=TIMESTAMP,
    revised_arrival_utc=TIMESTAMP,
    delay_minutes=DOUBLE,
    ingested_at=TIMESTAMP,
)
STAGED = record(
    *RECENT_ARRIVALS,
    ingested_date=DATE,
    scheduled_arrival_date=DATE,
    scheduled_arrival_hour=LONG
)
DELAY_DISTRIBUTION = record(
    scheduled_arrival_utc=TIMESTAMP,
    origin_icao=STRING,
    origin_name=STRING,
    total_flights=LONG,
    delayed_flights=LONG,
    avg_delay_minutes=DOUBLE,
    max_delay_minutes=DOUBLE,
)
HOURLY_TREND = record(
    scheduled_arrival_date=DATE,
    scheduled_arrival_hour=LONG,
    total_flights=LONG,
    delayed_flights=LONG,
    avg_delay_minutes=DOUBLE,
    avg_delayed_flight_minutes=DOUBLE,
)
DELAY_TREND = record(SNAPSHOT["scheduled_arrival_utc"], *HOURLY_TREND)
CHECK_REPORT = record(
    model=STRING,
    column_name=STRING,
    check_name=STRING,
    failures=LONG,
    passed=BOOLEAN,
    model_rows=LONG,
    delayed_flights=LONG,
)

# Lookup tables

AIRPORT = record(icao=STRING, iata=STRING, airport_name=STRING, country=STRING)
AIRLINE = record(icao=STRING, iata=STRING, airline_name=STRING)
