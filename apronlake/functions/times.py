"""UTC date and time arithmetic, and ISO-8601 parsing and formatting.

Spark's ``to_date``, ``hour``, ``date_trunc`` and ``date_format`` depend on the session time zone.
These expressions use epoch microseconds instead, so results are the same in every session.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    convert_timezone,
    date_from_unix_date,
    expr,
    lit,
    lpad,
    octet_length,
    overlay,
    pmod,
    replace,
    substring,
    timestamp_add,
    timestamp_micros,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# A date, optionally followed by a time of day with optional seconds, fraction and offset.
_ISO_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?(?:Z|[+-]\d\d:\d\d)?)?\z"
_DATE_WIDTH = len("yyyy-MM-dd")
_MINUTE_WIDTH = len("yyyy-MM-dd HH:mm")

# Bounds of the four-digit year range (UTC years 1 to 9999), in epoch seconds.
_FIRST_SECOND, _LAST_SECOND = (
    (bound - datetime(1970, 1, 1)) // SECOND for bound in (datetime.min, datetime.max)
)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // MICROSECOND


def periods_since_epoch(timestamp: Column | str, period: timedelta) -> Column:
    """Return the number of whole periods from the epoch to ``timestamp``; negative before 1970."""
    return call_function(
        "div", _floor_micros(timestamp, period), lit(to_micros(period))
    )


def period_start(timestamp: Column | str, period: timedelta) -> Column:
    """Truncate a timestamp to the start of its epoch-aligned period."""
    return timestamp_micros(_floor_micros(timestamp, period))


def _floor_micros(timestamp: Column | str, period: timedelta) -> Column:
    epoch_micros = unix_micros(timestamp)
    return epoch_micros - pmod(epoch_micros, lit(to_micros(period)))


def shift_timestamp(timestamp: Column | str, offset: timedelta) -> Column:
    """Add a fixed duration to a timestamp, regardless of daylight saving transitions."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(offset))


def elapsed_time(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the signed, fractional difference ``end - start``, measured in ``unit``."""
    return (unix_micros(end) - unix_micros(start)) / to_micros(unit)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(periods_since_epoch(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of day, from 0 to 23."""
    return pmod(periods_since_epoch(timestamp, HOUR), lit(24))


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return trunc(date, "week")


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to ``TIMESTAMP_NTZ`` in UTC."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("MICROSECOND", unix_micros(timestamp), epoch)


def to_local_ntz(timestamp: Column | str, time_zone: str) -> Column:
    """Convert a timestamp to ``TIMESTAMP_NTZ`` in ``time_zone``."""
    return convert_timezone(lit("UTC"), lit(time_zone), to_utc_ntz(timestamp))


def parse_instant(text: Column) -> Column:
    """Parse an ISO-8601 string as a timestamp, defaulting to UTC. Return null if it is invalid.

    A plain Spark cast reads ``10:05`` as today, rejects ``10:05Z`` and defaults to the session time
    zone, so the format is validated first and missing seconds and offsets are filled in. If the
    offset moves the timestamp outside years 1 to 9999, it is treated as invalid, like 30 February.
    """
    with_seconds = when(substring(text, _MINUTE_WIDTH + 1, 1) == ":", text).otherwise(
        overlay(text, lit(":00"), _MINUTE_WIDTH + 1, 0)
    )
    has_offset = text.endswith("Z") | substring(text, -len("+00:00"), 1).isin("+", "-")
    normalized = (
        when(octet_length(text) == _DATE_WIDTH, concat(text, lit("T00:00:00Z")))
        .when(has_offset, with_seconds)
        .otherwise(concat(with_seconds, lit("Z")))
    )
    timestamp = normalized.try_cast("timestamp_ltz")
    twice_midpoint_distance = F.abs(
        2 * unix_seconds(timestamp) - (_FIRST_SECOND + _LAST_SECOND)
    )
    is_in_range = text.between("0002", "9999") | (
        twice_midpoint_distance <= _LAST_SECOND - _FIRST_SECOND
    )
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN) & is_in_range, timestamp)


def format_instant(timestamp: Column | str) -> Column:
    """Format as ``yyyy-MM-ddTHH:mm:ss+00:00``, including six-digit microseconds if nonzero."""
    datetime_str = to_utc_ntz(period_start(timestamp, SECOND)).cast("string")
    micros = pmod(unix_micros(timestamp), lit(to_micros(SECOND)))
    fraction_str = when(micros > 0, concat(lit("."), lpad(micros, 6, "0"))).otherwise(
        ""
    )
    return concat(
        replace(datetime_str, lit(" "), lit("T")), fraction_str, lit("+00:00")
    )
