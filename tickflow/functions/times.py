"""UTC date and timestamp helpers, independent of the session time zone."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    unix_millis,
    unix_seconds,
    when,
)

MINUTE = 60
HOUR = 3600
DAY = 86400
MICROS_PER_SECOND = 1_000_000

# Inclusive epoch millisecond bounds for the years 1 to 9999.
MIN_EPOCH_MILLIS = -62_135_596_800_000
MAX_EPOCH_MILLIS = 253_402_300_799_999

# ISO-8601 with an offset or Z, the format used in trade logs and snapshots.
TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d(?::?\d\d)?)\z"
)
TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
    "timeZone": "UTC",
}

TimestampLike = str | date | datetime


def timestamp_literal(value: TimestampLike) -> Column:
    """Build a timestamp literal. Dates are treated as midnight, and naive datetimes as UTC."""
    parsed = datetime.fromisoformat(str(value))
    return lit(
        (parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)).isoformat()
    ).cast("timestamp")


def floor_time(timestamp: Column | str, seconds: int) -> Column:
    """Round ``timestamp`` down to the start of its epoch-aligned interval of length ``seconds``."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(seconds * MICROS_PER_SECOND)))


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(floor(unix_seconds(timestamp) / DAY).cast("int"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def epoch_to_timestamp(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp. Return null outside the years 1 to 9999."""
    return when(
        millis.between(MIN_EPOCH_MILLIS, MAX_EPOCH_MILLIS), timestamp_millis(millis)
    )


def parse_instant(text: Column) -> Column:
    """Parse an ISO-8601 string with an offset or Z, truncating to milliseconds. Return null for any other input."""
    return when(
        text.rlike(TIMESTAMP_PATTERN),
        timestamp_millis(unix_millis(text.try_cast("timestamp"))),
    )
