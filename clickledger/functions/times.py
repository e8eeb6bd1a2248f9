"""UTC date and time arithmetic on epoch values, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


def to_ms(duration: timedelta) -> int:
    """Convert ``duration`` to whole milliseconds, rounding down."""
    return duration // timedelta(milliseconds=1)


def epoch_ms(dt: datetime) -> int:
    """Convert ``dt`` to epoch milliseconds, treating naive datetimes as UTC."""
    return to_ms((dt if dt.tzinfo else dt.replace(tzinfo=UTC)) - EPOCH)


def format_duration(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for Spark windows, watermarks and triggers."""
    return f"{to_ms(duration)} milliseconds"


def timestamp_literal(dt: datetime) -> Column:
    """Convert ``dt`` to a timestamp literal."""
    return F.timestamp_millis(F.lit(epoch_ms(dt)))


def floor_ms(millis: Column, size_ms: int) -> Column:
    """Round ``millis`` down to a multiple of ``size_ms``, including for pre-epoch values."""
    return millis - F.pmod(millis, F.lit(size_ms))


def floor_time(timestamp: Column | str, size_ms: int) -> Column:
    """Truncate ``timestamp`` to the start of its epoch-aligned bucket of ``size_ms``."""
    return F.timestamp_millis(floor_ms(F.unix_millis(timestamp), size_ms))


def bucket_number(millis: Column, size_ms: int) -> Column:
    """Return the index of the epoch-aligned bucket of ``size_ms`` that contains ``millis``."""
    return F.floor(millis / size_ms)


def utc_date_from_ms(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return F.date_from_unix_date(bucket_number(millis, DAY_MS).try_cast("int"))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return utc_date_from_ms(F.unix_millis(timestamp))


def start_of_week(day: Column | str) -> Column:
    """Return the Monday on or before ``day``."""
    return F.date_sub(day, F.weekday(day))
