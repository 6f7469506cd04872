"""Date and time expressions. All of them assume the session time zone is UTC."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import date_format, lit, unix_micros, weekday

SECONDS_PER_DAY = 86_400


def to_utc(timestamp: datetime) -> datetime:
    """Convert ``timestamp`` to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a timestamp literal that is independent of the Python process's time zone."""
    return lit(to_utc(timestamp).isoformat()).cast("timestamp")


def date_literal(value: date | None) -> Column:
    """Return a date literal, or a date-typed null if ``value`` is None."""
    return lit(value.isoformat() if value else None).cast("date")


def year_month(col: Column | str) -> Column:
    """Format a date or timestamp as ``yyyy-MM``."""
    return date_format(col, "yyyy-MM")


def day_of_week(col: Column | str) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return weekday(col) + 1


def descending_time_key(col: Column | str) -> Column:
    """Return a numeric sort key that orders timestamps latest first, for use inside structs."""
    return -unix_micros(col)
