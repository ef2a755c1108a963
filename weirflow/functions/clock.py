"""UTC date and time arithmetic that does not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def truncate_to_period(timestamp: Column | str, period_micros: int) -> Column:
    """Truncate a timestamp to the start of its epoch-aligned period of length `period_micros`."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(period_micros)))


def utc_hour(timestamp: Column | str) -> Column:
    return truncate_to_period(timestamp, HOUR)


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / (DAY // SECOND)).cast("int")
    )


def add_micros(timestamp: Column | str, micros: Column | int) -> Column:
    return timestamp_micros(unix_micros(timestamp) + micros)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)
