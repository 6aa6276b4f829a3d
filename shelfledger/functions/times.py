"""Run timestamps and calendar periods. All times are in UTC, regardless of the session time zone."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    timestamp_add,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

# Run timestamp format: yyyy-MM-dd HH:mm, with optional seconds.
TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d(?::\d\d)?\z"
SECONDS_PER_DAY = 86_400


def run_time(stamp: Column) -> Column:
    """Parse a run's timestamp string as UTC, or return null if it is malformed."""
    since_epoch = stamp.try_cast("timestamp_ntz") - lit("1970-01-01").cast(
        "timestamp_ntz"
    )
    return when(
        stamp.rlike(TIMESTAMP_PATTERN), timestamp_seconds(since_epoch.cast("long"))
    )


def format_utc_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss, including fractional seconds only if they are nonzero."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("MICROSECOND", unix_micros(timestamp), epoch).cast("string")


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def truncate_to_period(timestamp: Column, period: str) -> Column:
    """Truncate a timestamp to the first day of its ``week`` (Monday), ``month``, ``quarter`` or ``year``."""
    return trunc(to_utc_date(timestamp), period)


def start_of_day(day: date) -> Column:
    """Return the start of a day as a timestamp literal, which allows predicate pushdown."""
    return lit(datetime.combine(day, time.min, UTC))
