"""Arithmetic on timezone-naive timestamps, independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, floor, lit

from fraudloom.schemas import TIMESTAMP


def timestamp_literal(value: datetime) -> Column:
    """Convert a datetime to a timezone-naive timestamp literal."""
    return lit(value.isoformat(sep=" ")).cast(TIMESTAMP)


def microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds, Spark's timestamp precision."""
    return duration // timedelta(microseconds=1)


def interval_literal(duration: timedelta) -> Column:
    """Convert a duration to an interval literal."""
    return expr(f"INTERVAL {microseconds(duration)} MICROSECONDS")


def day_of(timestamp_col: str = "trans_date") -> Column:
    """Cast a timestamp column to a date."""
    return col(timestamp_col).cast("date")


def elapsed_within(start_col: str, end_col: str, limit: timedelta) -> Column:
    """Check whether at most `limit` elapsed between two timestamps, to the microsecond; null if either is null."""
    return col(end_col) - col(start_col) <= interval_literal(limit)


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the number of whole seconds from `start_col` to `end_col`."""
    return (col(end_col) - col(start_col)).cast("long")


def epoch_microseconds(timestamp_col: str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    elapsed = col(timestamp_col) - timestamp_literal(datetime(1970, 1, 1))
    seconds = elapsed.cast("long")
    fraction = elapsed - interval_literal(timedelta(seconds=1)) * seconds
    return seconds * 1_000_000 + (fraction * 1_000_000).cast("long")


def period_number(timestamp_col: str, duration: timedelta) -> Column:
    """Return the index of the tumbling window containing a timestamp. `duration` must be a whole number of seconds."""
    return floor(
        (col(timestamp_col) - timestamp_literal(datetime.min)).cast("long")
        / duration.total_seconds()
    )


def is_expired(valid_to_col: str, day: Column) -> Column:
    """Check whether a document is expired as of `day`. `valid_to_col` is inclusive, and null means no expiry."""
    return coalesce(col(valid_to_col) < day, lit(False))
