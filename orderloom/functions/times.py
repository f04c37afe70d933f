"""Helpers for ``TIMESTAMP_NTZ`` values. Results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor, lit, substring

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_timestamp(col_name: str) -> Column:
    """Parse a string column strictly as ``yyyy-MM-dd HH:mm:ss``, returning null if invalid.

    A plain cast would also accept date-only values, truncated times and surrounding whitespace.
    """
    return expr(
        f"if({col_name} RLIKE r'{_TIMESTAMP_PATTERN}', try_cast({col_name} AS TIMESTAMP_NTZ), NULL)"
    )


def timestamp_literal(text: str) -> Column:
    return lit(text).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    return (end - start).cast("long")


def hours_between(start: Column, end: Column) -> Column:
    return seconds_between(start, end) / SECONDS_PER_HOUR


def whole_days_between(start: Column, end: Column) -> Column:
    """Return elapsed 24-hour days, rounded down: -12 hours gives -1 and +12 hours gives 0."""
    return floor(seconds_between(start, end) / SECONDS_PER_DAY).cast("int")


def year_month(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM``."""
    return substring(timestamp.cast("date").cast("string"), 1, 7)


def month_index(month: Column) -> Column:
    """Convert ``yyyy-MM`` to a sequential index for computing month differences."""
    return substring(month, 1, 4).cast("int") * 12 + substring(month, 6, 2).cast("int")
