"""Date and time expressions for TIMESTAMP_NTZ columns, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

SECONDS_PER_DAY = 86_400
DAYS_PER_YEAR = 365.25
NIGHT_STARTS, NIGHT_ENDS = 22, 6


def is_night(timestamp: str) -> Column:
    """Return 1 for times from 22:00 to 05:59, otherwise 0."""
    return expr(
        f"int(hour({timestamp}) < {NIGHT_ENDS} OR hour({timestamp}) >= {NIGHT_STARTS})"
    )


def age_in_years(birth_date: str, timestamp: str) -> Column:
    """Compute age in years from whole days since birth, rounded to one decimal place."""
    return expr(
        f"floor(datediff(date({timestamp}), {birth_date}) / {DAYS_PER_YEAR}D * 10 + 0.5D) / 10D"
    )


def epoch_day(seconds: str) -> Column:
    """Convert epoch seconds to days since the epoch, rounded down."""
    return expr(
        f"({seconds} - pmod({seconds}, {SECONDS_PER_DAY})) div {SECONDS_PER_DAY}"
    )


def epoch_seconds(utc_timestamp: str) -> Column:
    """Convert a TIMESTAMP_NTZ in UTC to epoch seconds as an exact decimal."""
    return expr(
        f"CAST({utc_timestamp} - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS DECIMAL(20, 6))"
    )
