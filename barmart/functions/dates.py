"""Date expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_HOUR = 3_600
_SECONDS_PER_DAY = 86_400


def parse_trade_date(timestamp_str: Column | str) -> Column:
    """Parse the first ten characters as a YYYY-MM-DD date, returning null if invalid.

    The regex rejects the looser formats that a cast accepts, such as `2024-1-5`.
    """
    date_str = F.substring(timestamp_str, 1, 10)
    return F.when(
        date_str.rlike(r"^(?!0000)\d{4}-\d\d-\d\d"), date_str.try_cast("date")
    )


def to_utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def truncate_to_utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_HOUR) * _SECONDS_PER_HOUR
    )


def format_year(year: Column | str) -> Column:
    """Format a year as a four-digit string. It is cheaper to group by the number and format afterwards."""
    return F.format_string("%04d", year)
