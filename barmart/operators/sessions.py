"""The trading calendar, and joins with tables that have one row per day.

These tables grow by at most 366 rows a year, regardless of the number of instruments, so they are safe to
sort in a single task and to broadcast.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def date_window() -> WindowSpec:
    """Return an unpartitioned window ordered by date, for tables with one row per day."""
    return Window.orderBy("trade_date")


def build_trading_calendar(bars: DataFrame) -> DataFrame:
    """Return the distinct trade dates with a 1-based `session` number."""
    return (
        bars.select("trade_date")
        .distinct()
        .withColumn("session", F.row_number().over(date_window()))
    )


def join_daily(
    df: DataFrame, daily_df: DataFrame, on: str = "trade_date", how: str = "inner"
) -> DataFrame:
    """Broadcast-join a table with one row per day, preserving the partitioning and ordering of `df`."""
    return df.join(F.broadcast(daily_df), on, how)


def with_session_date(
    df: DataFrame, calendar: DataFrame, session_col: str, output_col: str
) -> DataFrame:
    """Add `output_col`, the trade date for the session number in `session_col`."""
    dates_df = calendar.select(
        F.col("session").alias(session_col), F.col("trade_date").alias(output_col)
    )
    return join_daily(df, dates_df, session_col)
