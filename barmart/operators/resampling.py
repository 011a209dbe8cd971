"""Resampling and forward-filling of daily bars."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barmart.functions import series
from barmart.operators import sessions


def resample_bars(
    bars: DataFrame, periods: Sequence[str] = ("week", "month")
) -> DataFrame:
    """Aggregate to one bar per instrument and period (week, month, quarter or year), ignoring nulls."""
    period_structs = (
        F.struct(
            F.lit(period).alias("period"),
            F.trunc("trade_date", period).alias("period_start"),
        )
        for period in periods
    )
    return (
        bars.select("*", F.inline(F.array(*period_structs)))
        .groupBy("instrument_id", "period", "period_start")
        .agg(
            F.min_by("open", _date_if_not_null("open")).alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", _date_if_not_null("close")).alias("close"),
            F.sum("volume").alias("volume"),
            F.count("*").alias("bars"),
        )
    )


def forward_fill_closes(bars: DataFrame) -> DataFrame:
    """Forward-fill the close over every trading session from an instrument's first bar to its last.

    Each bar is exploded into the sessions up to the next bar, avoiding a cross join of instruments and dates.
    """
    calendar = sessions.build_trading_calendar(bars)
    session = F.col("session")
    ranges_df = sessions.join_daily(bars, calendar).select(
        "instrument_id",
        session,
        F.coalesce(series.lead_bars(session) - 1, session).alias("until"),
        F.last("close", ignorenulls=True)
        .over(series.expanding_window())
        .alias("close"),
        F.max(_date_if_not_null("close"))
        .over(series.expanding_window())
        .alias("close_date"),
    )
    exploded_df = ranges_df.withColumn("day", F.explode(F.sequence(session, "until")))
    return sessions.with_session_date(
        exploded_df, calendar, "day", "trade_date"
    ).select(
        "instrument_id",
        "trade_date",
        (F.col("day") == session).alias("has_bar"),
        "close",
        "close_date",
    )


def _date_if_not_null(col_name: str) -> Column:
    return F.when(F.isnotnull(col_name), F.col("trade_date"))
