"""Period summaries: one row per instrument and storage period, used to avoid scanning the period's bars."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def summarize_periods(bars: DataFrame, period: Column) -> DataFrame:
    """Return the bar count, date range and first, last and maximum close per instrument and period."""
    return bars.groupBy("instrument_id", period.alias("period")).agg(
        F.count("*").alias("bars"),
        F.min("trade_date").alias("first_date"),
        F.min_by("close", "trade_date").alias("first_close"),
        F.max("trade_date").alias("last_date"),
        F.max_by("close", "trade_date").alias("last_close"),
        F.max("close").alias("max_close"),
    )


def get_boundary_closes(period_summaries: DataFrame) -> DataFrame:
    """Return the first and last bar of each period summary as `(instrument_id, trade_date, close)`."""
    boundary_structs = (
        F.struct(
            F.col(f"{boundary}_date").alias("trade_date"),
            F.col(f"{boundary}_close").alias("close"),
        )
        for boundary in ("first", "last")
    )
    return period_summaries.select(
        "instrument_id", F.inline(F.array(*boundary_structs))
    )


def find_recompute_points(
    period_summaries: DataFrame, changed_bars: DataFrame, lookback: int
) -> DataFrame:
    """Find where to start reading each changed instrument so that `lookback` bars precede its first change.

    Returns `changed_from`, the start date `read_from`, and `read_days`, which holds one date per period to read.
    `origin_close` (the first close ever) and `skipped_peak` (the highest skipped close) cover the unread bars.
    """
    first_changes_df = changed_bars.groupBy("instrument_id").agg(
        F.min("trade_date").alias("changed_from")
    )
    # There is at most one bar per day, which gives a lower bound on a period's bars before the change.
    days_since_change = F.greatest(
        F.datediff("last_date", "changed_from") + 1, F.lit(0)
    )
    min_prior_bars = F.greatest(F.col("bars") - days_since_change, F.lit(0))
    date_desc_window = Window.partitionBy("instrument_id").orderBy(F.desc("first_date"))
    is_read = F.col("is_read")
    return (
        period_summaries.join(first_changes_df, "instrument_id")
        .withColumn(
            "is_read",
            F.sum(min_prior_bars).over(date_desc_window) - min_prior_bars < lookback,
        )
        .groupBy("instrument_id", "changed_from")
        .agg(
            F.min(F.when(is_read, F.col("first_date"))).alias("read_from"),
            F.collect_list(F.when(is_read, F.col("first_date"))).alias("read_days"),
            F.min_by("first_close", "first_date").alias("origin_close"),
            F.max(F.when(~is_read, F.col("max_close"))).alias("skipped_peak"),
        )
    )
