"""Data quality checks for the staging layer and the marts. They are report-only; only constraints fail a load."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barmart.functions import series, values
from barmart.functions.tickers import is_non_blank
from barmart.operators import staging
from barmart.tables import BAR_KEY, TICKER_DATE_KEY

STAGED_RULES = (
    "bad_high_low",
    "open_outside_range",
    "close_outside_range",
    "bad_volume",
)
SPLIT_RATIOS = (1.5, 2, 2.5, 3, 4, 5, 10, 20, 50, 100, 1000)

# Log-return tolerance for matching a split ratio, allowing for price movement on the day of the split.
_SPLIT_RATIO_TOLERANCE = 0.12


def profile_bars(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Compute each ticker's date range, null counts and rule violation counts in one pass, sorted by ticker."""
    stats_df = bars.groupBy("instrument_id").agg(
        *values.date_range_aggregates(),
        *values.null_count_columns(),
        *values.violation_count_columns(*STAGED_RULES),
    )
    return (
        staging.with_ticker(stats_df, instruments)
        .select("ticker", *stats_df.columns[1:])
        .orderBy("ticker")
    )


def duplicates(
    bars: DataFrame, instruments: DataFrame, raw: DataFrame | None = None
) -> DataFrame:
    """Find duplicate keys of known instruments in the `stored` bars and, if given, the `incoming` raw rows."""
    duplicates_df = staging.with_ticker(
        _find_duplicate_keys(bars, BAR_KEY, "stored"), instruments
    ).drop("instrument_id")
    if raw is not None:
        incoming_df = _find_duplicate_keys(raw, TICKER_DATE_KEY, "incoming").join(
            instruments.select("ticker"), "ticker"
        )
        duplicates_df = duplicates_df.unionByName(incoming_df)
    return duplicates_df.select("checked", *TICKER_DATE_KEY, "cnt").orderBy(
        *TICKER_DATE_KEY, "checked"
    )


def reconcile(raw: DataFrame, instruments: DataFrame, bars: DataFrame) -> DataFrame:
    """Compare raw with staging, counting the days per ticker that match, differ or exist in only one layer."""
    deduplicated_df = staging.deduplicate_bars(raw.filter(is_non_blank()))
    staged_df = staging.with_ticker(bars, instruments)
    joined_df = deduplicated_df.select(
        *TICKER_DATE_KEY, values.ohlcv_struct().alias("raw")
    ).join(
        staged_df.select(*TICKER_DATE_KEY, values.ohlcv_struct().alias("staged")),
        list(TICKER_DATE_KEY),
        "full",
    )
    matches = F.col("raw").eqNullSafe(F.col("staged"))
    return joined_df.groupBy("ticker").agg(
        F.count_if(matches).alias("matching"),
        F.count_if(F.col("raw") != F.col("staged")).alias("differing"),
        F.count_if(F.isnull("staged")).alias("raw_only"),
        F.count_if(F.isnull("raw")).alias("staged_only"),
        F.min(F.when(~matches, F.col("trade_date"))).alias("first_difference"),
    )


def find_stale_runs(bars: DataFrame, min_bars: int = 5) -> DataFrame:
    """Find runs of at least `min_bars` consecutive bars with an unchanged close."""
    flagged_df = bars.withColumn(
        "moved", ~F.col("close").eqNullSafe(series.lag_bars("close"))
    )
    return (
        flagged_df.withColumn(
            "run", F.count_if("moved").over(series.expanding_window())
        )
        .filter(F.isnotnull("close"))
        .groupBy("instrument_id", "run")
        .agg(
            F.min("trade_date").alias("start_date"),
            F.max("trade_date").alias("end_date"),
            F.min("close").alias("close"),
            F.count("*").alias("bars"),
            F.count_if(F.col("volume") > 0).alias("traded_bars"),
        )
        .filter(F.col("bars") >= min_bars)
        .drop("run")
    )


def find_price_jumps(bars: DataFrame, factor: float = 2.0) -> DataFrame:
    """Find positive closes that are at least `factor` times higher or lower than the previous one.

    `kind` is `rebound` if the close reverts to the level two bars earlier, `unconfirmed` on the last bar,
    `spike` if the next close reverts to the previous level, and `shift` otherwise.
    """
    kind = (
        F.when(~_differs_by_factor("close", "older_close", factor), "rebound")
        .when(F.isnull("next_close"), "unconfirmed")
        .when(~_differs_by_factor("next_close", "prev_close", factor), "spike")
        .otherwise("shift")
    )
    jumps_df = _with_adjacent_closes(bars).filter(
        _differs_by_factor("close", "prev_close", factor)
    )
    return jumps_df.select(*BAR_KEY, "prev_close", "close", "ratio", kind.alias("kind"))


def compute_adjusted_closes(bars: DataFrame, factor: float = 1.8) -> DataFrame:
    """Back-adjust closes to the latest price level, so that stock splits do not appear as price moves.

    Outliers are detected first: closes that differ by `factor` from both neighbours and from most of the three
    closes on each side. Outliers and null or non-positive closes get a null adjusted close. Among the rest, a
    jump by `factor` that a later bar confirms is treated as a split. All earlier closes are scaled by the nearest
    of the `SPLIT_RATIOS`, or by the nearest integer ratio if none is within tolerance. `factor` is below 2 to
    allow for price movement on the day of a 2-for-1 split.
    """

    def window_by_flag(flag_col: str) -> WindowSpec:
        return Window.partitionBy("instrument_id", flag_col).orderBy("trade_date")

    def is_outlier(direction: int) -> Column:
        neighbours = (
            F.lag("close", direction * offset).over(window_by_flag("is_priced"))
            for offset in (1, 2, 3)
        )
        first_differs, second_differs, third_differs = (
            _differs_by_factor("close", other, factor) for other in neighbours
        )
        return first_differs.eqNullSafe(True) & (
            F.coalesce(second_differs, F.lit(True)) | third_differs.eqNullSafe(True)
        )

    flagged_df = (
        bars.repartition("instrument_id")
        .withColumn("is_priced", F.coalesce(F.col("close") > 0, F.lit(False)))
        .withColumn("is_sound", F.col("is_priced") & ~(is_outlier(1) & is_outlier(-1)))
        .withColumn("prev_close", F.lag("close").over(window_by_flag("is_sound")))
        .withColumn("next_close", F.lead("close").over(window_by_flag("is_sound")))
    )
    abs_log_return = F.abs(series.log_ratio("close", "prev_close"))
    best_match = F.least(
        *(
            F.struct(F.abs(abs_log_return - math.log(ratio)), F.lit(float(ratio)))
            for ratio in SPLIT_RATIOS
        )
    )
    split_ratio = F.when(
        best_match["col1"] < _SPLIT_RATIO_TOLERANCE, best_match["col2"]
    ).otherwise(F.rint(F.exp(abs_log_return)))
    is_confirmed = F.abs(series.log_ratio("next_close", "close")) < F.abs(
        series.log_ratio("next_close", "prev_close")
    )
    is_split = (
        F.col("is_sound")
        & _differs_by_factor("close", "prev_close", factor)
        & is_confirmed
    )
    split_factor = F.when(
        is_split, F.pow(split_ratio, F.signum(F.col("close") - F.col("prev_close")))
    )

    date_desc_window = Window.partitionBy("instrument_id").orderBy(F.desc("trade_date"))
    cumulative_factor = F.product(split_factor).over(
        date_desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    adjustments_df = flagged_df.withColumn(
        "adjustment", F.coalesce(cumulative_factor, F.lit(1.0))
    )
    adjusted_close = F.when(F.col("is_sound"), F.col("close") * F.col("adjustment"))
    return adjustments_df.select(
        *BAR_KEY, "close", "adjustment", adjusted_close.alias("adjusted_close")
    )


def summarize_marts(market_data: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return one row with the row counts of both marts and the date range of the metrics."""
    return metrics.agg(*values.date_range_aggregates()).select(
        market_data.agg(F.count("*")).scalar().alias("mart_data_rows"),
        F.col("total_rows").alias("mart_metrics_rows"),
        "min_date",
        "max_date",
    )


def preview(mart: DataFrame, num_rows: int = 10) -> DataFrame:
    """Return a few arbitrary mart rows for inspection. They are collected eagerly, scanning only the first files."""
    return mart.sparkSession.createDataFrame(
        mart.limit(num_rows).toArrow(), mart.schema
    ).coalesce(1)


def _with_adjacent_closes(bars: DataFrame) -> DataFrame:
    """Filter to positive closes, then add the adjacent closes and the `ratio` to the previous one."""
    adjacent_cols = {
        "older_close": series.lag_bars("close", 2),
        "prev_close": series.lag_bars("close"),
        "next_close": series.lead_bars("close"),
    }
    positive_df = bars.filter(F.col("close") > 0).withColumns(adjacent_cols)
    return positive_df.withColumn("ratio", F.col("close") / F.col("prev_close"))


def _differs_by_factor(left: str, right: Column | str, factor: float) -> Column:
    right = F.col(right) if isinstance(right, str) else right
    return (F.col(left) >= factor * right) | (right >= factor * F.col(left))


def _find_duplicate_keys(df: DataFrame, key: tuple[str, ...], label: str) -> DataFrame:
    counts_df = df.groupBy(*key).agg(F.count("*").alias("cnt"))
    return counts_df.filter(F.col("cnt") > 1).withColumn("checked", F.lit(label))
