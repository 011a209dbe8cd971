"""Event detection in price histories: crossovers, drawdown episodes and volume spikes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barmart import defaults
from barmart.functions import series
from barmart.operators.metrics import with_valid_return
from barmart.tables import BAR_KEY

# Maps each signal name to its (fast, slow) columns.
SIGNALS = {"close_ma20": ("close", "ma_20"), "ma20_ma50": ("ma_20", "ma_50")}


def find_crossovers(metrics: DataFrame) -> DataFrame:
    """Find the bars where a fast line crosses above its slow line (`up`) or falls back to or below it (`down`)."""

    def build_event(signal: str, fast: str, slow: str) -> Column:
        is_above = series.is_above(fast, slow)
        return F.struct(
            F.lit(signal).alias("signal"),
            F.when(is_above, "up").otherwise("down").alias("direction"),
            F.col(fast).alias("fast"),
            F.col(slow).alias("slow"),
            (is_above != series.lag_bars(is_above)).alias("crossed"),
        )

    events = F.array(
        *(build_event(signal, *columns) for signal, columns in SIGNALS.items())
    )
    candidates = metrics.withColumn("events", events).select(
        *BAR_KEY, F.inline("events")
    )
    return candidates.filter("crossed").drop("crossed")


def find_drawdown_episodes(bars: DataFrame) -> DataFrame:
    """Find each run of positive closes below a prior peak, with its trough, depth, duration and recovery date."""
    close = F.col("close")
    # The running max of (close, trade_date) gives the peak close and the latest date it was reached.
    with_peaks = bars.filter(close > 0).withColumns(
        {
            "peak": F.max(F.struct(close, "trade_date")).over(
                series.expanding_window()
            ),
            "next_date": series.lead_bars("trade_date"),
        }
    )
    episodes = (
        with_peaks.filter(close < F.col("peak.close"))
        .groupBy(
            "instrument_id",
            F.col("peak.trade_date").alias("peak_date"),
            F.col("peak.close").alias("peak_close"),
        )
        .agg(
            F.min(F.struct(close, "trade_date")).alias("trough"),
            F.count("*").alias("bars"),
            F.max_by("next_date", "trade_date").alias("recovery_date"),
        )
    )
    return episodes.select(
        "instrument_id",
        "peak_date",
        "peak_close",
        F.col("trough.trade_date").alias("trough_date"),
        series.pct_change("trough.close", "peak_close").alias("depth"),
        "bars",
        "recovery_date",
    )


def compute_returns_around_spikes(
    bars: DataFrame, multiple: int = 3, before: int = 5, after: int = 10
) -> DataFrame:
    """Compute mean returns at each offset from bars whose volume is at least `multiple` times its trailing average.

    Spike detection uses integer multiplication instead of division, so volumes exactly at the threshold are included.
    Neighbouring returns come from the same sorted window pass, which avoids a self-join.
    """
    volume = F.col("volume").cast("decimal(20,0)")
    cumulative = with_valid_return(bars).withColumns(
        {
            "total": F.sum(volume).over(series.expanding_window()),
            "known": F.count("volume").over(series.expanding_window()),
        }
    )

    def to_rolling_total(name: str) -> Column:
        return F.col(name) - F.coalesce(
            series.lag_bars(name, defaults.SHORT_WINDOW), F.lit(0)
        )

    volume_sum = to_rolling_total("total")
    volume_count = to_rolling_total("known").cast("int")
    flagged = cumulative.select(
        ((volume_sum > 0) & (volume * volume_count >= volume_sum * multiple)).alias(
            "is_spike"
        ),
        F.array(
            *(
                series.lead_bars("return", offset)
                for offset in range(-before, after + 1)
            )
        ).alias("returns"),
    )
    return (
        flagged.filter("is_spike")
        .select(F.posexplode("returns").alias("index", "return"))
        .filter(F.isnotnull("return"))
        .groupBy((F.col("index") - before).alias("bar_offset"))
        .agg(
            F.count("*").alias("observations"),
            F.avg("return").alias("mean_return"),
            F.avg(F.abs("return")).alias("mean_abs_return"),
        )
    )
