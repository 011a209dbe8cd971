"""Per-bar metrics. Inputs have one row per instrument and day, and any chain of operators costs one shuffle.

A null operand or a zero divisor yields null, missing values are not imputed, and there is no look-ahead.
Rolling windows are partial at the start of an instrument's history.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barmart import defaults
from barmart.functions import series
from barmart.operators.frames import RollingStddev, Mean, with_rolling_stats

WINDOW_SIZES = (defaults.SHORT_WINDOW, defaults.LONG_WINDOW)

# Maximum growth of the weights within one EWMA block, as a power of e.
_BLOCK_GROWTH = 100


def with_prev_close(bars: DataFrame) -> DataFrame:
    """Add the previous bar's close, regardless of date gaps. Null closes are not skipped."""
    return bars.withColumn("prev_close", series.lag_bars("close"))


def with_returns(bars: DataFrame) -> DataFrame:
    """Add `prev_close`, `return` and `log_return`."""
    return with_prev_close(bars).withColumns(
        {
            "return": series.simple_return(),
            "log_return": series.log_ratio("close", "prev_close"),
        }
    )


def with_valid_return(
    bars: DataFrame, max_abs_return: float = defaults.MAX_PLAUSIBLE_MOVE
) -> DataFrame:
    """Apply `with_returns`, nulling any `return` beyond `max_abs_return` as a likely data error."""
    return with_returns(bars).withColumn(
        "return", F.when(F.abs("return") <= max_abs_return, F.col("return"))
    )


def filter_valid_returns(
    bars: DataFrame, max_abs_return: float = defaults.MAX_PLAUSIBLE_MOVE
) -> DataFrame:
    """Add returns and keep the bars whose return is non-null and within `max_abs_return`."""
    return with_returns(bars).filter(F.abs("return") <= max_abs_return)


def with_cumulative_return(bars: DataFrame) -> DataFrame:
    """Add `first_close` and `cumulative_return`, which is null throughout if the first close is null or zero."""
    first_close_df = bars.withColumn(
        "first_close", F.first("close").over(series.expanding_window())
    )
    return first_close_df.withColumn(
        "cumulative_return", series.pct_change("close", "first_close")
    )


def with_drawdown(bars: DataFrame) -> DataFrame:
    """Add `rolling_max_close`, the running maximum close, and `drawdown`, the relative decline from it."""
    running_max_df = bars.withColumn(
        "rolling_max_close", F.max("close").over(series.expanding_window())
    )
    return running_max_df.withColumn(
        "drawdown", series.pct_change("close", "rolling_max_close")
    )


def with_volatility(bars: DataFrame, frames: Sequence[int] = WINDOW_SIZES) -> DataFrame:
    """Add `volatility_N` per window size: the population standard deviation of returns, not annualised."""
    return with_rolling_stats(with_returns(bars), _volatility_specs(frames))


def with_moving_averages(
    bars: DataFrame, frames: Sequence[int] = WINDOW_SIZES
) -> DataFrame:
    """Add `ma_N` per window size: the simple moving average of the close."""
    return with_rolling_stats(bars, _moving_average_specs(frames))


def with_volume_ratio(bars: DataFrame, frame: int = defaults.SHORT_WINDOW) -> DataFrame:
    """Add `avg_volume_N`, which includes the current bar, and `volume_ratio_N`, volume divided by that average."""
    return _with_relative_volume(
        with_rolling_stats(bars, _average_volume_specs(frame)), frame
    )


def with_metrics(bars: DataFrame, frames: Sequence[int] = WINDOW_SIZES) -> DataFrame:
    """Add all eleven mart metrics. Average volume uses the first window size in `frames`."""
    base_metrics_df = with_drawdown(with_cumulative_return(with_returns(bars)))
    rolling_specs = (
        _volatility_specs(frames)
        | _moving_average_specs(frames)
        | _average_volume_specs(frames[0])
    )
    return _with_relative_volume(
        with_rolling_stats(base_metrics_df, rolling_specs), frames[0]
    )


def compute_incremental_metrics(
    bars: DataFrame, recompute_points: DataFrame
) -> DataFrame:
    """Recompute metrics from each instrument's `changed_from` date onward, matching a full recompute.

    `recompute_points` comes from `outlines.find_recompute_points`. `bars` only needs the periods listed there.
    """
    recent_df = bars.join(recompute_points.drop("read_days"), "instrument_id").filter(
        "trade_date >= read_from"
    )
    peak = F.greatest("rolling_max_close", "skipped_peak")
    full_history_cols = {
        "first_close": F.col("origin_close"),
        "cumulative_return": series.pct_change("close", "origin_close"),
        "rolling_max_close": peak,
        "drawdown": series.pct_change("close", peak),
    }
    changed_df = with_metrics(recent_df).filter("trade_date >= changed_from")
    return changed_df.withColumns(full_history_cols).drop(
        "read_from", "origin_close", "skipped_peak"
    )


def with_ewma_volatility(bars: DataFrame, decay: float = 0.94) -> DataFrame:
    """Add `ewma_volatility`, the square root of `v = decay * v + (1 - decay) * return ** 2`.

    The variance is seeded with the first squared return, and null returns leave it unchanged. The recurrence
    unrolls to a windowed cumulative sum of terms scaled by `decay ** -step`, rescaled by `decay ** step`.
    To avoid overflow, the sum resets for each fixed-size block of steps, and the final values of earlier
    blocks are carried forward with decay. Terms are never negative, so no precision is lost to cancellation.
    """
    if not 0 < decay < 1:
        raise ValueError("decay must lie between 0 and 1")
    block_size = max(1, int(_BLOCK_GROWTH / -math.log(decay)))
    indexed_df = with_returns(bars).withColumn(
        "step", F.count("return").over(series.expanding_window()) - 1
    )

    step = F.col("step")
    offset = step % block_size
    term = (
        F.when(step == 0, 1.0).otherwise(1 - decay) * F.col("return") * F.col("return")
    )
    cross_block_window = Window.partitionBy("instrument_id").orderBy("block")
    block_window = Window.partitionBy("instrument_id", "block").orderBy("trade_date")
    block_variance = F.sum(term * F.pow(decay, -offset)).over(block_window) * F.pow(
        decay, offset
    )
    blocks_df = indexed_df.withColumn("block", F.floor(step / block_size)).withColumn(
        "own", block_variance
    )

    block_total = F.when(
        (offset == block_size - 1) & F.isnotnull("return"), F.col("own")
    )
    prior_totals = F.collect_list(block_total).over(
        cross_block_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    prior_variance = F.aggregate(
        "closings", F.lit(0.0), lambda acc, x: acc * decay**block_size + x
    )
    variance = F.col("own") + prior_variance * F.pow(decay, offset + 1)
    return blocks_df.withColumn("closings", prior_totals).select(
        *bars.columns, F.sqrt(variance).alias("ewma_volatility")
    )


def _volatility_specs(frames: Sequence[int]) -> dict[str, Mean]:
    return {f"volatility_{frame}": RollingStddev("return", frame) for frame in frames}


def _moving_average_specs(frames: Sequence[int]) -> dict[str, Mean]:
    return {f"ma_{frame}": Mean("close", frame) for frame in frames}


def _average_volume_specs(frame: int) -> dict[str, Mean]:
    return {f"avg_volume_{frame}": Mean("volume", frame)}


def _with_relative_volume(df: DataFrame, frame: int) -> DataFrame:
    return df.withColumn(
        f"volume_ratio_{frame}", F.try_divide("volume", f"avg_volume_{frame}")
    )
