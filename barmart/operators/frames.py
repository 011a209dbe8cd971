"""Rolling means and standard deviations per instrument.

Spark recomputes a sliding window aggregate for every row, so a 50-bar window costs 50 updates per row. This module
slides only a 5-bar chunk and builds longer windows by pooling the partial aggregates at lags 0, 5, 10, ...
(Chan, Golub and LeVeque, 1979). Values are never subtracted from a running total, so an extreme outlier leaves
no floating-point error behind once it exits the window.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barmart.functions import series

_BARS_PER_CHUNK = 5


@dataclass(frozen=True)
class Mean:
    """Rolling mean of the non-null values of `column` over the last `bars` bars; null if there are none."""

    column: str
    bars: int

    # The SQL aggregate for computing the statistic directly, and the per-chunk aggregates for pooling it.
    function = "avg"
    piece_functions = ("count", "sum")

    def pooled_mean(self) -> Column:
        return F.expr(f"try_divide({self._total('{sum}')}, {self._total('{count}')})")

    def pooled(self, mean_col: str) -> Column:
        """Return the pooled statistic, where `mean_col` names the column holding the window's pooled mean."""
        return F.col(mean_col)

    def _total(self, template: str, **columns: str) -> str:
        """Build SQL summing `template` over the window's chunks. Placeholders name chunk aggregates or `columns`."""
        chunks = (
            {
                function: f"piece_{offset}.`{function}_{self.column}`"
                for function in self.piece_functions
            }
            for offset in range(0, self.bars, _BARS_PER_CHUNK)
        )
        return " + ".join(template.format(**chunk, **columns) for chunk in chunks)


class RollingStddev(Mean):
    """Rolling population standard deviation of the non-null values; null if there are none, 0 for a single value."""

    function = "stddev_pop"
    piece_functions = ("count", "sum", "avg", "var_pop")

    def pooled(self, mean_col: str) -> Column:
        sum_of_squares = self._total(
            "{count} * ({var_pop} + ({avg} - `{mean}`) * ({avg} - `{mean}`))",
            mean=mean_col,
        )
        return F.expr(f"sqrt(try_divide({sum_of_squares}, {self._total('{count}')}))")


def with_rolling_stats(df: DataFrame, statistics: Mapping[str, Mean]) -> DataFrame:
    """Add a column for each named statistic. Request several in one call so they share chunk aggregates.

    Windows that are not a multiple of the chunk size fall back to Spark's built-in sliding aggregate.
    """
    pooled = {
        name: stat
        for name, stat in statistics.items()
        if stat.bars % _BARS_PER_CHUNK == 0
    }
    direct = {
        name: _aggregate(stat.function, stat.column).over(
            series.rolling_window(stat.bars)
        )
        for name, stat in statistics.items()
        if name not in pooled
    }
    df = df.withColumns(direct)
    return _with_pooled_stats(df, pooled) if pooled else df


def _with_pooled_stats(df: DataFrame, statistics: Mapping[str, Mean]) -> DataFrame:
    # Zero-fill empty chunks to avoid null checks. This keeps the generated code small enough for
    # the JVM to JIT-compile it instead of interpreting it.
    instrument_window = series.instrument_window()
    chunk_window = series.rolling_window(_BARS_PER_CHUNK)
    zero = F.lit(0.0)
    required = {
        (function, stat.column)
        for stat in statistics.values()
        for function in stat.piece_functions
    }
    aggregates = {
        f"{function}_{column}": _aggregate(function, column)
        for function, column in sorted(required)
    }
    chunk = F.struct(
        *(
            F.coalesce(agg.over(chunk_window), zero).alias(name)
            for name, agg in aggregates.items()
        )
    )
    empty_chunk = F.struct(*(zero.alias(name) for name in aggregates))
    lagged_chunks = {
        f"piece_{offset}": F.call_function(
            "lag", "piece_0", F.lit(offset), empty_chunk
        ).over(instrument_window)
        for offset in range(
            _BARS_PER_CHUNK,
            max(stat.bars for stat in statistics.values()),
            _BARS_PER_CHUNK,
        )
    }
    return (
        df.withColumn("piece_0", chunk)
        .withColumns(lagged_chunks)
        .withColumns({name: stat.pooled_mean() for name, stat in statistics.items()})
        .withColumns({name: stat.pooled(name) for name, stat in statistics.items()})
        .drop("piece_0", *lagged_chunks)
    )


def _aggregate(function: str, column: str) -> Column:
    return F.expr(f"{function}(double(`{column}`))")
