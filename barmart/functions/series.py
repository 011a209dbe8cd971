"""Window specs and formulas over an instrument's price history.

An instrument has at most one bar per day, so window partition size is bounded by the date range regardless
of table size. All windows share the same partitioning and ordering, so together they need only one shuffle
and one sort. Frames are row-based (bars, not days), and rows with null values count toward the frame size.
"""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

_ROUNDING_TOLERANCE = 1e-9


def instrument_window() -> WindowSpec:
    return Window.partitionBy("instrument_id").orderBy("trade_date")


def expanding_window() -> WindowSpec:
    """Return a window from the instrument's first bar through the current one."""
    return instrument_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def rolling_window(n_bars: int) -> WindowSpec:
    """Return a window over the last `n_bars` bars, including the current one (fewer at the start of a series)."""
    return instrument_window().rowsBetween(1 - n_bars, Window.currentRow)


def lag_bars(value: Column | str, n_bars: int = 1) -> Column:
    return F.lag(value, n_bars).over(instrument_window())


def lead_bars(value: Column | str, n_bars: int = 1) -> Column:
    return F.lead(value, n_bars).over(instrument_window())


def simple_return(close: str = "close", prev_close: str = "prev_close") -> Column:
    """Return `(close - prev_close) / prev_close`. Unlike ratio minus one, 100 to 102 gives exactly 0.02."""
    return F.try_divide(F.col(close) - F.col(prev_close), prev_close)


def log_ratio(value: Column | str, base: Column | str) -> Column:
    """Return `ln(value / base)`, or null if the ratio is undefined or not positive."""
    return F.ln(F.try_divide(value, base))


def pct_change(value: Column | str, base: Column | str) -> Column:
    """Return `value / base - 1`, or null if an operand is null or the base is zero."""
    return F.try_divide(value, base) - 1


def is_above(fast: str, slow: str) -> Column:
    """Check whether `fast` exceeds `slow` beyond rounding error, so a flat price is never above its own mean."""
    return F.col(fast) - F.col(slow) > _ROUNDING_TOLERANCE * F.abs(slow)
