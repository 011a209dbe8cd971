"""Reference pandas implementations of the model inputs, used to verify results."""

import pandas as pd

KEY = ["instrument_id", "trade_date"]


def load_bars_with_returns(data_dir: str) -> pd.DataFrame:
    """Load staged bars sorted by key, adding `year`, `return` and `usable` (the return with outliers masked)."""
    bars = pd.read_parquet(f"{data_dir}/stg_bars_daily.parquet").sort_values(
        KEY, ignore_index=True
    )
    prev_close = bars.groupby("instrument_id")["close"].shift()
    bars["return"] = (bars["close"] - prev_close) / prev_close.where(prev_close != 0)
    bars["usable"] = bars["return"].where(bars["return"].abs() <= 0.5)
    bars["year"] = [f"{trade_date.year:04d}" for trade_date in bars["trade_date"]]
    return bars


def returns_by_instrument(data_dir: str, column: str) -> dict:
    bars = load_bars_with_returns(data_dir).dropna(subset=column)
    return {
        instrument_id: returns.to_numpy()
        for instrument_id, returns in bars.groupby("instrument_id")[column]
    }


def series_by_year(data_dir: str, min_returns: int = 100) -> dict[str, pd.DataFrame]:
    """Build a returns matrix for each year, with trade dates as rows and instruments as columns."""
    matrices = {}
    for year, bars in load_bars_with_returns(data_dir).groupby("year"):
        matrix = bars.pivot(
            index="trade_date", columns="instrument_id", values="usable"
        )
        matrix = matrix.loc[:, matrix.count() >= min_returns].fillna(0)
        matrices[year] = matrix.loc[:, matrix.nunique() > 1]
    return matrices
