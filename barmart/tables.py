"""Schemas and keys for the landing tables and the warehouse layers."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema and the constraints enforced on every write.

    `key` is the primary key (unique and non-null), each column in `unique` has its own unique constraint, and
    every row must reference a row in `parent`, using the parent's key columns as a foreign key.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    parent: Table | None = None

    @classmethod
    def like(cls, name: str, df: DataFrame) -> Table:
        """Define an unconstrained table with the schema of `df`, as used for reports and exports."""
        return cls(name, dict(df.dtypes))

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    @property
    def required(self) -> list[str]:
        return [
            name for name in self.columns if name in self.key or name in self.not_null
        ]

    @property
    def is_daily(self) -> bool:
        return "trade_date" in self.key

    @property
    def history_key(self) -> list[str]:
        """The key columns that identify one time series in a daily table."""
        return [name for name in self.key if name != "trade_date"]

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns from `df` in schema order and cast them to the declared types."""
        return df.selectExpr(
            *(f"CAST(`{name}` AS {dtype})" for name, dtype in self.columns.items())
        )


PRICE_COLUMNS = ("open", "high", "low", "close")
VALUES = (*PRICE_COLUMNS, "volume")
METRIC_COLUMNS = (
    "return",
    "log_return",
    "volatility_20",
    "volatility_50",
    "cumulative_return",
    "ma_20",
    "ma_50",
    "avg_volume_20",
    "volume_ratio_20",
    "rolling_max_close",
    "drawdown",
)
BAR_KEY = ("instrument_id", "trade_date")
TICKER_DATE_KEY = ("ticker", "trade_date")

_OHLCV_TYPES = {**dict.fromkeys(PRICE_COLUMNS, "double"), "volume": "bigint"}
_BAR_KEY_TYPES = {"instrument_id": "bigint", "trade_date": "date"}

LOAD_REQUESTS = Table(
    "load_requests",
    {
        "load_id": "bigint",
        "requested_at": "timestamp",
        "tickers": "string",
        "start_date": "date",
        "end_date": "date",
    },
    key=("load_id",),
    not_null=("requested_at",),
)
CANDLES = Table(
    "candles",
    {
        "candle_id": "bigint",
        "load_id": "bigint",
        "ticker": "string",
        "begin": "string",
        **_OHLCV_TYPES,
        "fetched_at": "timestamp",
    },
)
CANDLE_RESPONSES = Table(
    "candle_responses",
    {
        "response_id": "bigint",
        "ticker": "string",
        "fetched_at": "timestamp",
        "body": "string",
    },
)
CANDLE_CSV_LINES = Table(
    "candle_csv_lines",
    {"file_id": "bigint", "line_no": "bigint", "line_text": "string"},
)

RAW_BARS = Table(
    "raw_bars_daily",
    {
        "source": "string",
        "ticker": "string",
        "trade_date": "date",
        **_OHLCV_TYPES,
        "ingested_at": "timestamp",
    },
    key=("source", *TICKER_DATE_KEY),
    not_null=("ingested_at",),
)
INSTRUMENTS = Table(
    "stg_instruments",
    {
        "instrument_id": "bigint",
        "ticker": "string",
        "exchange": "string",
        "currency": "string",
        "created_at": "timestamp",
    },
    key=("instrument_id",),
    not_null=("ticker", "exchange", "currency", "created_at"),
    unique=("ticker",),
)
STAGED_BARS = Table(
    "stg_bars_daily",
    {**_BAR_KEY_TYPES, **_OHLCV_TYPES},
    key=BAR_KEY,
    parent=INSTRUMENTS,
)
ORPHAN_BARS = Table("stg_bars_quarantine", STAGED_BARS.columns, key=BAR_KEY)
MARKET_DATA = Table(
    "mart_market_data",
    {**STAGED_BARS.columns, "prev_close": "double"},
    key=BAR_KEY,
    parent=INSTRUMENTS,
)
MARKET_METRICS = Table(
    "mart_market_metrics",
    {**_BAR_KEY_TYPES, "close": "double", **dict.fromkeys(METRIC_COLUMNS, "double")},
    key=BAR_KEY,
    parent=INSTRUMENTS,
)

# In dependency order: parent tables come before the tables that reference them.
WAREHOUSE_TABLES = (RAW_BARS, INSTRUMENTS, STAGED_BARS, MARKET_DATA, MARKET_METRICS)
