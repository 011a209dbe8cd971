"""Transformations that build the instrument table and prepare raw bars for the staging layer.

The instrument table grows with the data, so it has no broadcast hint. Spark broadcasts it while it is small
enough, and otherwise shuffles it by the key that the windows over bars already use.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barmart import defaults
from barmart.functions.tickers import is_non_blank
from barmart.functions.values import ohlcv_struct
from barmart.operators.ordering import with_global_row_number
from barmart.tables import BAR_KEY


def get_distinct_tickers(df: DataFrame) -> DataFrame:
    """Return the distinct non-blank tickers without normalizing them."""
    return df.filter(is_non_blank()).select("ticker").distinct()


def get_max_instrument_id(df: DataFrame) -> int:
    """Return the highest instrument id, or 0 if `df` is empty."""
    return df.agg(F.coalesce(F.max("instrument_id"), F.lit(0))).first()[0]


def find_new_tickers(df: DataFrame, instruments: DataFrame) -> DataFrame:
    return get_distinct_tickers(df).join(instruments, "ticker", "left_anti")


def build_instruments(
    tickers: DataFrame,
    max_existing_id: int,
    created_at: datetime,
    exchange: str = defaults.EXCHANGE,
    currency: str = defaults.CURRENCY,
) -> DataFrame:
    """Build instrument rows for distinct tickers, with sequential ids after `max_existing_id` in ticker order."""
    return with_global_row_number(tickers, ["ticker"], "position").select(
        (F.col("position") + max_existing_id).alias("instrument_id"),
        "ticker",
        F.lit(exchange).alias("exchange"),
        F.lit(currency).alias("currency"),
        F.lit(created_at).alias("created_at"),
    )


def with_is_new(df: DataFrame, previous_instruments: DataFrame) -> DataFrame:
    """Add `is_new`, which is true if the row's instrument is not in `previous_instruments`."""
    existing_df = previous_instruments.select(
        "instrument_id", F.lit(False).alias("is_new")
    )
    return df.join(existing_df, "instrument_id", "left").fillna({"is_new": True})


def list_instruments(instruments: DataFrame) -> DataFrame:
    return instruments.select("ticker", "exchange", "currency", "created_at").orderBy(
        "ticker"
    )


def with_instrument_id(df: DataFrame, instruments: DataFrame) -> DataFrame:
    """Replace `ticker` with `instrument_id`, dropping rows with unknown tickers."""
    return df.join(instruments.select("ticker", "instrument_id"), "ticker").drop(
        "ticker"
    )


def with_ticker(df: DataFrame, instruments: DataFrame) -> DataFrame:
    """Add `ticker`, dropping rows with unknown instruments."""
    return df.join(instruments.select("instrument_id", "ticker"), "instrument_id")


def filter_by_instruments(df: DataFrame, instruments: DataFrame) -> DataFrame:
    """Keep the rows whose instrument is in `instruments`."""
    return df.join(instruments, "instrument_id", "left_semi")


def source_precedence() -> Column:
    """Return the sort key for deduplicating raw rows: the latest `ingested_at` wins, then the greatest `source`."""
    return F.struct("ingested_at", "source")


def deduplicate_bars(raw: DataFrame, id_col: str = "ticker") -> DataFrame:
    """Return one bar per `id_col` and date, taking all OHLCV values from the highest-precedence raw row."""
    latest_values = F.max_by(ohlcv_struct(), source_precedence()).alias("winner")
    return (
        raw.groupBy(id_col, "trade_date")
        .agg(latest_values)
        .select(id_col, "trade_date", "winner.*")
    )


def find_changed_bars(
    raw: DataFrame,
    instruments: DataFrame,
    staged: DataFrame,
    keys_to_check: DataFrame | None = None,
) -> DataFrame:
    """Return the deduplicated raw bars that are new or differ from staging, keyed by instrument id and date.

    If `keys_to_check` is given, only its `(ticker, trade_date)` keys are considered. The keys and both layers
    share one shuffle by instrument, which also co-locates each instrument's rows for the write.
    """
    incoming_df = raw.withColumns(
        {"is_raw": F.lit(True), "counts": F.lit(keys_to_check is None)}
    )
    if keys_to_check is not None:
        incoming_df = incoming_df.unionByName(
            keys_to_check.withColumn("counts", F.lit(True)), allowMissingColumns=True
        )
    resolved_df = with_instrument_id(incoming_df.filter(is_non_blank()), instruments)
    combined_df = resolved_df.unionByName(
        staged.withColumn("is_raw", F.lit(False)), allowMissingColumns=True
    )
    is_raw = F.col("is_raw")
    comparison_df = (
        combined_df.repartition("instrument_id")
        .groupBy(*BAR_KEY)
        .agg(
            F.max_by(ohlcv_struct(), F.when(is_raw, source_precedence())).alias(
                "winner"
            ),
            F.max(F.when(~is_raw, ohlcv_struct())).alias("staged"),
            F.bool_or("counts").alias("counts"),
        )
    )
    if keys_to_check is not None:
        comparison_df = comparison_df.filter("counts")
    return comparison_df.filter("winner IS NOT NULL AND NOT winner <=> staged").select(
        *BAR_KEY, "winner.*"
    )
