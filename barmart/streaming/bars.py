"""Streaming jobs over raw and staged bars. Results match a batch run regardless of arrival order."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barmart import defaults
from barmart.functions import series
from barmart.operators import metrics, outlines, staging
from barmart.plans.marts import rebuild_marts_if_stale, refresh_marts
from barmart.plans.outlines import catch_up_outline
from barmart.plans.staging import register_instruments
from barmart.runtime import broadcast_if_small, is_small, materialize, run_concurrently
from barmart.sources.warehouse import Transaction, Warehouse
from barmart.streaming import sinks
from barmart.tables import (
    BAR_KEY,
    INSTRUMENTS,
    RAW_BARS,
    STAGED_BARS,
    TICKER_DATE_KEY,
    VALUES,
    WAREHOUSE_TABLES,
    Table,
)

_DRAWDOWN_COLUMNS = (
    "close",
    "first_close",
    "rolling_max_close",
    "drawdown",
    "cumulative_return",
)
LATEST_DRAWDOWN = Table(
    "latest_drawdown",
    {
        "instrument_id": "bigint",
        "bars": "bigint",
        "last_date": "date",
        **dict.fromkeys(_DRAWDOWN_COLUMNS, "double"),
    },
    key=("instrument_id",),
)
ALERT_CLOSES = Table(
    "alert_closes",
    {"instrument_id": "bigint", "trade_date": "date", "close": "double"},
    key=BAR_KEY,
)
ALERTS = Table(
    "extreme_move_alerts",
    {
        "ticker": "string",
        "trade_date": "date",
        **dict.fromkeys(("prev_close", "close", "return"), "double"),
    },
    key=TICKER_DATE_KEY,
)


def refresh_layers(
    raw_bars: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Incrementally load raw bars into staging and both marts, in one transaction per micro-batch.

    Rows are also upserted into the raw table, because late data must be deduplicated against earlier rows.
    """

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        rebuild_marts_if_stale(txn)
        latest_record = F.max(F.struct("ingested_at", *VALUES)).alias("newest")
        latest_bars = (
            batch.groupBy(*RAW_BARS.key)
            .agg(latest_record)
            .select(*RAW_BARS.key, "newest.*")
        )
        periods, *_ = run_concurrently(
            txn.spark,
            [
                partial(txn.periods_of, batch),
                partial(txn.merge, RAW_BARS, latest_bars, latest="ingested_at"),
                partial(register_instruments, txn, batch),
            ],
        )
        keys = materialize(batch.select(*TICKER_DATE_KEY).distinct())
        candidates = txn.read(RAW_BARS, periods)
        if is_small(keys):
            candidates = candidates.join(
                F.broadcast(keys), list(TICKER_DATE_KEY), "left_semi"
            )
        pending = staging.find_changed_bars(
            candidates, txn.read(INSTRUMENTS), txn.read(STAGED_BARS, periods), keys
        )
        changed_bars = materialize(pending)
        txn.merge(STAGED_BARS, changed_bars)
        refresh_marts(txn, changed_bars)

    return sinks.apply_batches(
        raw_bars, warehouse, "mart_refresh", WAREHOUSE_TABLES, process_batch, interval
    )


def track_drawdown(
    bars: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain each instrument's current drawdown metrics in `latest_drawdown`. State is one row per instrument."""
    drawdowns = (
        bars.groupBy("instrument_id")
        .agg(
            F.count("*").alias("bars"),
            F.max("trade_date").alias("last_date"),
            F.max_by("close", "trade_date").alias("close"),
            F.min_by("close", "trade_date").alias("first_close"),
            F.max("close").alias("rolling_max_close"),
        )
        .withColumn("drawdown", series.pct_change("close", "rolling_max_close"))
        .withColumn("cumulative_return", series.pct_change("close", "first_close"))
    )
    return sinks.merge_batches(drawdowns, warehouse, LATEST_DRAWDOWN, interval)


def alert_extreme_moves(
    bars: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    threshold: float = defaults.EXTREME_MOVE,
) -> StreamingQuery:
    """Maintain `extreme_move_alerts` for registered instruments whose absolute return exceeds `threshold`.

    A bar affects its own return and that of the next bar. Both are recomputed when it arrives, and their alerts
    are inserted, updated or deleted. Only the batch's partitions are read; an adjacent bar in another partition
    is that partition's first or last bar, which is available from the outline (the per-partition summary).
    """

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        txn.merge(ALERT_CLOSES, batch.select(*ALERT_CLOSES.columns).distinct())
        boundary_closes = outlines.get_boundary_closes(
            catch_up_outline(txn, ALERT_CLOSES)
        )
        closes = txn.read(ALERT_CLOSES, txn.periods_of(batch)).unionByName(
            boundary_closes
        )
        returns = _compute_affected_returns(batch, closes)
        ticker_returns = materialize(
            staging.with_ticker(returns, txn.read(INSTRUMENTS))
        )
        is_extreme = F.coalesce(F.abs("return") > threshold, F.lit(False))
        txn.merge(
            ALERTS,
            ticker_returns.filter(is_extreme),
            delete=ticker_returns.filter(~is_extreme),
        )

    return sinks.apply_batches(
        bars, warehouse, ALERTS.name, [ALERT_CLOSES, ALERTS], process_batch, interval
    )


def _compute_affected_returns(incoming: DataFrame, closes: DataFrame) -> DataFrame:
    """Compute returns for each incoming bar and the bar after it. `closes` must include the adjacent bars.

    Only the nearest bar on either side of an instrument's incoming date range is needed. Map-side aggregation
    selects it, so the others are scanned but not shuffled.
    """
    date = F.col("trade_date")
    date_ranges = incoming.groupBy("instrument_id").agg(
        F.min(date).alias("first"), F.max(date).alias("last")
    )
    clamped_date = F.least(
        F.greatest(date, F.date_sub("first", 1)), F.date_add("last", 1)
    )
    nearest = (
        F.min_by(name, F.abs(F.datediff(date, clamped_date))).alias(name)
        for name in ("trade_date", "close")
    )
    nearby_closes = (
        incoming.select(*ALERT_CLOSES.columns, F.lit(True).alias("arrived"))
        .unionByName(closes.withColumn("arrived", F.lit(False)))
        .join(broadcast_if_small(date_ranges), "instrument_id")
        .groupBy("instrument_id", clamped_date)
        .agg(*nearest, F.max("arrived").alias("arrived"))
    )
    returns = metrics.with_returns(nearby_closes).withColumn(
        "follows_arrival", series.lag_bars("arrived")
    )
    return returns.filter("arrived OR follows_arrival").select(
        *BAR_KEY, "prev_close", "close", "return"
    )
