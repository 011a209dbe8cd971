"""Transform landed candles into raw-table rows: reshaping, request filtering, load outcomes and deduplication.

The input may be skewed towards one ticker, load or redelivered candle, so aggregates here combine map-side.
A `Selection` filter is pushed down to the scan. A requests table is broadcast if its measured size is small;
otherwise the candles are salted or deduplicated by load, ticker and date before the join. Loading only
needs the requests that exclude at least one candle, which is a much smaller set.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barmart import defaults
from barmart.functions.dates import parse_trade_date, to_utc_date
from barmart.functions.tickers import parse_ticker_list
from barmart.functions.values import ohlcv_struct, nan_as_null
from barmart.operators.joins import salted_left_join
from barmart.runtime import broadcast_if_small, is_small
from barmart.tables import RAW_BARS, TICKER_DATE_KEY, VALUES

_LOAD_TICKER_KEY = ["load_id", "ticker"]
_LANDED_COUNT_COLUMNS = ["landed_rows", "undatable_rows", "wanted_rows"]
# Candles whose ids differ only in this many low bits are aggregated into one row, which bounds the row size.
_RUN_BITS = 12
# Delivery count at which a ticker is treated as skewed. Caps the deliveries of one ticker sent to a single task.
_TICKER_SKEW_THRESHOLD = 100_000


@dataclass(frozen=True)
class Selection:
    """A ticker list and inclusive date range applied to every load."""

    tickers: tuple[str, ...]
    start: date
    end: date

    @classmethod
    def typed(
        cls,
        tickers: str | None = None,
        start: date | None = None,
        end: date | None = None,
    ) -> Selection:
        """Parse comma-separated tickers. Omitted values use the default ticker, default start date and today (UTC)."""
        entries = (defaults.TICKER if tickers is None else tickers).upper().split(",")
        unique_tickers = tuple(dict.fromkeys(filter(None, map(str.strip, entries))))
        if not unique_tickers:
            raise ValueError("The ticker list is empty")
        return cls(
            unique_tickers,
            start or defaults.START_DATE,
            end or datetime.now(UTC).date(),
        )

    def holds(self) -> Column:
        """Return the filter for candles with a `trade_date`. Date bounds use `begin` to allow predicate pushdown."""
        begin = F.col("begin")
        end_date = self.end.isoformat()
        in_date_range = (begin >= self.start.isoformat()) & (
            (begin < end_date) | begin.startswith(end_date)
        )
        return (
            F.col("ticker").isin(*self.tickers)
            & in_date_range
            & F.isnotnull("trade_date")
        )


# Either a table with one request per load, or a single selection shared by all loads.
Requests = DataFrame | Selection


def with_trade_date(candles: DataFrame) -> DataFrame:
    """Add `trade_date` (null if `begin` is not a valid date) and replace NaN prices with null."""
    return candles.withColumns(
        {"trade_date": parse_trade_date("begin"), **nan_as_null()}
    )


def key_rejection_reason() -> Column:
    """Return the rejection reason for a candle with a null ticker or trade date; null if the key is valid."""
    return F.when(F.isnull("ticker"), "no_ticker").when(
        F.isnull("trade_date"), "bad_date"
    )


def filter_valid_keys(candles: DataFrame) -> DataFrame:
    """Add `trade_date` and keep the candles with a non-null ticker and date."""
    return with_trade_date(candles).filter(
        F.isnotnull("ticker") & F.isnotnull("trade_date")
    )


def with_raw_defaults(candles: DataFrame, source: str = defaults.SOURCE) -> DataFrame:
    """Add the raw table's `source` and `ingested_at` columns to parsed candles."""
    return candles.withColumns(
        {"source": F.lit(source), "ingested_at": F.col("fetched_at")}
    )


def to_raw_rows(candles: DataFrame, source: str = defaults.SOURCE) -> DataFrame:
    """Convert each distinct candle to the raw table schema, with any rejection reason in `problem`."""
    raw_rows = with_raw_defaults(with_trade_date(candles), source).select(
        "candle_id", *RAW_BARS.columns
    )
    return raw_rows.distinct().withColumn("problem", key_rejection_reason())


def explode_requests(requests: DataFrame) -> DataFrame:
    """Return one row per request and ticker, filling missing date bounds with defaults."""
    return requests.select(
        "load_id",
        F.explode(parse_ticker_list("tickers")).alias("ticker"),
        F.coalesce("start_date", F.lit(defaults.START_DATE)).alias("start_date"),
        F.coalesce("end_date", to_utc_date("requested_at")).alias("end_date"),
    )


def filter_requested(parsed_candles: DataFrame, requests: Requests) -> DataFrame:
    """Keep the candles whose ticker and date match their load's request."""
    if isinstance(requests, Selection):
        return parsed_candles.filter(requests.holds())
    return (
        _with_request_bounds(parsed_candles, requests, "candle_id")
        .filter(_is_within_request_bounds())
        .drop("start_date", "end_date")
    )


def filter_accepted(
    candles: DataFrame, requests: Requests, landed_counts: DataFrame
) -> DataFrame:
    """Keep the requested candles from loads with no invalid dates. Superseded duplicates may be dropped early.

    `landed_counts` is the output of `count_landed_candles`. It identifies the loads to reject and the tickers for
    which a load fetched unrequested candles. Only those tickers are looked up in the requests.
    """
    rejected = landed_counts.filter("undatable_rows > 0").select("load_id").distinct()
    if isinstance(requests, Selection):
        return (
            with_trade_date(candles)
            .filter(requests.holds())
            .join(broadcast_if_small(rejected), "load_id", "left_anti")
        )
    keys_to_check = landed_counts.filter("wanted_rows < landed_rows").select(
        *_LOAD_TICKER_KEY, F.lit(True).alias("is_doubtful")
    )
    bounds = keys_to_check.join(explode_requests(requests), _LOAD_TICKER_KEY, "left")
    candles = with_trade_date(candles).dropna(subset=_LOAD_TICKER_KEY)
    # Every rejected load appears in `keys_to_check`, so one size check covers both broadcasts.
    if is_small(keys_to_check):
        bounds = F.broadcast(bounds)
        rejected = F.broadcast(rejected)
    else:
        candles = _deduplicate_by_key(
            candles, [*_LOAD_TICKER_KEY, "trade_date"], ["candle_id"]
        )
        rejected = broadcast_if_small(rejected)
    return (
        candles.join(rejected, "load_id", "left_anti")
        .join(bounds, _LOAD_TICKER_KEY, "left")
        .filter(F.isnull("is_doubtful") | _is_within_request_bounds())
        .drop("is_doubtful", "start_date", "end_date")
    )


def repartition_by_ticker(
    candles: DataFrame,
    landed_counts: DataFrame,
    crowded_from: int = _TICKER_SKEW_THRESHOLD,
) -> DataFrame:
    """Repartition parsed candles by ticker, so deduplication, validation and writing need no further shuffle.

    Skewed tickers (at least `crowded_from` deliveries) are first deduplicated map-side to one candle per day.
    """
    candles = candles.select(*TICKER_DATE_KEY, "fetched_at", "candle_id", *VALUES)
    totals = landed_counts.groupBy("ticker").agg(
        F.sum("deliveries").alias("deliveries")
    )
    skewed = broadcast_if_small(
        totals.filter(F.col("deliveries") >= crowded_from).select("ticker")
    )
    if not skewed.isEmpty():
        deduplicated = _deduplicate_by_key(
            candles.join(skewed, "ticker", "left_semi"), TICKER_DATE_KEY, ["candle_id"]
        )
        candles = candles.join(skewed, "ticker", "left_anti").unionByName(deduplicated)
    return candles.repartition("ticker")


def get_latest_candles(
    candles: DataFrame,
    source: str = defaults.SOURCE,
    ties: Sequence[str] = ("candle_id",),
) -> DataFrame:
    """Return the latest fetched candle per ticker and trade date as a raw row, breaking ties by the highest `ties`."""
    return with_raw_defaults(
        _deduplicate_by_key(candles, TICKER_DATE_KEY, ties), source
    ).select(*RAW_BARS.columns, *ties)


def with_upsert_action(batch: DataFrame, raw: DataFrame) -> DataFrame:
    """Add each `batch` row's upsert action against `raw` (insert, update, unchanged) and the existing values."""
    key = list(RAW_BARS.key)
    old = F.col("old")
    action = (
        F.when(old.isNull(), "insert")
        .when(old == ohlcv_struct(), "unchanged")
        .otherwise("update")
    )
    return (
        batch.join(raw.select(*key, ohlcv_struct().alias("old")), key, "left")
        .withColumns(
            {"action": action, "old_close": old["close"], "old_volume": old["volume"]}
        )
        .drop("old")
    )


def count_landed_candles(candles: DataFrame, requests: Requests) -> DataFrame:
    """Count deliveries and distinct landed, invalid-date and requested candles per load and ticker.

    Candles are pre-aggregated by id range before the join, which keeps joining a large requests table cheap.
    """
    has_valid_date = F.isnotnull("trade_date")
    id_bucket = F.shiftright("candle_id", _RUN_BITS)
    invalid_begin = F.when(~has_valid_date, F.substring("begin", 1, 10))
    # Pack the trade date and the low bits of the candle id into one integer.
    epoch_day = F.zeroifnull(F.unix_date("trade_date")).cast("bigint")
    packed_key = F.shiftleft(epoch_day, _RUN_BITS) + F.zeroifnull(
        F.pmod("candle_id", F.lit(2**_RUN_BITS))
    )
    bucketed = (
        with_trade_date(candles)
        .groupBy(
            *_LOAD_TICKER_KEY,
            id_bucket.alias("run"),
            has_valid_date.alias("is_dated"),
            invalid_begin.alias("bad_begin"),
        )
        .agg(F.collect_set(packed_key).alias("codes"), F.count("*").alias("deliveries"))
    )
    unpacked_date = F.date_from_unix_date(F.shiftright("code", _RUN_BITS).cast("int"))
    return (
        _with_request_bounds(bucketed, requests, "run")
        .select("*", F.posexplode("codes").alias("position", "code"))
        .withColumn("trade_date", F.when(F.col("is_dated"), unpacked_date))
        .groupBy(*_LOAD_TICKER_KEY)
        .agg(
            F.sum(F.when(F.col("position") == 0, F.col("deliveries"))).alias(
                "deliveries"
            ),
            F.count("*").alias("landed_rows"),
            F.count_if(F.isnull("trade_date")).alias("undatable_rows"),
            F.count_if(_is_requested(requests)).alias("wanted_rows"),
        )
    )


def summarize_fetch_counts(landed_counts: DataFrame, requests: Requests) -> DataFrame:
    """Return the candle count per requested ticker, including zeros, from `count_landed_candles` output.

    With a requests table, counts are reported per load, along with each load's total.
    """
    fetched_rows = F.coalesce("landed_rows", F.lit(0))
    if isinstance(requests, Selection):
        tickers = landed_counts.sparkSession.range(1).select(
            F.explode(F.lit(list(requests.tickers))).alias("ticker")
        )
        totals = landed_counts.groupBy("ticker").agg(
            F.sum("landed_rows").alias("landed_rows")
        )
        return tickers.join(totals, "ticker", "left").select(
            "ticker", fetched_rows.alias("fetched_rows")
        )
    return (
        explode_requests(requests)
        .join(landed_counts, _LOAD_TICKER_KEY, "left")
        .select(
            *_LOAD_TICKER_KEY,
            fetched_rows.alias("fetched_rows"),
            F.sum(fetched_rows).over(Window.partitionBy("load_id")).alias("load_rows"),
        )
    )


def summarize_load_outcomes(landed_counts: DataFrame, requests: Requests) -> DataFrame:
    """Derive each load's status (no_tickers, rolled_back, no_data, applied) and counts from `count_landed_candles`."""
    loads = landed_counts.groupBy("load_id").agg(
        *(F.sum(name).alias(name) for name in _LANDED_COUNT_COLUMNS)
    )
    if isinstance(requests, Selection):
        loads = loads.withColumn("listed", F.lit(len(requests.tickers)))
    else:
        ticker_counts = requests.select(
            "load_id", F.size(parse_ticker_list("tickers")).alias("listed")
        )
        loads = ticker_counts.join(loads, "load_id", "left").fillna(
            0, _LANDED_COUNT_COLUMNS
        )
    status = (
        F.when(F.col("listed") == 0, "no_tickers")
        .when(F.col("undatable_rows") > 0, "rolled_back")
        .when(F.col("wanted_rows") == 0, "no_data")
        .otherwise("applied")
    )
    affected_rows = (
        F.when(status == "applied", F.col("wanted_rows"))
        .otherwise(0)
        .alias("affected_rows")
    )
    return loads.select(
        "load_id",
        status.alias("status"),
        "landed_rows",
        "undatable_rows",
        affected_rows,
    )


def combine_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union all feeds as bars tagged with their feed name, dropping invalid dates. Duplicates are kept."""
    batches = (
        with_trade_date(candles).select(
            F.lit(name).alias("feed"), *TICKER_DATE_KEY, *VALUES
        )
        for name, candles in feeds.items()
    )
    return reduce(DataFrame.unionByName, batches).filter(F.isnotnull("trade_date"))


def _deduplicate_by_key(
    candles: DataFrame, key: Sequence[str], ties: Sequence[str]
) -> DataFrame:
    latest = F.max(F.struct("fetched_at", *ties, *VALUES)).alias("best")
    return candles.groupBy(*key).agg(latest).select(*key, "best.*")


def _with_request_bounds(df: DataFrame, requests: Requests, salt_by: str) -> DataFrame:
    if isinstance(requests, Selection):
        return df
    bounds = explode_requests(requests)
    if is_small(bounds):
        return df.join(F.broadcast(bounds), _LOAD_TICKER_KEY, "left")
    return salted_left_join(df, bounds, _LOAD_TICKER_KEY, salt_by)


def _is_requested(requests: Requests) -> Column:
    if isinstance(requests, Selection):
        return F.col("ticker").isin(*requests.tickers) & F.col("trade_date").between(
            requests.start, requests.end
        )
    return _is_within_request_bounds()


def _is_within_request_bounds() -> Column:
    return F.col("trade_date").between(F.col("start_date"), F.col("end_date"))
