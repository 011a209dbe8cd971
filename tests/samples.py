"""Builders for small test datasets. All tickers, prices and corrupted text are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from barmart import tables
from barmart.tables import Table

NAN = float("nan")
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}


def day(day_number: int) -> date:
    """Return the date for a day number, where day 1 is 2024-01-01."""
    return date(2023, 12, 31) + timedelta(days=day_number)


def hour(offset: float) -> datetime:
    """Return the timestamp ``offset`` hours after 2026-01-01 00:00 UTC."""
    return datetime(2026, 1, 1, tzinfo=UTC) + timedelta(hours=offset)


def make_flat_ohlcv(close: float | None, volume: int | None = 100) -> tuple:
    """Build an OHLCV tuple with all four prices equal to ``close``."""
    return close, close, close, close, volume


def make_candle(
    candle_id: int,
    ticker: str | None,
    day_number: int,
    close: float | None,
    at: float = 0,
) -> tuple:
    """Build a candle row with load ID 1."""
    return (
        candle_id,
        1,
        ticker,
        f"{day(day_number)} 00:00:00",
        *make_flat_ohlcv(close),
        hour(at),
    )


def make_raw_bar(
    ticker: str | None,
    day_number: int,
    close: float | None,
    at: float = 0,
    source: str = "main",
):
    return source, ticker, day(day_number), *make_flat_ohlcv(close), hour(at)


def make_instrument(instrument_id: int, ticker: str) -> tuple:
    return instrument_id, ticker, "MAIN", "RUB", hour(-100)


def make_load_request(
    load_id: int,
    tickers: str | None,
    start: date | None = None,
    end: date | None = None,
) -> tuple:
    return load_id, hour(0), tickers, start, end


def make_staged_bars(
    instrument_id: int, closes: Iterable[float | None], first_day: int = 1
) -> list[tuple]:
    """Build one staged bar per closing price, on consecutive days."""
    return [
        (instrument_id, day(day_number), *make_flat_ohlcv(close))
        for day_number, close in enumerate(closes, first_day)
    ]


def make_arrow_table(table: Table, rows: Sequence[tuple]) -> pa.Table:
    schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in table.columns.items()]
    )
    return pa.Table.from_pylist(
        [dict(zip(table.columns, row, strict=True)) for row in rows], schema
    )


def make_dataframe(
    spark: SparkSession, table: Table, rows: Sequence[tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows))


def write_tables(folder: Path, rows_by_table: Mapping[Table, Sequence[tuple]]) -> str:
    for table, rows in rows_by_table.items():
        pq.write_table(make_arrow_table(table, rows), folder / f"{table.name}.parquet")
    return str(folder)


def make_edge_case_tables() -> dict[Table, list[tuple]]:
    """Build all input tables with many ties, nulls, zeros and unusual strings, respecting key constraints."""
    rng = random.Random(7)
    tickers = [
        "ZORVA",
        "AAA",
        "aaa",
        " AAA",
        "AAA\u00a0",
        "ALL",
        "ЯНД",
        "янд",
        "\t",
        "",
        "  ",
        "Ａ",
        "𝐀",
    ]

    def sample_ohlcv() -> tuple:
        prices = rng.choices(
            [None, 0.0, -4.0, 50.0, 100.0, 102.0, 105.0], [1, 1, 1, 2, 9, 5, 2], k=4
        )
        return *prices, rng.choice([None, 0, -10, 10, 10, 10, 60, 2**40])

    def sample_dates(count: int) -> list[date]:
        return [
            day(day_number)
            for day_number in rng.sample([-400, -399, *range(-20, 40)], count)
        ]

    instrument_ids = [3, -2, 2**40, 11, 5, 8, 9]
    instruments = [
        (
            instrument_id,
            ticker,
            rng.choice(["MAIN", "main"]),
            rng.choice(["RUB", "USD"]),
            hour(-instrument_id % 9),
        )
        for instrument_id, ticker in zip(
            instrument_ids,
            ["ZORVA", "AAA", "ALL", "  ", "𝐀", "Ａ", "IDLE"],
            strict=True,
        )
    ]
    # IDs 4 and 2**40 + 1 have no matching instrument, and instrument 9 has no bars.
    bar_counts = {3: 60, -2: 55, 2**40: 58, 11: 1, 5: 40, 4: 50, 2**40 + 1: 3}
    staged_bars = [
        (instrument_id, trade_date, *sample_ohlcv())
        for instrument_id, count in bar_counts.items()
        for trade_date in sample_dates(count)
    ]
    staged_bars += make_staged_bars(8, [None, *[0.1] * 30, None, *[0.1] * 4, 0.0, 0.0])

    raw_bars = [
        (
            source,
            ticker,
            trade_date,
            *rng.choice([sample_ohlcv(), make_flat_ohlcv(100.0)]),
            hour(rng.choice([0, 1, 30])),
        )
        for source in ("main", "manual", "mirror")
        for ticker in tickers
        for trade_date in sample_dates(15)
    ]
    ticker_lists = [
        None,
        "aaa, AAA ,\tall",
        " , ",
        "",
        "янд,NEW,\u00a0zorva",
        "AAA",
        "UNKNOWN",
        "ZORVA,AAA",
        "NEW",
    ]
    date_ranges = [(None, None), (day(-5), day(20)), (day(9), day(1))]
    requests = [
        (load_id, hour(23), ticker_list, *date_ranges[load_id % 7 % 3])
        for load_id, ticker_list in enumerate(ticker_lists)
    ]
    requests.append(
        (9, datetime(2024, 1, 10, 23, tzinfo=UTC), "ZORVA,AAA,NEW", None, None)
    )

    date_suffixes = [" 00:00:00", "T23:59:59+09:00", "", "x"]
    candles = [
        (
            candle_id,
            rng.randrange(11),
            rng.choice([*tickers, None, "NEW", *["ZORVA", "AAA"] * 8]),
            f"{sample_dates(1)[0]}{rng.choice(date_suffixes)}",
            *rng.choice(
                [
                    sample_ohlcv(),
                    make_flat_ohlcv(100.0),
                    make_flat_ohlcv(100.0),
                    make_flat_ohlcv(NAN),
                    make_flat_ohlcv(None),
                ]
            ),
            hour(rng.choice([0, 0.5, 1, 23.99, 24, 30])),
        )
        for candle_id in range(900)
    ]
    invalid_dates = [
        None,
        "",
        "n/a",
        "2023-02-29",
        "2024-1-5 00:00",
        " 2024-01-05",
        "0000-01-01",
        "2024-01",
    ]
    candles += [
        (1000 + n, 7, "ZORVA", begin, *make_flat_ohlcv(1.0), hour(2))
        for n, begin in enumerate(invalid_dates)
    ]
    candles += rng.choices(candles, k=100)

    bodies = [
        '[{"begin": "2024-01-02", "open": 1, "high": 2.5, "low": 1e-1, "close": 2, "volume": 5000000000}]',
        '[\n{"volume": 1.5, "close": "7", "Open": 3, "begin": 20240102, "x": {"low": 1}},\n{}, {}\n]',
        '[{"begin": "2024-02-30", "volume": 9223372036854775808, "high": true, "low": [1], "open": null}]',
        *[
            "[]",
            "",
            None,
            "null",
            "[1]",
            "[{}, null]",
            "[{}] x",
            '[{"open": 1',
            '{"error": 1}',
            "<html>",
        ],
    ]
    responses = [
        (response_id, rng.choice(tickers), hour(0), body)
        for response_id, body in enumerate(bodies)
    ]
    header = "ticker,begin,open,high,low,close,volume"
    lines = [
        f"\ufeff{header}",
        *["AAA,2024-01-02 00:00:00,1,2.5,.5,-2,10"] * 2,
        '"A,""B""","2024-01-03","1","",NaN,1e2,"-7"',
        " a ,nonsense,,,,,9223372036854775807",
        *[",,,,,,", "", " ", header],
        *["A,2024-01-02,1,2", "A,2024-01-02,1,1,1,1,1,1", '"A,2024-01-02,1,1,1,1,1'],
        *(
            f"A,2024-01-02,{price},1,1,1,1"
            for price in ['"1,5"', "n/a", "Inf", "1d", " 1"]
        ),
        *(
            f"A,2024-01-02,1,1,1,1,{volume}"
            for volume in ["1.5", "NaN", "9223372036854775808"]
        ),
    ]
    return {
        tables.CANDLES: candles,
        tables.LOAD_REQUESTS: requests,
        tables.CANDLE_RESPONSES: responses + responses[:5],
        tables.CANDLE_CSV_LINES: [
            (1, line_no, text) for line_no, text in enumerate(lines, 1)
        ],
        tables.RAW_BARS: raw_bars,
        tables.INSTRUMENTS: instruments,
        tables.STAGED_BARS: staged_bars,
    }
