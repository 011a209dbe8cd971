"""End-to-end CLI tests, from landing files to printed reports. The malformed files are synthetic."""

import pytest

from barmart.cli import main
from barmart.plans.feeds import FEED_QUARANTINE
from barmart.tables import CANDLES, LOAD_REQUESTS, MARKET_METRICS, RAW_BARS
from tests.comparing import collect_sorted_rows
from tests.samples import (
    make_candle,
    day,
    make_dataframe,
    make_raw_bar,
    make_load_request,
    write_tables,
)

LANDING_CANDLES = [
    make_candle(1, "AAA", 1, 10.0),
    make_candle(2, "AAA", 2, 12.0),
    make_candle(3, "AAA", 3, 9.0),
    make_candle(4, "BBB", 2, None),
    make_candle(5, "ZORVA", 2, 7.0),
]


@pytest.fixture
def run(warehouse, capsys):
    def run_command(*args):
        main([*map(str, args), "--warehouse", warehouse.location])
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def landed(tmp_path):
    write_tables(
        tmp_path,
        {CANDLES: LANDING_CANDLES, LOAD_REQUESTS: [make_load_request(1, "bbb")]},
    )
    return tmp_path / "candles.parquet"


def test_rebuild_analyse_export_and_drop(run, landed, warehouse):
    filter_args = ["--tickers", " aaa, ,bbb", "--start", day(1), "--end", day(2)]
    assert "report_mart_summary" in run("rebuild", "--candles", landed, *filter_args)
    assert warehouse.read(MARKET_METRICS).count() == 3
    assert "Best daily returns" in run("analyse")
    assert "dashboard_totals" in run("export-dashboard", "--database", "default")
    assert warehouse.spark.table("default.dashboard_feed").count() == 3
    assert "0.2" in run("sql", "SELECT max(return) FROM dashboard_feed")
    assert "mart_market_metrics-" in run("drop-tables")
    assert RAW_BARS not in warehouse.snapshot()


def test_builds_layers_separately_with_request_table(run, landed, warehouse):
    run(
        "load-raw",
        "--candles",
        landed,
        "--requests",
        landed.with_name("load_requests.parquet"),
    )
    run("stage")
    run("build-marts")
    assert collect_sorted_rows(
        warehouse.read(MARKET_METRICS), "instrument_id", "close"
    ) == [(1, None)]
    assert "null_close" in run("check-raw")


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_loads_default_ticker_from_text_formats(
    spark, run, warehouse, tmp_path, file_format
):
    make_dataframe(spark, CANDLES, LANDING_CANDLES).write.save(
        str(tmp_path / "text"), file_format, header=True
    )
    run("load-raw", "--candles", tmp_path / "text", "--format", file_format)
    assert collect_sorted_rows(warehouse.read(RAW_BARS), "ticker", "close") == [
        ("ZORVA", 7.0)
    ]


def test_prints_preview_and_writes_full_reports(spark, run, tmp_path):
    tickers = [f"T{i:02d}" for i in range(30)]
    write_tables(
        tmp_path,
        {
            CANDLES: [
                make_candle(candle_id, ticker, 1, 1.0)
                for candle_id, ticker in enumerate(tickers)
            ]
        },
    )
    run(
        "rebuild",
        "--candles",
        tmp_path / "candles.parquet",
        "--tickers",
        ",".join(tickers),
    )
    for name, *command in (
        ("yearly_avg_return", "analyse"),
        ("raw_checks", "check-raw"),
        ("table_sql", "sql", "SELECT ticker FROM stg_instruments ORDER BY ticker"),
    ):
        assert "T29" not in run(*command, "--output", tmp_path / "out")
        assert set(tickers) <= {
            row.ticker
            for row in spark.read.parquet(str(tmp_path / "out" / name)).collect()
        }


def test_loads_feed_files_and_quarantines_malformed_records(run, warehouse, tmp_path):
    files = {
        "csv/day.csv": "\ufeffticker,begin,open,high,low,close,volume\r\nAAA,2024-01-01,1,1,1,2,5\r\nbroken\r\n",
        "json/A B+C/1.json": '[\n{"begin": "2009-01-05", "close": 3}\n]',
        "json/CCC/1.json": "<html>",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(parents=True)
        (tmp_path / name).write_text(text)
    assert "applied" in run("load-csv", tmp_path / "csv")
    assert "rolled_back" in run("load-responses", tmp_path / "json", "--format", "json")
    assert collect_sorted_rows(warehouse.read(RAW_BARS), "ticker", "close") == [
        ("A B+C", 3.0),
        ("AAA", 2.0),
    ]
    quarantined = collect_sorted_rows(
        warehouse.read(FEED_QUARANTINE), "reason", "position", "text"
    )
    assert quarantined == [("malformed", 3, "broken"), ("unreadable", 0, None)]


def test_stream_upserts_into_adopted_table(run, landed, warehouse, tmp_path):
    write_tables(tmp_path, {RAW_BARS: [make_raw_bar("OLD", 1, 1.0)]})
    run("adopt", RAW_BARS.name, tmp_path / "raw_bars_daily.parquet")
    run("stream", "raw-upsert", landed)
    assert warehouse.read(RAW_BARS).count() == len(LANDING_CANDLES) + 1


def test_rejects_empty_ticker_list(run, landed, warehouse):
    with pytest.raises(ValueError, match="ticker list is empty"):
        run("load", "--candles", landed, "--tickers", " , ")
    assert warehouse.snapshot().tables == []
