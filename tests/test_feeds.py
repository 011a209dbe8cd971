"""Tests for loading CSV files and JSON responses, using hand-written cases. The malformed inputs are synthetic."""

import json
from datetime import date

from barmart.plans import feeds
from barmart.sources.landing import read_csv_lines
from barmart.tables import CANDLE_CSV_LINES, CANDLE_RESPONSES, RAW_BARS
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.samples import day, make_dataframe, hour, make_raw_bar

CSV_HEADER = "ticker,begin,open,high,low,close,volume"


def make_csv_line(ticker, day_number, close):
    return f"{ticker},{day(day_number)},{close},{close},{close},{close},100"


def make_response(response_id, ticker, closes, at=0):
    return (
        response_id,
        ticker,
        hour(at),
        json.dumps([{"begin": str(begin), "close": close} for begin, close in closes]),
    )


def test_loads_responses_atomically_without_date_or_ticker_filtering(spark, warehouse):
    responses = [
        make_response(
            1, "AAA", [("2009-12-30", 1), ("2010-01-04", 2), ("2031-01-01", 3)]
        ),
        make_response(2, "bbb", [(day(1), 4)]),
        make_response(3, "TIE", [(day(2), 0), (day(1), 5), (day(2), 6)]),
        make_response(4, "TIE", [(day(1), 7)]),
        make_response(5, "TIE", [(day(1), 8)], at=-1),
        make_response(6, "HALF", [(day(1), 9), ("soon", 9)]),
        (7, "CUT", hour(0), '[{"begin": '),
    ]
    reports = feeds.load_responses(
        warehouse, make_dataframe(spark, CANDLE_RESPONSES, responses * 2)
    )
    assert collect_sorted_rows(
        warehouse.read(RAW_BARS), "ticker", "trade_date", "close"
    ) == [
        ("AAA", date(2009, 12, 30), 1.0),
        ("AAA", date(2010, 1, 4), 2.0),
        ("AAA", date(2031, 1, 1), 3.0),
        ("TIE", day(1), 7.0),
        ("TIE", day(2), 6.0),
        ("bbb", day(1), 4.0),
    ]
    assert collect_sorted_rows(
        reports["report_load_outcomes"].filter("status = 'rolled_back'"), "load_id"
    ) == [(6,), (7,)]


def test_quarantines_bad_lines_and_rolls_back_file_only_on_invalid_date(
    spark, warehouse
):
    files = {
        1: [
            CSV_HEADER,
            make_csv_line("A", 1, 1),
            make_csv_line("A", 2, 2),
            "",
            make_csv_line("A", 2, 3),
            make_csv_line("", 1, 4),
            CSV_HEADER,
        ],
        2: [CSV_HEADER, make_csv_line("A", 1, ""), make_csv_line(" a", -9000, 5)],
        3: [CSV_HEADER, make_csv_line("A", 2, 6), "A,2024-02-30,1,1,1,1,1"],
    }
    lines = [
        (file_id, line_no, text)
        for file_id, texts in files.items()
        for line_no, text in enumerate(texts, 1)
    ]
    with warehouse.transaction() as txn:
        txn.replace(
            RAW_BARS,
            make_dataframe(
                spark,
                RAW_BARS,
                [make_raw_bar("A", 1, 9.0, at=99), make_raw_bar("OLD", 1, 9.0)],
            ),
        )
    expected = [
        make_raw_bar("A", 1, None, 1),
        make_raw_bar("A", 2, 3.0, 1),
        make_raw_bar(" a", -9000, 5.0, 1),
        make_raw_bar("OLD", 1, 9.0),
    ]

    reports = feeds.load_csv_lines(
        warehouse, make_dataframe(spark, CANDLE_CSV_LINES, lines), hour(1)
    )
    outcomes = collect_sorted_rows(
        reports["report_load_outcomes"], "load_id", "status", "affected_rows"
    )
    assert outcomes == [(1, "applied", 3), (2, "applied", 2), (3, "rolled_back", 0)]
    assert collect_sorted_rows(
        reports["report_load_counts"], "ticker", "fetched_rows"
    ) == [(" a", 1), ("A", 6)]
    for rerun_lines in (lines, []):
        feeds.load_csv_lines(
            warehouse, make_dataframe(spark, CANDLE_CSV_LINES, rerun_lines), hour(1)
        )
        assert_same_rows(
            warehouse.read(RAW_BARS), make_dataframe(spark, RAW_BARS, expected)
        )
        assert collect_sorted_rows(
            warehouse.read(feeds.FEED_QUARANTINE), "load_id", "reason", "text"
        ) == [
            ("1", "malformed", CSV_HEADER),
            ("1", "no_ticker", make_csv_line("", 1, 4)),
            ("3", "bad_date", files[3][2]),
        ]


def test_preserves_line_order_across_file_splits(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    lines = [CSV_HEADER, *(make_csv_line("A", 1, close) for close in range(300))]
    (tmp_path / "feed.csv").write_text("\n".join(lines))
    line_numbers, actual_lines = zip(
        *collect_sorted_rows(
            read_csv_lines(spark, str(tmp_path)), "line_no", "line_text"
        ),
        strict=True,
    )
    assert (
        list(actual_lines) == lines
        and line_numbers[:3] == (1, 2, 3)
        and len(set(line_numbers)) == len(lines)
    )
