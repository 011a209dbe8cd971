"""Tests for decoders and parsing expressions against reference implementations. All corrupted text is synthetic."""

import json
import random
import re
from contextlib import suppress
from datetime import date

import pytest

from barmart import runtime
from barmart.functions.dates import parse_trade_date
from barmart.functions.tickers import parse_ticker_list
from barmart.queries import landing, landing_sql
from barmart.sources.decoding import decode_responses
from barmart.tables import CANDLE_CSV_LINES, CANDLE_RESPONSES, PRICE_COLUMNS
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql
from tests.samples import make_dataframe, hour, write_tables


def generate_corrupted_texts(originals, snippets, count=3000):
    """Generate distinct strings by applying up to two small random edits to the originals."""
    rng = random.Random(11)
    texts = set(originals)
    while len(texts) < count:
        text = rng.choice(originals)
        for _ in range(rng.randint(1, 2)):
            offset = rng.randint(0, len(text))
            text = (
                text[:offset]
                + rng.choice(["", *snippets])
                + text[offset + rng.randint(0, 2) :]
            )
        texts.add(text)
    return sorted(texts)


def decode_with_python(response_id, body):
    elements = None
    with suppress(ValueError):
        elements = json.loads(body, parse_constant=int)
    if not (
        isinstance(elements, list)
        and all(isinstance(element, dict) for element in elements)
    ):
        return [(response_id, 0, False, *[None] * 6)]
    field_types = {
        "begin": (str,),
        **dict.fromkeys(PRICE_COLUMNS, (int, float)),
        "volume": (int,),
    }

    def extract_fields(element):
        return (
            element[name] if type(element.get(name)) in field_types[name] else None
            for name in field_types
        )

    return [
        (response_id, position, True, *extract_fields(element))
        for position, element in enumerate(elements, 1)
    ]


def test_decoding_corrupted_responses_matches_python(spark):
    originals = [
        '[{"begin":"x","open":1.5,"volume":20},{"low":3,"low":4}]',
        '[{"close":{"high":[1]},"open":"NaN","low":"","high":2},{"volume":[1],"low":5}]',
        "[]",
    ]
    snippets = [
        *"[]{},:\"\\' \n\t.-0e",
        "null",
        "NaN",
        "],[",
        '"high":7,',
        "/**/",
        '{"volume":1}',
    ]
    bodies = generate_corrupted_texts(originals, snippets)
    responses = make_dataframe(
        spark,
        CANDLE_RESPONSES,
        [(n, "A", hour(0), body) for n, body in enumerate(bodies)],
    )
    columns = ("response_id", "position", "readable", "begin", *PRICE_COLUMNS, "volume")
    expected = [
        row
        for response_id, body in enumerate(bodies)
        for row in decode_with_python(response_id, body)
    ]
    mismatches = set(collect_sorted_rows(decode_responses(responses), *columns)) ^ set(
        expected
    )
    assert not mismatches, [(bodies[row[0]], row) for row in mismatches]


@pytest.mark.parametrize("broadcast_rows", [1, 2])
def test_deduplicates_responses(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(runtime, "BROADCAST_ROWS", broadcast_rows)
    body = '[{"volume":5},{"volume":5}]'
    rows = [
        (1, "A", hour(0), body),
        *[(2, "A", hour(0), body)] * 40,
        *[(3, "B", hour(1), None)] * 2,
    ]
    decoded = decode_responses(make_dataframe(spark, CANDLE_RESPONSES, rows))
    expected = [(1, 1, 5), (1, 2, 5), (2, 1, 5), (2, 2, 5), (3, 0, None)]
    assert (
        sorted(collect_sorted_rows(decoded, "response_id", "position", "volume"))
        == expected
    )


def test_decoding_corrupted_csv_lines_matches_reference_sql(spark, tmp_path):
    originals = ["AB,2024-01-02,1.5,2,-1,NaN,10", '"A,B","x","1",,"",2.,"7"']
    lines = generate_corrupted_texts(
        originals, [*",\"\\'# \t\r\n\0.-+e1я", '""', "\ufeff", "null"]
    )
    folder = write_tables(
        tmp_path, {CANDLE_CSV_LINES: [(n, 2, line) for n, line in enumerate(lines)]}
    )
    assert_same_rows(
        landing.candle_scan_csv(spark, folder),
        run_sql(folder, landing_sql.DECODED_CSV_LINES),
    )


def test_parsing_corrupted_dates_matches_python(spark):
    def parse_with_python(begin):
        with suppress(ValueError):
            return (
                date.fromisoformat(begin[:10])
                if re.match("[0-9]{4}-[0-9]{2}-[0-9]{2}", begin)
                else None
            )

    originals = [
        "2024-02-29 10:00:00",
        "2023-02-28",
        "0001-01-01T",
        "1582-10-10",
        "9999-12-31",
    ]
    date_strings = generate_corrupted_texts(originals, "0139-+ T\n٣")
    input_df = spark.createDataFrame(
        [(begin,) for begin in date_strings], "begin string"
    )
    assert dict(input_df.select("begin", parse_trade_date("begin")).collect()) == {
        begin: parse_with_python(begin) for begin in date_strings
    }


def test_parses_and_normalizes_ticker_lists(spark):
    expected = {
        None: ["ZORVA"],
        "": [],
        " ,\t,": [],
        " aaa, ,bbb\n,AAA": ["AAA", "BBB"],
        "\u00a0янд-п , a b": ["ЯНД-П", "A B"],
    }
    input_df = spark.createDataFrame([(text,) for text in expected], "tickers string")
    assert (
        dict(input_df.select("tickers", parse_ticker_list("tickers")).collect())
        == expected
    )
