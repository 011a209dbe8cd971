"""Ticker expressions. Stored tickers are compared exactly; only user-supplied lists are normalized."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from barmart import defaults


def is_non_blank(ticker: Column | str = "ticker") -> Column:
    """Check that a ticker is not null, empty or all spaces. Tabs are not treated as blank."""
    return F.coalesce(F.trim(ticker) != "", F.lit(False))


def parse_ticker_list(ticker_list: Column | str) -> Column:
    """Split a comma-separated list into distinct, trimmed, uppercase tickers. Null gives the default ticker."""
    entries = F.split(F.upper(F.coalesce(ticker_list, F.lit(defaults.TICKER))), ",")
    stripped = F.transform(
        entries, lambda entry: F.regexp_replace(entry, r"(?U)^\s+|\s+\z", "")
    )
    return F.array_remove(F.array_distinct(stripped), "")


def normalize_ticker(ticker: Column | str) -> Column:
    """Trim spaces, tabs and non-breaking spaces, and convert ASCII letters to uppercase."""
    return F.translate(
        F.btrim(ticker, F.lit(" \t\u00a0")), ascii_lowercase, ascii_uppercase
    )
