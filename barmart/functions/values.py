"""OHLCV column expressions and the data quality rules shared by all layers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from barmart.functions.tickers import is_non_blank
from barmart.tables import PRICE_COLUMNS, VALUES


def nan_as_null() -> dict[str, Column]:
    """Replace NaN with null in the price columns, since Spark orders NaN above every number."""
    return {col_name: F.nanvl(col_name, F.lit(None)) for col_name in PRICE_COLUMNS}


def ohlcv_struct() -> Column:
    """Pack the OHLCV columns into a struct. Struct equality is null-safe for each field."""
    return F.struct(*VALUES)


def bar_quality_rules() -> dict[str, Column]:
    """Return each quality rule's violation condition, keyed by name. A null result is not a violation."""
    low, high = F.col("low"), F.col("high")
    return {
        "blank_ticker": ~is_non_blank(),
        "null_value": F.greatest(*(F.isnull(col_name) for col_name in VALUES)),
        "bad_high_low": high < low,
        "open_outside_range": ~F.col("open").between(low, high),
        "close_outside_range": ~F.col("close").between(low, high),
        "bad_volume": F.col("volume") <= 0,
    }


def count_where(condition: Column) -> Column:
    """Count rows matching the condition. Empty input gives null, to distinguish it from zero matches."""
    return F.sum(F.when(condition, 1).otherwise(0))


def null_count_columns() -> list[Column]:
    return [
        count_where(F.isnull(col_name)).alias(f"null_{col_name}") for col_name in VALUES
    ]


def violation_count_columns(*rule_names: str) -> list[Column]:
    rules = bar_quality_rules()
    return [count_where(rules[name]).alias(name) for name in rule_names]


def date_range_aggregates() -> list[Column]:
    """Return aggregates for the first date, last date and row count of a group of bars."""
    return [
        F.min("trade_date").alias("min_date"),
        F.max("trade_date").alias("max_date"),
        F.count("*").alias("total_rows"),
    ]


def concat_matching_names(conditions: dict[str, Column]) -> Column:
    """Join the names of the true conditions, in order, into a comma-separated string."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )
