"""Data quality checks for the raw layer. They cover all sources and match tickers exactly, including blanks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barmart.functions import values
from barmart.functions.tickers import normalize_ticker, parse_ticker_list
from barmart.operators import sessions
from barmart.operators.staging import source_precedence
from barmart.tables import TICKER_DATE_KEY, VALUES

_RAW_RULES = ("bad_high_low", "bad_volume")


def find_duplicates(raw: DataFrame) -> DataFrame:
    """Return the ticker-date keys that have more than one row."""
    counts_df = raw.groupBy(*TICKER_DATE_KEY).agg(F.count("*").alias("duplicate_count"))
    return counts_df.filter(F.col("duplicate_count") > 1)


def count_nulls(raw: DataFrame) -> DataFrame:
    return raw.agg(*values.null_count_columns())


def count_anomalies(raw: DataFrame) -> DataFrame:
    return raw.agg(*values.violation_count_columns(*_RAW_RULES))


def compute_coverage(raw: DataFrame) -> DataFrame:
    """Return each ticker's date range and row count."""
    return raw.groupBy("ticker").agg(*values.date_range_aggregates())


def build_audit_report(raw: DataFrame) -> DataFrame:
    """Combine duplicates, coverage and table-level counts into one report, labelled by `check_name`."""
    duplicates_df = find_duplicates(raw).select(
        F.lit("duplicate").alias("check_name"),
        "ticker",
        F.col("trade_date").alias("min_date"),
        F.col("trade_date").alias("max_date"),
        F.col("duplicate_count").alias("row_count"),
    )
    coverage_df = compute_coverage(raw).withColumnRenamed("total_rows", "row_count")
    totals_df = raw.agg(
        *values.null_count_columns(), *values.violation_count_columns(*_RAW_RULES)
    )
    return duplicates_df.unionByName(
        coverage_df.withColumn("check_name", F.lit("coverage"))
    ).unionByName(
        totals_df.unpivot([], totals_df.columns, "check_name", "row_count"),
        allowMissingColumns=True,
    )


def find_gaps(raw: DataFrame) -> DataFrame:
    """Return the ranges of missing trading sessions between each ticker's first and last date.

    Gaps are detected from the session numbers of consecutive rows, so missing days are never generated.
    """
    calendar = sessions.build_trading_calendar(raw)
    observed_df = sessions.join_daily(raw.select(*TICKER_DATE_KEY).distinct(), calendar)
    ticker_window = Window.partitionBy("ticker").orderBy("session")
    first_missing = F.col("first")
    last_missing = F.col("last")
    gaps_df = observed_df.select(
        "ticker",
        (F.lag("session").over(ticker_window) + 1).alias("first"),
        (F.col("session") - 1).alias("last"),
    ).filter(first_missing <= last_missing)
    gaps_df = sessions.with_session_date(gaps_df, calendar, "first", "gap_start")
    gaps_df = sessions.with_session_date(gaps_df, calendar, "last", "gap_end")
    gap_length = (last_missing - first_missing + 1).cast("bigint")
    return gaps_df.select(
        "ticker", "gap_start", "gap_end", gap_length.alias("missing_sessions")
    )


def build_refetch_ranges(gaps: DataFrame, within_days: int = 30) -> DataFrame:
    """Build date ranges to refetch from the output of `find_gaps`, merging gaps at most `within_days` apart.

    `requestable` is false for tickers that do not round-trip through `parse_ticker_list`, such as padded ones.
    """
    ticker_window = Window.partitionBy("ticker").orderBy("gap_start")
    starts_new_range = (
        F.datediff("gap_start", F.lag("gap_end").over(ticker_window)) > within_days
    )
    return (
        gaps.withColumn("is_far", starts_new_range)
        .withColumn("request", F.count_if("is_far").over(ticker_window))
        .groupBy("ticker", "request")
        .agg(
            F.min("gap_start").alias("start_date"),
            F.max("gap_end").alias("end_date"),
            F.count("*").alias("gaps"),
            F.sum("missing_sessions").alias("missing_sessions"),
        )
        .drop("request")
        .withColumn("requestable", parse_ticker_list("ticker") == F.array("ticker"))
    )


def find_source_conflicts(raw: DataFrame) -> DataFrame:
    """Return ticker-date keys whose sources disagree, with the differing fields and highest-precedence source."""
    partially_null = {
        col_name: F.count(col_name).between(1, F.count("*") - 1) for col_name in VALUES
    }
    has_conflict = {
        col_name: (F.min(col_name) != F.max(col_name)) | partially_null[col_name]
        for col_name in VALUES
    }
    comparison_df = raw.groupBy(*TICKER_DATE_KEY).agg(
        F.count("*").alias("sources"),
        values.concat_matching_names(has_conflict).alias("differing_fields"),
        F.min("close").alias("min_close"),
        F.max("close").alias("max_close"),
        F.max(source_precedence())["source"].alias("winning_source"),
    )
    return comparison_df.filter(F.col("differing_fields") != "")


def find_ticker_variants(raw: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return tickers that differ from another only in case or padding, with their instrument id if any."""
    normalized_df = compute_coverage(raw).withColumn(
        "normal_ticker", normalize_ticker("ticker")
    )
    variant_counts_df = normalized_df.withColumn(
        "spellings", F.count("*").over(Window.partitionBy("normal_ticker"))
    )
    return (
        variant_counts_df.filter(F.col("spellings") > 1)
        .join(instruments, "ticker", "left")
        .select("ticker", "normal_ticker", "spellings", "total_rows", "instrument_id")
    )


def split_valid_invalid(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the valid and invalid rows. Invalid rows list their rule violations in `reasons`."""
    checked_df = raw.withColumn(
        "reasons", values.concat_matching_names(values.bar_quality_rules())
    )
    is_valid = F.col("reasons") == ""
    return checked_df.filter(is_valid).drop("reasons"), checked_df.filter(~is_valid)
