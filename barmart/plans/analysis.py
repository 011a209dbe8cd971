"""Jobs that build and export the standard reports and dashboard tables from the marts."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmart.functions.series import simple_return
from barmart.operators import rankings, raw_quality, summaries
from barmart.operators.staging import with_ticker
from barmart.plans.reporting import Reports, export, resolve_export_location
from barmart.sources.warehouse import Snapshot, Warehouse
from barmart.tables import INSTRUMENTS, MARKET_DATA, MARKET_METRICS, RAW_BARS

DASHBOARD_FEED = "dashboard_feed"
DASHBOARD_TOTALS = "dashboard_totals"
SQL_RESULT = "table_sql"

YEARLY_TRADING_SUMMARY = """
    SELECT exchange, currency, format_string('%04d', year(trade_date)) AS year,
           count(DISTINCT instrument_id) AS instruments,
           count(*) AS bars,
           sum(volume) AS total_volume,
           sum(close * volume) FILTER (WHERE close > 0 AND volume > 0) AS traded_value
    FROM stg_bars_daily JOIN stg_instruments USING (instrument_id)
    GROUP BY exchange, currency, year(trade_date)
"""


@dataclass(frozen=True)
class Report:
    """A sorted result with a title. `value` names the main metric column, or is None if all columns are metrics."""

    name: str
    title: str
    rows: DataFrame
    value: str | None

    def lines(self) -> DataFrame:
        """Convert the rows to the common report schema: report, ticker, period, value and close."""
        columns = self.rows.columns
        close = (
            F.col("close") if "close" in columns else F.lit(None).cast("double")
        ).alias("close")
        if self.value is None:
            rollup_label = F.lit(summaries.ROLLUP_LABEL)
            return self.rows.unpivot([], columns, "report", "value").select(
                "report",
                rollup_label.alias("ticker"),
                rollup_label.alias("period"),
                F.col("value").cast("double"),
                close,
            )
        period = (
            F.col("year" if "year" in columns else "trade_date")
            .cast("string")
            .alias("period")
        )
        return self.rows.select(
            F.lit(self.name).alias("report"),
            "ticker",
            period,
            F.col(self.value).alias("value"),
            close,
        )


def build_standard_reports(snapshot: Snapshot) -> list[Report]:
    """Build the nine standard reports. Each scans only the metrics columns it needs."""
    metrics = snapshot.read(MARKET_METRICS)
    instruments = snapshot.read(INSTRUMENTS)
    df = with_ticker(metrics, instruments)
    returns = summaries.compute_yearly_mean(
        metrics, instruments, "return", "avg_return"
    )
    volatility = summaries.compute_yearly_mean(
        metrics, instruments, "volatility_20", "avg_volatility"
    )
    return [
        Report(
            "worst_returns",
            "Worst daily returns, percent",
            rankings.worst_returns(df),
            "return_pct",
        ),
        Report(
            "best_returns",
            "Best daily returns, percent",
            rankings.best_returns(df),
            "return_pct",
        ),
        Report(
            "deepest_drawdowns",
            "Deepest drawdown days",
            rankings.deepest_drawdowns(df),
            "drawdown",
        ),
        Report(
            "volume_spikes",
            "Volume spikes",
            rankings.volume_spikes(df),
            "volume_ratio_20",
        ),
        Report(
            "above_ma20",
            "Latest closes above their 20-bar mean",
            rankings.get_latest_above_average(df),
            "ma_20",
        ),
        Report("yearly_avg_return", "Mean daily return by year", returns, "avg_return"),
        Report(
            "yearly_avg_volatility",
            "Mean 20-bar volatility by year",
            volatility,
            "avg_volatility",
        ),
        Report(
            "largest_drawdowns",
            "Drawdowns with closes",
            rankings.largest_drawdowns(df),
            "drawdown",
        ),
        Report(
            "extreme_moves",
            "Counts of large daily moves",
            summaries.count_large_moves(df),
            None,
        ),
    ]


def sort_report(df: DataFrame) -> DataFrame:
    """Restore a stored report's sort order: by position, or by year and ticker."""
    sort_columns = [
        name for name in ("position", "year", "ticker") if name in df.columns
    ]
    return df.orderBy(*sort_columns) if sort_columns else df


def union_reports(reports: list[Report]) -> DataFrame:
    """Union the reports, in order, into a single DataFrame."""
    return reduce(DataFrame.unionByName, (report.lines() for report in reports))


def refresh_dashboard(warehouse: Warehouse, location: str | None = None) -> Reports:
    """Rebuild the dashboard series and totals from the marts and overwrite them at their fixed paths."""
    snapshot = warehouse.snapshot()
    instruments = snapshot.read(INSTRUMENTS)
    returns = snapshot.read(MARKET_DATA).withColumn("return", simple_return())
    tables = {
        DASHBOARD_FEED: summaries.build_dashboard_series(
            snapshot.read(MARKET_METRICS), instruments
        ),
        DASHBOARD_TOTALS: summaries.dashboard_totals(returns, instruments),
    }
    return export(warehouse, tables, location)


def create_dashboard_views(
    warehouse: Warehouse, database: str, location: str | None = None
) -> None:
    """Register the dashboard exports as catalog views so that dashboards can query them with SQL."""
    schema, export_dir = (
        text.replace("`", "``")
        for text in (database, resolve_export_location(warehouse, location))
    )
    for name in (DASHBOARD_FEED, DASHBOARD_TOTALS):
        query = f"SELECT * FROM parquet.`{export_dir}/{name}`"
        warehouse.spark.sql(f"CREATE OR REPLACE VIEW `{schema}`.{name} AS {query}")


def export_all(
    warehouse: Warehouse,
    location: str | None = None,
    statement: str = YEARLY_TRADING_SUMMARY,
) -> Reports:
    """Export the nine reports, four raw quality checks, a SQL result and the dashboard series from one snapshot."""
    snapshot = warehouse.snapshot()
    raw, metrics, instruments = map(
        snapshot.read, (RAW_BARS, MARKET_METRICS, INSTRUMENTS)
    )
    outputs = {
        **{report.name: report.rows for report in build_standard_reports(snapshot)},
        "raw_duplicates": raw_quality.find_duplicates(raw),
        "raw_null_counts": raw_quality.count_nulls(raw),
        "raw_anomalies": raw_quality.count_anomalies(raw),
        "raw_coverage": raw_quality.compute_coverage(raw).orderBy("ticker"),
        SQL_RESULT: snapshot.sql(statement),
        DASHBOARD_FEED: summaries.build_dashboard_series(metrics, instruments),
    }
    return export(warehouse, outputs, location)


def compute_control_totals(outputs: Reports) -> DataFrame:
    """Compute the row count and the sum of the last column per output and ticker, for downstream reconciliation."""

    def select_control_values(name: str, df: DataFrame) -> DataFrame:
        ticker = (
            F.col("ticker") if "ticker" in df.columns else F.lit(summaries.ROLLUP_LABEL)
        )
        control_value = df[-1].try_cast("double")
        return df.select(
            F.lit(name).alias("output_name"),
            ticker.alias("ticker"),
            control_value.alias("term"),
        )

    return (
        reduce(
            DataFrame.union,
            (select_control_values(name, df) for name, df in outputs.items()),
        )
        .groupBy("output_name", "ticker")
        .agg(F.count("*").alias("row_count"), F.sum("term").alias("control_total"))
    )
