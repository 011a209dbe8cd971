"""Command-line interface with one subcommand per job. Run `python -m barmart --help`, or use `spark-submit`."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from barmart import defaults
from barmart.operators.loading import Requests, Selection
from barmart.plans import analysis, feeds, loads, maintenance, marts, raw, staging
from barmart.plans.reporting import Reports, export
from barmart.runtime import build_session
from barmart.sources import landing
from barmart.sources.warehouse import PERIODS, Warehouse
from barmart.streaming import bars as bar_streams
from barmart.streaming import candles as candle_streams
from barmart.tables import (
    CANDLE_RESPONSES,
    CANDLES,
    LOAD_REQUESTS,
    RAW_BARS,
    STAGED_BARS,
    WAREHOUSE_TABLES,
)

Options = argparse.Namespace

# Stream name -> (function that starts the stream, table that defines its input schema).
STREAMS = {
    "raw-upsert": (candle_streams.upsert_raw, CANDLES),
    "instrument-registry": (candle_streams.register_tickers, CANDLES),
    "feed-monitor": (candle_streams.monitor_feed, CANDLES),
    "mart-refresh": (bar_streams.refresh_layers, RAW_BARS),
    "latest-drawdown": (bar_streams.track_drawdown, STAGED_BARS),
    "extreme-move-alerts": (bar_streams.alert_extreme_moves, STAGED_BARS),
}
_TABLES_BY_NAME = {table.name: table for table in WAREHOUSE_TABLES}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and preview the first rows of each result."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("barmart").setLevel(logging.INFO)
    period = None if options.period == "none" else options.period
    results = options.run(
        Warehouse(build_session(), options.warehouse, period), options
    )
    for title, df in (results or {}).items():
        print(title)
        df.show(options.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="barmart", description="A warehouse for daily market bars."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[Warehouse, Options], Reports | None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--warehouse", required=True, help="location of the warehouse"
        )
        subparser.add_argument(
            "--period",
            choices=[*PERIODS, "none"],
            default="year",
            help="how a new warehouse splits tables",
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="rows to preview of each result"
        )
        return subparser

    _add_feed_options(add_command("rebuild", _rebuild))
    load_parser = _add_feed_options(add_command("load", _load))
    load_parser.add_argument(
        "--run-id", help="give the same id again to resume a stopped load"
    )
    _add_feed_options(add_command("load-raw", _load_raw))
    add_command("load-csv", _load_csv).add_argument(
        "location", help="folder of seven-field CSV files"
    )
    responses_parser = add_command("load-responses", _load_responses)
    responses_parser.add_argument(
        "location", help="a Parquet table, or JSON files in one folder per ticker"
    )
    responses_parser.add_argument(
        "--format", choices=["parquet", "json"], default="parquet"
    )
    add_command("stage", _stage_raw)
    add_command("build-marts", _build_marts)
    add_command("refresh", _refresh_marts)
    _add_output_option(add_command("check-raw", _check_raw))
    _add_output_option(add_command("analyse", _analyse))
    _add_output_option(add_command("export-dashboard", _export_dashboard)).add_argument(
        "--database", help="catalog database in which to keep views of the exports"
    )
    _add_output_option(add_command("export", _export)).add_argument(
        "--sql",
        default=analysis.YEARLY_TRADING_SUMMARY,
        help="query to export (default: trading per year)",
    )
    sql_parser = add_command("sql", _run_sql)
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--output",
        help=f"folder in which to store the whole result as {analysis.SQL_RESULT}",
    )
    add_command("create-tables", _create_tables)
    add_command("drop-tables", _drop_tables)
    add_command("unused-folders", _list_unused_folders).add_argument(
        "--keep-versions", type=int, default=10
    )

    adopt_parser = add_command("adopt", _register_parquet)
    adopt_parser.add_argument("table", choices=_TABLES_BY_NAME)
    adopt_parser.add_argument("location", help="Parquet files with the table's columns")

    stream_parser = add_command("stream", _run_stream)
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument("location", help="folder in which the input files land")
    stream_parser.add_argument(
        "--format", choices=landing.FORMAT_OPTIONS, default="parquet"
    )
    stream_parser.add_argument(
        "--interval", help='such as "5 minutes"; without it, stop when no file is left'
    )
    return parser


def _add_feed_options(parser: argparse.ArgumentParser) -> argparse.ArgumentParser:
    parser.add_argument(
        "--candles", required=True, help="location of the landed candles"
    )
    parser.add_argument("--format", choices=landing.FORMAT_OPTIONS, default="parquet")
    parser.add_argument(
        "--tickers", help=f"comma-separated list (default: {defaults.TICKER})"
    )
    parser.add_argument(
        "--start",
        type=date.fromisoformat,
        help=f"first day (default: {defaults.START_DATE})",
    )
    parser.add_argument(
        "--end", type=date.fromisoformat, help="last day (default: today)"
    )
    parser.add_argument(
        "--requests", help="Parquet table with each load's own tickers, start and end"
    )
    return parser


def _add_output_option(parser: argparse.ArgumentParser) -> argparse.ArgumentParser:
    parser.add_argument(
        "--output",
        help="folder for the whole results (default: exports in the warehouse)",
    )
    return parser


def _read_feed(warehouse: Warehouse, options: Options) -> tuple[DataFrame, Requests]:
    """Return the landed candles and the load requests given on the command line."""
    candles_df = landing.read_files(
        warehouse.spark, options.candles, CANDLES, options.format
    )
    selection = (options.tickers, options.start, options.end)
    if not options.requests:
        return candles_df, Selection.typed(*selection)
    if any(value is not None for value in selection):
        raise SystemExit(
            "--requests cannot be combined with --tickers, --start or --end"
        )
    return candles_df, landing.read_files(
        warehouse.spark, options.requests, LOAD_REQUESTS
    )


def _rebuild(warehouse: Warehouse, options: Options) -> Reports:
    """Discard the warehouse and build every layer from landed candles."""
    return loads.full_rebuild(warehouse, *_read_feed(warehouse, options))


def _load(warehouse: Warehouse, options: Options) -> Reports:
    """Incrementally load landed candles into every layer, keeping existing rows and ids."""
    return loads.incremental_load(
        warehouse, *_read_feed(warehouse, options), run_id=options.run_id
    )


def _load_raw(warehouse: Warehouse, options: Options) -> Reports:
    """Upsert landed candles into the raw table."""
    return raw.run_raw_load(warehouse, *_read_feed(warehouse, options))


def _load_csv(warehouse: Warehouse, options: Options) -> Reports:
    """Upsert CSV feed files into the raw table, one load per file, and quarantine invalid lines."""
    return feeds.load_csv_lines(
        warehouse, landing.read_csv_lines(warehouse.spark, options.location)
    )


def _load_responses(warehouse: Warehouse, options: Options) -> Reports:
    """Parse JSON feed responses and upsert them into the raw table, one load per response."""
    if options.format == "json":
        responses_df = landing.read_response_files(warehouse.spark, options.location)
    else:
        responses_df = landing.read_files(
            warehouse.spark, options.location, CANDLE_RESPONSES
        )
    return feeds.load_responses(warehouse, responses_df)


def _stage_raw(warehouse: Warehouse, _: Options) -> Reports:
    """Register new tickers and stage the raw table."""
    return staging.run_staging_load(warehouse)


def _build_marts(warehouse: Warehouse, _: Options) -> Reports:
    """Rebuild both marts from the staged bars."""
    return marts.run_mart_rebuild(warehouse)


def _refresh_marts(warehouse: Warehouse, _: Options) -> Reports:
    """Stage the raw table and update only the mart rows that may have changed."""
    return {"Refreshed rows": marts.partial_refresh(warehouse)}


def _check_raw(warehouse: Warehouse, options: Options) -> Reports:
    """Run data quality checks on the raw table and export the results."""
    sort_cols = ("ticker", "check_name", "min_date")
    exports = export(
        warehouse,
        {"raw_checks": raw.raw_checks(warehouse).orderBy(*sort_cols)},
        options.output,
    )
    return {"Raw layer audit": exports["raw_checks"].orderBy(*sort_cols)}


def _analyse(warehouse: Warehouse, options: Options) -> Reports:
    """Export the nine standard reports."""
    reports = analysis.build_standard_reports(warehouse.snapshot())
    exports = export(
        warehouse, {report.name: report.rows for report in reports}, options.output
    )
    return {
        report.title: analysis.sort_report(exports[report.name]) for report in reports
    }


def _export_dashboard(warehouse: Warehouse, options: Options) -> Reports:
    """Overwrite the dashboard's series and totals at their fixed paths."""
    exports = analysis.refresh_dashboard(warehouse, options.output)
    if options.database:
        analysis.create_dashboard_views(warehouse, options.database, options.output)
    return exports


def _export(warehouse: Warehouse, options: Options) -> Reports:
    """Export all reports, the raw checks, a SQL result and the dashboard's series."""
    return analysis.export_all(warehouse, options.output, options.sql)


def _run_sql(warehouse: Warehouse, options: Options) -> Reports:
    """Run a Spark SQL query against the warehouse tables."""
    result = {analysis.SQL_RESULT: warehouse.sql(options.statement)}
    return export(warehouse, result, options.output) if options.output else result


def _create_tables(warehouse: Warehouse, _: Options) -> Reports:
    """Create any missing tables, then describe all tables."""
    maintenance.create_tables(warehouse)
    return {"Tables": maintenance.describe_tables(warehouse.snapshot())}


def _drop_tables(warehouse: Warehouse, _: Options) -> None:
    """Drop the five warehouse tables and list the folders left unused."""
    print(*maintenance.drop_tables(warehouse), sep="\n")


def _list_unused_folders(warehouse: Warehouse, options: Options) -> None:
    """List the data folders not referenced by the latest versions."""
    print(*warehouse.unused_folders(options.keep_versions), sep="\n")


def _register_parquet(warehouse: Warehouse, options: Options) -> None:
    """Register existing Parquet files as a warehouse table without copying them."""
    with warehouse.transaction() as txn:
        txn.adopt(_TABLES_BY_NAME[options.table], options.location)


def _run_stream(warehouse: Warehouse, options: Options) -> None:
    """Run a stream into the warehouse, resuming from its last checkpoint."""
    start_stream, table = STREAMS[options.name]
    stream_df = landing.stream_files(
        warehouse.spark, options.location, table, options.format
    )
    start_stream(stream_df, warehouse, options.interval).awaitTermination()
