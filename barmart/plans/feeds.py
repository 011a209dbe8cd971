"""Ingest landed CSV files and JSON responses into the raw table, without filtering by load request.

Each file or response is one load. A record with an invalid date, or an unparseable response, rejects the entire
load; other invalid records are rejected individually. All invalid records are written to `feed_quarantine`.
"""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmart.operators import loading
from barmart.plans import raw
from barmart.plans.reporting import Reports, publish
from barmart.runtime import broadcast_if_small, materialize_as_table, run_concurrently
from barmart.sources import decoding
from barmart.sources.warehouse import Warehouse
from barmart.tables import TICKER_DATE_KEY, VALUES, WAREHOUSE_TABLES, Table

FEED_QUARANTINE = Table(
    "feed_quarantine",
    {
        "feed": "string",
        "load_id": "string",
        "position": "bigint",
        "text": "string",
        "reason": "string",
    },
    key=("feed", "load_id", "position"),
)


def load_csv_lines(
    warehouse: Warehouse, lines: DataFrame, now: datetime | None = None
) -> Reports:
    """Upsert CSV lines, keeping the last line of the last file for each ticker and date."""
    decoded = decoding.decode_csv_lines(lines, carry=("line_no", "line_text"))
    records = decoded.withColumnsRenamed(
        {"file_id": "load_id", "line_no": "position", "line_text": "text"}
    )
    parse_error = F.when(F.isnotnull("bad_line"), "malformed")
    fetched_at = F.lit(now or datetime.now(UTC))
    return _load_feed(
        warehouse,
        "csv",
        records.withColumns({"defect": parse_error, "fetched_at": fetched_at}),
    )


def load_responses(warehouse: Warehouse, responses: DataFrame) -> Reports:
    """Upsert JSON responses, keeping the most recently fetched record for each ticker and date.

    Ties are broken by the highest response id, then the highest position.
    """
    records = decoding.decode_responses(responses).withColumnRenamed(
        "response_id", "load_id"
    )
    parse_error = F.when(~F.col("readable"), "unreadable")
    record_json = F.when(F.col("readable"), F.to_json(F.struct("begin", *VALUES)))
    return _load_feed(
        warehouse,
        "json",
        records.withColumns({"defect": parse_error, "text": record_json}),
    )


def _load_feed(warehouse: Warehouse, feed: str, records: DataFrame) -> Reports:
    key_error = F.when(F.isnull("trade_date"), "bad_date").when(
        F.isnull("ticker"), "no_ticker"
    )
    is_invalid = F.isnotnull("reason")
    is_fatal = F.col("reason").isin("bad_date", "unreadable")
    validated = loading.with_trade_date(records).withColumn(
        "reason", F.coalesce("defect", key_error)
    )
    validated = validated.withColumn("text", F.when(is_invalid, F.col("text")))
    records = materialize_as_table(
        validated.select(
            "load_id",
            "position",
            *TICKER_DATE_KEY,
            *VALUES,
            "fetched_at",
            "reason",
            "text",
        )
    )
    rejected_loads = broadcast_if_small(
        records.filter(is_fatal).select("load_id").distinct()
    )
    accepted = records.filter(~is_invalid).join(rejected_loads, "load_id", "left_anti")

    fatal_count = F.count_if(is_fatal)
    valid_count = F.count_if(~is_invalid)
    outcomes = records.groupBy("load_id").agg(
        F.when(fatal_count > 0, "rolled_back")
        .when(valid_count == 0, "no_data")
        .otherwise("applied")
        .alias("status"),
        F.count("*").alias("landed_rows"),
        fatal_count.alias("undatable_rows"),
        F.when(fatal_count > 0, 0).otherwise(valid_count).alias("affected_rows"),
    )
    counts = (
        records.filter(F.isnotnull("ticker"))
        .groupBy("ticker")
        .agg(F.count("*").alias("fetched_rows"))
    )
    with warehouse.transaction() as changes:
        changes.create(*WAREHOUSE_TABLES, FEED_QUARANTINE)
        steps = [
            partial(
                raw.upsert,
                changes,
                loading.get_latest_candles(accepted, ties=("load_id", "position")),
            ),
            partial(
                changes.merge,
                FEED_QUARANTINE,
                records.filter(is_invalid).withColumn("feed", F.lit(feed)),
            ),
            partial(raw.record_loads, changes, outcomes, counts),
        ]
        run_concurrently(warehouse.spark, steps)
    return raw.read_load_audit(changes) | publish(
        warehouse, raw.build_raw_reports(changes)
    )
