"""Spark session setup, shared scratch storage and lineage truncation."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar
from urllib.parse import urlsplit

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

T = TypeVar("T")

BROADCAST_ROWS = 500_000
BROADCAST_TEXT_BYTES = 32 * 2**20
# Prices and metrics have high cardinality, so they compress better without dictionary encoding.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.enable.dictionary": "false"}

# Joins on growing tables use no hints: AQE chooses broadcasts by size and splits skewed partitions.
SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: dict[str, str] | None = None
) -> SparkSession:
    """Return the active session unchanged, or create one from `SESSION_SETTINGS` and `overrides`."""
    builder = SparkSession.builder.appName("barmart").config(
        map=SESSION_SETTINGS | (overrides or {})
    )
    return (
        SparkSession.getActiveSession()
        or (builder.master(master) if master else builder).getOrCreate()
    )


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which every executor can reach.

    A local session without that setting gets a temporary folder. A cluster must name one.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="barmart-")
    if urlsplit(shared_dir).path.rstrip("/") not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet so the planner estimates its size from the files.

    A checkpoint, as used by `materialize`, inherits the size estimate of its source plan. That is far too low
    for exploded or widened rows and can trigger an oversized broadcast. Joins also multiply estimates, so in
    a loop they would quickly grow to millions of digits.
    """
    spark = rows.sparkSession
    location = new_scratch_path(spark, "table")
    rows.write.parquet(location)
    return spark.read.schema(rows.schema).parquet(location)


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def size_aggregates(rows: DataFrame) -> list[Column]:
    """Return aggregates for sizing a narrow DataFrame: row count and total string and binary bytes."""
    text_columns = (
        name for name, dtype in rows.dtypes if dtype in ("string", "binary")
    )
    text_bytes = sum(
        (F.zeroifnull(F.sum(F.octet_length(name))) for name in text_columns), F.lit(0)
    )
    return [F.count("*").alias("rows"), text_bytes.alias("text_bytes")]


def fits_broadcast(rows: int, text_bytes: int, max_rows: int | None = None) -> bool:
    return rows <= (max_rows or BROADCAST_ROWS) and text_bytes <= BROADCAST_TEXT_BYTES


def is_small(rows: DataFrame, max_rows: int | None = None) -> bool:
    return fits_broadcast(*rows.agg(*size_aggregates(rows)).first(), max_rows)


def broadcast_if_small(rows: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Materialize a narrow DataFrame and add a broadcast hint if it is within the broadcast thresholds.

    AQE would also choose a broadcast join, but only after shuffling the other side of the join.
    """
    rows = materialize(rows)
    return rows.hint("broadcast") if is_small(rows, max_rows) else rows


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, wait for all of them, then return their results or raise."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
