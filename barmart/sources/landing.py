"""Batch and streaming readers for landing files. Schemas are always declared, never inferred."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barmart.sources.files import Folder
from barmart.tables import Table

FORMAT_OPTIONS = {
    "parquet": {},
    "json": {"mode": "FAILFAST"},
    "csv": {
        "mode": "FAILFAST",
        "header": "true",
        "enforceSchema": "false",
        "escape": '"',
    },
}
BATCH_BYTES = 64 * 2**30


def read_files(
    spark: SparkSession, location: str, table: Table, file_format: str = "parquet"
) -> DataFrame:
    """Read files with the schema of `table`. A JSON or CSV record that does not match fails the read."""
    return spark.read.load(
        str(location), file_format, table.ddl, **FORMAT_OPTIONS[file_format]
    )


def stream_files(
    spark: SparkSession,
    location: str,
    table: Table,
    file_format: str = "parquet",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream files in micro-batches of about `batch_bytes`, so a backlog is processed incrementally."""
    folder = Folder(spark, location)
    parent, _, name = folder.location.rpartition("/")
    # The file stream source requires a directory or a glob, so pass a single file as a glob.
    source_path = f"{parent}/{{{name}}}" if folder.is_file() else folder.location
    options = {**FORMAT_OPTIONS[file_format], "maxBytesPerTrigger": str(batch_bytes)}
    return spark.readStream.load(source_path, file_format, table.ddl, **options)


def read_csv_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read the raw lines of CSV feed files, with the file path as `file_id`.

    `line_no` starts at 1. When Spark splits a large file, each split is numbered from its byte offset, which
    preserves line order without processing the whole file in a single task.
    """
    lines = spark.read.text(str(location)).select(
        F.col("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_block_start").alias("offset"),
        F.monotonically_increasing_id().alias("arrival"),
        F.col("value").alias("line_text"),
    )
    line_no_in_split = F.row_number().over(
        Window.partitionBy("file_id", "offset").orderBy("arrival")
    )
    return lines.select(
        "file_id", (F.col("offset") + line_no_in_split).alias("line_no"), "line_text"
    )


def read_response_files(spark: SparkSession, location: str) -> DataFrame:
    """Read one raw response per file under `location/TICKER/`, with the modification time as `fetched_at`."""
    files = spark.read.text(str(location), wholetext=True, recursiveFileLookup=True)
    path = F.col("_metadata.file_path")
    encoded_ticker = F.replace(
        F.element_at(F.split(path, "/"), -2), F.lit("+"), F.lit("%2B")
    )
    return files.select(
        path.alias("response_id"),
        F.url_decode(encoded_ticker).alias("ticker"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.col("value").alias("body"),
    )
