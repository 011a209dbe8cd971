"""Read input tables from a directory as DataFrames or streams, or use them to seed a warehouse."""

from pyspark.sql import DataFrame, SparkSession

from barmart.runtime import new_scratch_path
from barmart.sources.landing import read_files, stream_files
from barmart.sources.warehouse import Warehouse
from barmart.tables import STAGED_BARS, Table


def read(spark: SparkSession, input_dir: str, table: Table) -> DataFrame:
    return read_files(spark, _table_path(input_dir, table), table)


def read_tables(spark: SparkSession, input_dir: str, *tables: Table) -> list[DataFrame]:
    return [read(spark, input_dir, table) for table in tables]


def read_stream(spark: SparkSession, input_dir: str, table: Table) -> DataFrame:
    return stream_files(spark, _table_path(input_dir, table), table)


def read_staged_bars(spark: SparkSession, input_dir: str) -> DataFrame:
    return read(spark, input_dir, STAGED_BARS)


def create_temp_warehouse(
    spark: SparkSession, input_dir: str, *tables: Table
) -> Warehouse:
    """Create a temporary warehouse with the default layout, seeded with the given input tables."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    with warehouse.transaction() as changes:
        for table in tables:
            changes.adopt(table, _table_path(input_dir, table))
    return warehouse


def _table_path(input_dir: str, table: Table) -> str:
    return f"{input_dir}/{table.name}.parquet"
