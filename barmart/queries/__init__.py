"""Named queries: functions that take a SparkSession and an input directory and return a DataFrame.

The input directory holds the tables as `NAME.parquet` and is never modified. A query that writes data uses
its own temporary warehouse in the shared scratch directory. Each `*_sql` module provides plain DuckDB SQL
equivalents of its sibling module's queries, which the tests use as reference implementations.
"""
