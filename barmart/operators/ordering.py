"""Distributed row numbering and ranking for groups of any size.

A window function processes each group in a single task. These operators instead range-partition the rows
evenly, regardless of group boundaries, and apply a window to only one count per group and partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barmart.runtime import materialize

PARTITION_ID_COL = "slice"
_SEQUENCE_COL = "slice_sequence"


def range_partition_and_sort(df: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Range-partition and sort by `sort_cols`, which must form a unique key, adding the partition id as `slice`.

    Range boundaries are sampled, so the result is materialized to give every consumer the same partitions.
    """
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    return materialize(
        sorted_df.withColumns(
            {
                PARTITION_ID_COL: F.spark_partition_id(),
                _SEQUENCE_COL: F.monotonically_increasing_id(),
            }
        )
    )


def with_global_row_number(
    df: DataFrame, sort_cols: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add row numbers 1..n as `output_col`, ordered by `sort_cols`, which must form a unique key."""
    return _apply_partition_offsets(
        range_partition_and_sort(df, *sort_cols), [], output_col
    ).select(*df.columns, output_col)


def with_descending_rank(
    df: DataFrame, group_col: str, value_col: str, id_col: str, output_col: str
) -> DataFrame:
    """Add `output_col`, the rank within each group by descending `value_col`, with ties as in SQL `RANK`.

    `id_col` must be unique within a group, so that many tied rows can be spread across partitions.
    Neither `group_col` nor `value_col` may contain nulls.
    """
    partitioned_df = range_partition_and_sort(df, group_col, F.desc(value_col), id_col)
    rank_key = [group_col, value_col]
    ranks_df = (
        _apply_partition_offsets(partitioned_df, [group_col], output_col)
        .groupBy(*rank_key, PARTITION_ID_COL)
        .agg(F.min(output_col).alias(output_col))
        .withColumn(output_col, F.min(output_col).over(Window.partitionBy(*rank_key)))
    )
    return partitioned_df.join(ranks_df, [*rank_key, PARTITION_ID_COL]).select(
        *df.columns, output_col
    )


def _apply_partition_offsets(
    df: DataFrame, group_cols: list[str], output_col: str
) -> DataFrame:
    counts_df = df.groupBy(*group_cols, PARTITION_ID_COL).agg(
        F.count("*").alias("size"), F.min(_SEQUENCE_COL).alias("first")
    )
    preceding_count = F.sum("size").over(
        Window.partitionBy(*group_cols).orderBy(PARTITION_ID_COL)
    ) - F.col("size")
    offsets_df = counts_df.select(
        *group_cols,
        PARTITION_ID_COL,
        (preceding_count + 1 - F.col("first")).alias(output_col),
    )
    if not group_cols:
        # Safe to broadcast: only one row per shuffle partition.
        offsets_df = F.broadcast(offsets_df)
    return df.join(offsets_df, [*group_cols, PARTITION_ID_COL]).withColumn(
        output_col, F.col(output_col) + F.col(_SEQUENCE_COL)
    )
