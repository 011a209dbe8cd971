"""Version history (SCD Type 2) of daily bars, built from the original and corrected candles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barmart.functions.values import ohlcv_struct
from barmart.operators.loading import filter_valid_keys
from barmart.operators.ordering import PARTITION_ID_COL, range_partition_and_sort
from barmart.runtime import materialize
from barmart.tables import TICKER_DATE_KEY

_DELIVERY_ORDER = ("fetched_at", "candle_id")
# A hot key must hold more than 1 / _MAX_HOT_KEYS of all candles, which bounds the size of the broadcast.
_MAX_HOT_KEYS = 200_000


def build_bar_versions(
    candles: DataFrame, hot_key_threshold: int = 10_000
) -> DataFrame:
    """Collapse consecutive identical deliveries of a ticker and date into one version, valid until the next.

    Deliveries per key are unbounded. To handle skew, keys with more than `hot_key_threshold` deliveries are
    range-partitioned, collapsed in parallel and merged. Both paths produce the same result.
    """
    deliveries = filter_valid_keys(candles).select(
        *TICKER_DATE_KEY, *_DELIVERY_ORDER, ohlcv_struct().alias("values")
    )
    effective_threshold = max(hot_key_threshold, candles.count() // _MAX_HOT_KEYS)
    hot_keys_df = materialize(
        deliveries.groupBy(*TICKER_DATE_KEY)
        .count()
        .filter(F.col("count") > effective_threshold)
    )
    if hot_keys_df.isEmpty():
        versions_df = _collapse_to_versions(deliveries, TICKER_DATE_KEY)
    else:
        non_skewed_df = deliveries.join(
            F.broadcast(hot_keys_df), list(TICKER_DATE_KEY), "left_anti"
        )
        skewed_df = deliveries.join(
            F.broadcast(hot_keys_df), list(TICKER_DATE_KEY), "left_semi"
        )
        versions_df = _collapse_to_versions(non_skewed_df, TICKER_DATE_KEY).unionByName(
            _build_hot_key_versions(skewed_df)
        )
    return versions_df.select(
        *TICKER_DATE_KEY,
        F.col("version").cast("int"),
        "values.*",
        "valid_from",
        "valid_to",
        "deliveries",
    )


def _collapse_to_versions(
    deliveries: DataFrame, group_cols: tuple[str, ...]
) -> DataFrame:
    """Collapse each group's consecutive identical deliveries into numbered versions, with a single shuffle."""
    delivery_window = Window.partitionBy(*group_cols).orderBy(*_DELIVERY_ORDER)
    flagged_df = deliveries.withColumns(
        {
            "first_copy": ~F.col("candle_id").eqNullSafe(
                F.lag("candle_id").over(delivery_window)
            ),
            "changed": ~F.col("values").eqNullSafe(
                F.lag("values").over(delivery_window)
            ),
        }
    )
    versions_df = (
        flagged_df.withColumn("version", F.count_if("changed").over(delivery_window))
        .groupBy(*group_cols, "version", "values")
        .agg(
            F.min("fetched_at").alias("valid_from"),
            F.count_if("first_copy").alias("deliveries"),
        )
    )
    version_window = Window.partitionBy(*group_cols).orderBy("version")
    return versions_df.withColumn("valid_to", F.lead("valid_from").over(version_window))


def _build_hot_key_versions(deliveries: DataFrame) -> DataFrame:
    """Build versions per range partition, then renumber to merge those that span partition boundaries."""
    group_cols = (*TICKER_DATE_KEY, PARTITION_ID_COL)
    local_versions_df = _collapse_to_versions(
        range_partition_and_sort(
            deliveries.distinct(), *TICKER_DATE_KEY, *_DELIVERY_ORDER
        ),
        group_cols,
    )

    partition_window = Window.partitionBy(*TICKER_DATE_KEY).orderBy(PARTITION_ID_COL)
    boundaries_df = local_versions_df.groupBy(*group_cols).agg(
        F.count("*").alias("runs"),
        F.min("valid_from").alias("starts_at"),
        F.min_by("values", "version").alias("first_values"),
        F.max_by("values", "version").alias("last_values"),
    )
    continues_version = F.col("first_values").eqNullSafe(
        F.lag("last_values").over(partition_window)
    )
    offsets_df = boundaries_df.withColumn(
        "new_runs", F.col("runs") - continues_version.cast("int")
    ).select(
        *group_cols,
        (F.sum("new_runs").over(partition_window) - F.col("runs")).alias("shift"),
        F.lead("starts_at").over(partition_window).alias("next_slice_at"),
    )
    return (
        local_versions_df.join(offsets_df, list(group_cols))
        .groupBy(
            *TICKER_DATE_KEY,
            (F.col("version") + F.col("shift")).alias("version"),
            "values",
        )
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by(F.coalesce("valid_to", "next_slice_at"), PARTITION_ID_COL).alias(
                "valid_to"
            ),
            F.sum("deliveries").alias("deliveries"),
        )
    )
