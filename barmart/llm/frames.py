"""Shared DataFrame helpers for the corpus operators."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barmart.llm.ragged import slice_by_size

Kernel = Callable[..., Mapping[str, np.ndarray | pa.Array]]

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_bytes(column: str) -> Column:
    """Cast a text column to UTF-8 bytes."""
    return F.col(column).cast("string").cast("binary")


def limit_batch_bytes(rows: DataFrame) -> None:
    """Cap Arrow batches sent to Python at 8 MB, unless the session already sets a limit.

    With the 64 MB default, each input batch and its results are both held twice in off-heap memory.
    """
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if rows.sparkSession.conf.get(conf_key, None) is None:
        rows.sparkSession.conf.set(conf_key, "8m")


def with_text_fields(
    rows: DataFrame,
    kernel: Kernel,
    schema: str,
    text: str,
    *extra_cols: Column,
    slice_bytes: int = 1 << 20,
) -> DataFrame:
    """Add the columns in `schema` by running `kernel(texts, *extra_cols)` as an Arrow UDF.

    The kernel receives complete texts as bytes, in chunks of about `slice_bytes`, so its memory usage depends on
    the longest text rather than on Spark's batch size.
    """

    def apply_kernel(*columns: pa.Array) -> pa.Array:
        sizes = pc.binary_length(columns[0]).fill_null(0).to_numpy()
        results = (
            kernel(*(column[chunk] for column in columns))
            for chunk in slice_by_size(sizes, slice_bytes)
        )
        return pa.concat_arrays(
            [pa.record_batch(dict(result)).to_struct_array() for result in results]
        )

    limit_batch_bytes(rows)
    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for a filter on its result.
    kernel_udf = F.arrow_udf(apply_kernel, schema).asNondeterministic()
    temp_col = f"fields_{uuid.uuid4().hex}"
    rows = rows.withColumn(temp_col, kernel_udf(text_bytes(text), *extra_cols))
    fields = rows.schema[temp_col].dataType.names
    return rows.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def wrap_row(rows: DataFrame) -> Column:
    """Wrap all columns in a `row` struct to avoid name collisions with an operator's intermediate columns."""
    return F.struct(
        *(F.col("`" + name.replace("`", "``") + "`") for name in rows.columns)
    ).alias("row")


def unwrap_row(rows: DataFrame, **result_cols: Column | str) -> DataFrame:
    """Flatten the struct built by `wrap_row` and append `result_cols`, replacing columns of the same name."""
    replaced_names = {name.lower() for name in result_cols}
    passthrough_names = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in replaced_names
    ]
    columns = {
        name: F.col(value) if isinstance(value, str) else value
        for name, value in result_cols.items()
    }
    return rows.select(
        *(F.col("row")[name].alias(name) for name in passthrough_names),
        *(column.alias(name) for name, column in columns.items()),
    )


def count_blocks(rows: DataFrame, text: str, block_bytes: int) -> int:
    """Return the number of `block_bytes` blocks the texts need. Every row, even if empty, adds a fixed overhead."""
    row_bytes = F.coalesce(F.octet_length(text_bytes(text)), F.lit(0)).cast("long") + 64
    return max(1, math.ceil((rows.agg(F.sum(row_bytes)).first()[0] or 0) / block_bytes))
