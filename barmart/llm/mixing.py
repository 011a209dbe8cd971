"""Temperature-based source mixing using block permutations under a token budget. Uses only Spark SQL functions.

A source's weight is its token share raised to an exponent, then normalised. Exponent 1 keeps the original
distribution and 0 weights all sources equally. Lowering the exponent increases both the entropy of the weights
and the oversampling of the smallest source, so bisection finds the lowest exponent that satisfies both limits.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barmart.llm.frames import WORD_PATTERN, unwrap_row, wrap_row
from barmart.runtime import materialize_as_table

# Each pass over the sources evaluates every midpoint reachable in this many bisection steps.
_BISECTIONS_PER_PASS = 6
_NUM_PASSES = 4


@dataclass(frozen=True)
class Temperature:
    """Mixing parameters. A source with `n` tokens gets the fraction `n ** exponent / normaliser` of `budget`."""

    exponent: float
    normaliser: float
    budget: int

    def weight(self, tokens: Column) -> Column:
        return F.pow(tokens, self.exponent) / self.normaliser


def word_count(text: str = "text") -> Column:
    """Count words delimited by ASCII whitespace, as a proxy for the token count."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def find_temperature(
    sources: DataFrame,
    target_entropy: float,
    max_repeats: float,
    budget: int | None = None,
) -> Temperature:
    """Find the exponent in [0, 1] by bisection, given one row per source with a positive `tokens` count.

    `target_entropy` is a fraction of the entropy of uniform weights. If the sources already exceed it, their
    shares are unchanged. Sources are never collected to the driver, so this scales to many sources.
    """
    n_sources, total_tokens, min_tokens = sources.agg(
        F.count("*"), F.sum("tokens"), F.min("tokens")
    ).first()
    if not n_sources:
        return Temperature(1.0, 1.0, 0)
    budget = total_tokens if budget is None else budget
    if budget > max_repeats * total_tokens:
        raise ValueError(
            f"{total_tokens} tokens repeated {max_repeats} times cannot fill a budget of {budget}"
        )

    exponent = F.col("exponent")
    normaliser = F.col("normaliser")
    raw_weight = F.pow("tokens", exponent)
    entropy = F.log(normaliser) - exponent * F.col("moment") / normaliser
    repeats = budget * F.pow(F.lit(min_tokens), exponent - 1) / normaliser
    is_feasible = (entropy <= target_entropy * math.log(n_sources) + 1e-12) & (
        repeats <= max_repeats
    )
    low, high, n_intervals = 0.0, 1.0, 2**_BISECTIONS_PER_PASS
    for _ in range(_NUM_PASSES):
        step = (high - low) / n_intervals
        grid = F.transform(
            F.sequence(F.lit(0), F.lit(n_intervals)), lambda i: low + step * i
        )
        candidates = (
            sources.select("tokens", F.explode(grid).alias("exponent"))
            .groupBy("exponent")
            .agg(
                F.sum(raw_weight).alias("normaliser"),
                F.sum(raw_weight * F.log("tokens")).alias("moment"),
            )
        )
        best = (
            candidates.filter(is_feasible | (exponent == high))
            .orderBy("exponent")
            .first()
        )
        low, high = max(low, best.exponent - step), best.exponent
        if low == high:
            break
    return Temperature(high, best.normaliser, budget)


def mix_sources(
    documents: DataFrame,
    *,
    target_entropy: float = 1.0,
    max_repeats: float = 1.25,
    budget: int | None = None,
    seed: int = 0,
    tokens: Column | None = None,
    source: str = "source",
    key: str = "doc_id",
) -> DataFrame:
    """Sample documents until each source fills its share of `budget`, which defaults to the corpus token count.

    Sources are rebalanced until their weights reach `target_entropy` (see `find_temperature`) or a source would
    be read more than `max_repeats` times. Each source's documents are hash-partitioned into blocks. Every epoch
    reads the blocks in a new order, and the last epoch stops before the first document that would exceed the
    budget. The block count is the square root of the row count, so no single task holds a large source.

    Returns one row per sample, with `n_tokens` (from `tokens`, by default `word_count()`), `source_weight`,
    `epoch` and `mix_position`. The position runs from 0 to 1 across each source's budget, so after sorting by it
    any contiguous range follows the target weights. Null sources and keys are treated as ordinary values.
    Duplicate rows are sampled separately, rows without tokens are never sampled, and empty input returns no rows.
    """
    n_blocks = math.isqrt(documents.count()) + 1
    shuffle_key = F.xxhash64(F.lit(seed), key)
    rows = documents.select(
        F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")).alias(
            "source"
        ),
        F.pmod(shuffle_key, F.lit(n_blocks)).alias("block"),
        shuffle_key.alias("shuffled"),
        F.greatest(
            (word_count() if tokens is None else tokens).cast("long"), F.lit(0)
        ).alias("tokens"),
        wrap_row(documents),
    )
    block_sizes = rows.groupBy("source", "block").agg(F.sum("tokens").alias("tokens"))
    block_sizes = materialize_as_table(block_sizes.filter("tokens > 0"))
    sources = materialize_as_table(
        block_sizes.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    )
    temperature = find_temperature(sources, target_entropy, max_repeats, budget)

    block_window = Window.partitionBy("source", "block").orderBy("shuffled", "tokens")
    rows = rows.withColumn("in_block", _token_offset(block_window))
    start_offset = F.col("block_start") + F.col("in_block")
    candidates = rows.join(
        _build_block_schedule(block_sizes, temperature, seed), ["source", "block"]
    )
    return unwrap_row(
        candidates.filter(start_offset + F.col("tokens") <= F.col("budget")).filter(
            "tokens > 0"
        ),
        n_tokens="tokens",
        source_weight="weight",
        epoch="epoch",
        mix_position=start_offset / F.col("budget"),
    )


def _build_block_schedule(
    block_sizes: DataFrame, temperature: Temperature, seed: int
) -> DataFrame:
    """Return each (source, block, epoch) that starts within the source's budget, with its starting token offset."""
    source_tokens = F.col("source_tokens")
    epochs = F.sequence(F.lit(0), F.floor(F.col("budget") / source_tokens).cast("int"))
    epoch_window = Window.partitionBy("source", "epoch").orderBy(
        F.xxhash64(F.lit(seed), "source", "epoch", "block"), "block"
    )
    return (
        block_sizes.withColumn(
            "source_tokens", F.sum("tokens").over(Window.partitionBy("source"))
        )
        .withColumn("weight", temperature.weight(source_tokens))
        .withColumn(
            "budget", F.round(F.col("weight") * temperature.budget).cast("long")
        )
        .withColumn("epoch", F.explode(epochs))
        .withColumn(
            "block_start", F.col("epoch") * source_tokens + _token_offset(epoch_window)
        )
        .filter("block_start < budget")
        .select("source", "block", "epoch", "block_start", "weight", "budget")
    )


def _token_offset(window: Window) -> Column:
    return F.sum("tokens").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("tokens")
