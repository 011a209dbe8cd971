"""Document quality scoring using full-text statistics, two heuristic rules and a gradient-boosted classifier."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmart.llm.boosting import GradientBoostedTrees, fit_boosted_trees
from barmart.llm.frames import with_text_fields
from barmart.llm.ragged import RaggedArray, is_word_byte, is_code_point_start

_CHARACTER_CLASSES = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "n_digits": b"0123456789",
    "n_exclamations": b"!",
}
STATISTICS = (
    "n_words",
    "word_chars",
    "n_short_words",
    "n_distinct_words",
    "n_top_word",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_CHARACTER_CLASSES,
)
# Ratio features as (numerator, denominator) -> monotonic constraint (-1 non-increasing, +1 non-decreasing, 0 none).
FEATURES = {
    ("n_symbols", "word_chars"): -1,
    ("n_exclamations", "word_chars"): -1,
    ("n_repeat_words", "n_words"): -1,
    ("n_dup_lines", "n_lines"): -1,
    ("n_capitals", "word_chars"): -1,
    ("n_digits", "word_chars"): -1,
    ("n_top_word", "n_words"): -1,
    ("n_distinct_words", "n_words"): +1,
    ("n_short_words", "n_words"): 0,
    ("word_chars", "n_words"): 0,
    ("n_words", "n_lines"): 0,
}

_BYTE_TO_CLASS = sum(
    np.isin(range(256), list(chars)) * np.uint8(class_id)
    for class_id, chars in enumerate(_CHARACTER_CLASSES.values(), 1)
)
_STATISTICS_SCHEMA = ", ".join(f"{name} long" for name in STATISTICS)


def with_statistics(documents: DataFrame, *, text: str = "text") -> DataFrame:
    """Add the `STATISTICS` columns, which are all zero for null or empty text.

    Words are split on ASCII whitespace. `word_chars` counts their code points, and short words have at most three.
    `n_top_word` is the count of the most frequent word, and `n_repeat_words` counts words in repeated trigrams.
    `n_lines` counts non-blank lines, and `n_dup_lines` counts those that duplicate an earlier line.
    """
    return with_text_fields(
        documents, _compute_statistics, _STATISTICS_SCHEMA, text, slice_bytes=1 << 18
    )


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_examples: int = 20_000,
) -> GradientBoostedTrees:
    """Train gradient-boosted trees on at most `max_examples` labelled documents, sampled by key hash.

    Labels are 1 for high quality and 0 for low quality. Rows with a null key or label are ignored. With no
    training examples, the model scores every document 0.5.
    """
    valid_labels = labels.select(
        F.col(key).alias("key"), F.col(label).cast("double").alias("label")
    ).dropna()
    sampled_labels = valid_labels.orderBy(F.xxhash64("key"), "key", "label").limit(
        max_examples
    )
    text_df = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    stats_df = with_statistics(text_df.join(F.broadcast(sampled_labels), "key")).drop(
        "text"
    )
    table = (
        stats_df.orderBy(F.xxhash64("key"), *stats_df.columns)
        .limit(max_examples)
        .toArrow()
    )
    features = _build_features({name: table[name].to_numpy() for name in STATISTICS})
    return fit_boosted_trees(
        features, table["label"].to_numpy(), np.array(list(FEATURES.values()))
    )


def score_quality(
    documents: DataFrame,
    model: GradientBoostedTrees,
    *,
    text: str = "text",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_score: float = 0.5,
) -> DataFrame:
    """Add the `with_statistics` columns, `base_failed`, the model's `quality_score`, and `kept`.

    A document fails the base rules if it has fewer than `min_words` words or more than `max_repeat_percent` of
    its words are in repeated trigrams, so null and empty texts fail. It is kept if it passes both rules and
    scores at least `min_score`. Duplicate rows get identical results, and empty input returns no rows.
    """

    def score_batch(texts: pa.Array) -> dict:
        stats = _compute_statistics(texts)
        n_words = stats["n_words"]
        n_repeat_words = stats["n_repeat_words"]
        base_failed = (n_words < min_words) | (
            100 * n_repeat_words > max_repeat_percent * n_words
        )
        scores = model.probabilities(_build_features(stats))
        passes_filter = ~base_failed & (scores >= min_score)
        return stats | {
            "base_failed": base_failed,
            "quality_score": scores,
            "kept": passes_filter,
        }

    schema = (
        f"{_STATISTICS_SCHEMA}, base_failed boolean, quality_score double, kept boolean"
    )
    return with_text_fields(documents, score_batch, schema, text, slice_bytes=1 << 18)


def _build_features(stats: Mapping[str, np.ndarray]) -> np.ndarray:
    return np.stack(
        [stats[numer] / np.maximum(stats[denom], 1) for numer, denom in FEATURES],
        axis=1,
    )


def _compute_statistics(column: pa.Array) -> dict[str, np.ndarray]:
    texts = RaggedArray.from_binary(column)
    word_starts, words = texts.split(is_word_byte(texts.values))
    word_lengths = words.lengths - _count_per_row(
        words, ~is_code_point_start(words.values)
    )
    row_indices = word_starts.owners()
    word_ids = _factorize_pairs(row_indices, words.distinct()[1])
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, row_indices, np.bincount(word_ids)[word_ids])

    # Word IDs are not shared between documents, so a trigram that crosses a document boundary never repeats.
    trigram_ids = _factorize_pairs(
        _factorize_pairs(word_ids[:-2], word_ids[1:-1]), word_ids[2:]
    )
    is_repeated = np.bincount(trigram_ids)[trigram_ids] > 1
    in_repeated_trigram = np.zeros(len(words), bool)
    for offset in range(3):
        in_repeated_trigram[offset : offset + len(is_repeated)] |= is_repeated

    line_starts, lines = texts.split(texts.values != ord("\n"))
    word_bounds = np.searchsorted(
        word_starts.values, [line_starts.values, line_starts.values + lines.lengths]
    )
    has_word = word_bounds[1] > word_bounds[0]
    line_ids = _factorize_pairs(line_starts.owners(), lines.distinct()[1])
    class_ids = _BYTE_TO_CLASS[texts.values]
    return {
        "n_words": word_starts.lengths,
        "word_chars": word_starts.holding(word_lengths).sums(),
        "n_short_words": word_starts.holding(word_lengths <= 3).sums(),
        "n_distinct_words": word_starts.holding(_is_first_occurrence(word_ids)).sums(),
        "n_top_word": top_word_counts,
        "n_repeat_words": _count_per_row(word_starts, in_repeated_trigram),
        "n_lines": _count_per_row(line_starts, has_word),
        "n_dup_lines": _count_per_row(
            line_starts, has_word & ~_is_first_occurrence(line_ids)
        ),
        **{
            name: _count_per_row(texts, class_ids == class_id)
            for class_id, name in enumerate(_CHARACTER_CLASSES, 1)
        },
    }


def _count_per_row(rows: RaggedArray, mask: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), rows.bounds))


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Assign an integer code to each distinct pair, in order of first appearance."""
    return pd.factorize(first * (second.max(initial=0) + 1) + second)[0]


def _is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
