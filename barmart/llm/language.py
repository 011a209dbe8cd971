"""Word-based language identification with backoff to shorter character n-grams (Jauhiainen et al., 2016).

A word is a lowercased run of letters. An in-vocabulary word is scored by its log frequency in each language.
An out-of-vocabulary word gets the mean score of its known n-grams, using the largest n that has a match.
A text's score is the mean over all its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmart.llm.frames import limit_batch_bytes, text_bytes, with_text_fields
from barmart.llm.ragged import (
    RaggedArray,
    as_strings,
    splitmix64,
    concat_ranges,
    slice_by_size,
    is_code_point_start,
)
from barmart.runtime import broadcast_if_small, materialize_as_table

UNDETERMINED = "und"

_WHOLE_WORD = 0
_COUNT_BATCH_BYTES = 8 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Hashed word and n-gram features, with per-language log frequencies relative to an unseen feature."""

    languages: list[str]
    features: np.ndarray
    evidence: np.ndarray
    longest_gram: int

    def predict(self, texts: pa.Array) -> dict:
        """Predict a language and confidence score for each text. Used as the kernel of `identify_language`."""
        starts, words = _split_words(texts)
        word_counts = (
            starts.lengths if self.languages else np.zeros(len(texts), np.int64)
        )
        predictions = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if word_counts.any():
            words, codes = words.distinct()
            word_scores, match_weights = self._word_evidence(_pad_code_points(words))
            has_words = word_counts > 0
            totals = np.column_stack(
                [
                    starts.holding(column[codes]).sums(np.float64)
                    for column in word_scores.T
                ]
            )
            means = totals[has_words] / word_counts[has_words, None]
            coverage = (
                starts.holding(match_weights[codes]).sums(np.float64)[has_words]
                / word_counts[has_words]
            )
            predictions[has_words] = means.argmax(axis=1)
            scores[has_words] = coverage / np.exp(
                means - means.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return {
            "lang_pred": pa.array([*self.languages, UNDETERMINED]).take(predictions),
            "lang_score": scores,
        }

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.features)

    def _word_evidence(self, words: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's per-language scores and a match weight that decreases from 1 to 0 with backoff."""
        word_scores = np.zeros((len(words), len(self.languages)))
        match_weights = np.zeros(len(words))
        for ngram_size in (_WHOLE_WORD, *range(self.longest_gram, 0, -1)):
            unmatched = np.flatnonzero(match_weights == 0)
            features = _hash_features(words.take(unmatched), ngram_size)
            rows = self._index.get_indexer(features.values)
            hits = features.holding(rows >= 0).sums()
            totals = RaggedArray.from_lengths(
                self.evidence.take(rows[rows >= 0], axis=0), hits
            ).sums(np.float64)
            word_scores[unmatched] = totals / np.maximum(hits, 1)[:, None]
            match_weights[unmatched[hits > 0]] = (
                1 if ngram_size == _WHOLE_WORD else ngram_size / self.longest_gram
            )
        return word_scores, match_weights


def train_language_model(
    documents: DataFrame,
    *,
    language: str = "lang",
    text: str = "text",
    longest_gram: int = 4,
    model_size: int = 300_000,
) -> LanguageModel:
    """Train a model from word and n-gram counts over all documents with a non-null language and text.

    The model keeps the top `model_size` (language, feature) pairs by relative frequency, which bounds the data
    collected to the driver and sent to tasks. Rarer words fall back to n-grams.
    """

    def count_batch_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in batch["language"].unique():
                texts = batch["text"].filter(pc.equal(batch["language"], label))
                for chunk in slice_by_size(
                    pc.binary_length(texts).to_numpy(), _COUNT_BATCH_BYTES
                ):
                    yield from _count_features(texts[chunk], label, longest_gram)

    limit_batch_bytes(documents)
    labelled = documents.select(
        F.col(language).cast("string").alias("language"), text_bytes(text).alias("text")
    )
    partials = labelled.dropna().mapInArrow(
        count_batch_features, "language string, gram long, feature long, n double"
    )
    counts = materialize_as_table(
        partials.groupBy("language", "gram", "feature").agg(F.sum("n").alias("n"))
    )
    totals = broadcast_if_small(
        counts.groupBy("language", "gram").agg(F.sum("n").alias("total"))
    )
    log_frequency = F.log(F.col("n") / F.col("total")).alias("log_frequency")
    frequencies = counts.join(totals, ["language", "gram"]).select(
        "language", "feature", log_frequency
    )
    top_features = _select_top_features(frequencies, model_size)
    columns, languages = pd.factorize(top_features["language"], sort=True)
    rows, features = pd.factorize(top_features["feature"])
    feature_scores = np.zeros((len(features), len(languages)), np.float32)
    # Smoothing: a feature unseen in a language gets one tenth of the lowest frequency in the model.
    feature_scores[rows, columns] = (
        top_features["log_frequency"] - top_features["log_frequency"].min() + np.log(10)
    )
    return LanguageModel(
        list(languages), features.to_numpy(), feature_scores, longest_gram
    )


def identify_language(
    documents: DataFrame, model: LanguageModel, *, text: str = "text"
) -> DataFrame:
    """Add the predicted language `lang_pred` and its confidence `lang_score`, based only on the full text.

    The score ranges from 0 to 1. It is the top language's normalised per-word likelihood, discounted for words
    that match only short n-grams or nothing at all, so mixed-language text, gibberish and unseen scripts score
    low. Ties are broken by language name. Null texts and texts without letters get `und` with score 0, as do all
    texts if the model is empty. Duplicate rows get identical results, and empty input returns no rows.
    """
    return with_text_fields(
        documents, model.predict, "lang_pred string, lang_score double", text
    )


def filter_by_language_score(
    documents: DataFrame,
    model: LanguageModel,
    *,
    min_score: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Run `identify_language` and drop documents that are `und` or score below `min_score`."""
    scored = identify_language(documents, model, text=text)
    return scored.where(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("lang_score") >= min_score)
    )


def _select_top_features(features: DataFrame, top_k: int) -> pd.DataFrame:
    """Collect the `top_k` most frequent (language, feature) pairs.

    Prefilter with a histogram cutoff, since otherwise every partition would send `top_k` rows to a single task.
    """
    frequency_bin = F.floor(8 * F.col("log_frequency"))
    cutoff_bin, cumulative_count = 0, 0
    for cutoff_bin, bin_count in sorted(
        features.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        cumulative_count += bin_count
        if cumulative_count >= top_k:
            break
    ranked = features.where(frequency_bin >= cutoff_bin).orderBy(
        F.desc("log_frequency"), "feature", "language"
    )
    return ranked.limit(top_k).toArrow().to_pandas()


def _count_features(
    texts: pa.Array, language: pa.Scalar, longest_gram: int
) -> Iterator[pa.RecordBatch]:
    words, codes = _split_words(texts)[1].distinct()
    padded_words = _pad_code_points(words)
    word_counts = np.bincount(codes)
    for ngram_size in range(_WHOLE_WORD, longest_gram + 1):
        features = _hash_features(padded_words, ngram_size)
        codes, unique_features = pd.factorize(features.values)
        counts = np.bincount(codes, np.repeat(word_counts, features.lengths)).astype(
            np.float64
        )
        columns = [
            pa.repeat(language, len(counts)),
            np.full(len(counts), ngram_size),
            unique_features,
            counts,
        ]
        yield pa.record_batch(columns, ["language", "gram", "feature", "n"])


def _split_words(texts: pa.Array) -> tuple[RaggedArray, RaggedArray]:
    lowercased = RaggedArray.from_binary(pc.utf8_lower(as_strings(texts)))
    is_letter = (lowercased.values >= ord("a")) & (lowercased.values <= ord("z"))
    is_non_ascii = lowercased.values >= 0x80
    non_ascii_bytes = lowercased.values[is_non_ascii]
    codes, code_points = pd.factorize(_code_points(non_ascii_bytes))
    is_alpha = np.array([chr(code_point).isalpha() for code_point in code_points], bool)
    is_letter[is_non_ascii] = is_alpha[codes][
        np.cumsum(is_code_point_start(non_ascii_bytes)) - 1
    ]
    return lowercased.split(is_letter)


def _code_points(text: np.ndarray) -> np.ndarray:
    return np.frombuffer(text.tobytes().decode().encode("utf-32-le"), "<u4")


def _pad_code_points(words: RaggedArray) -> RaggedArray:
    """Return each word's code points, zero-padded on both sides so n-grams capture word boundaries."""
    lengths = words.holding(is_code_point_start(words.values)).sums()
    padded = RaggedArray.from_lengths(
        np.zeros(lengths.sum() + 2 * len(words), np.uint64), lengths + 2
    )
    padded.values[concat_ranges(padded.starts + 1, lengths)] = _code_points(
        words.values
    )
    return padded


def _hash_features(words: RaggedArray, ngram_size: int) -> RaggedArray:
    """Hash the n-grams of each padded word, or the entire word if `ngram_size` is `_WHOLE_WORD`."""
    if ngram_size == _WHOLE_WORD:
        positional_hashes = splitmix64(
            words.values | concat_ranges(0, words.lengths).astype(np.uint64) << 32
        )
        return RaggedArray(
            words.holding(positional_hashes).sums(np.uint64).view(np.int64),
            np.arange(len(words) + 1),
        )
    # Skip the padding for unigrams, since it carries no information on its own.
    margin = int(ngram_size == 1)
    counts = np.maximum(words.lengths - 2 * margin - ngram_size + 1, 0)
    starts = concat_ranges(words.starts + margin, counts)
    hashes = np.full(len(starts), ngram_size, np.uint64)
    for offset in range(ngram_size):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += words.values[offset:][starts]
    return RaggedArray.from_lengths(hashes.view(np.int64), counts)
