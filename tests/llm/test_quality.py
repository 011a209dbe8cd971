import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq

from barmart.llm import queries
from barmart.llm.boosting import fit_boosted_trees
from barmart.llm.frames import WORD_PATTERN
from barmart.llm.quality import score_quality, train_quality_model, with_statistics
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    add_conflicting_columns,
)

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_quality_metrics(text):
    text = text or ""
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_statistics_match_hand_computed_values(spark):
    text = "a b c\n \na b c\n \na b c \nÉtés #7! OK"
    row = (
        with_statistics(spark.createDataFrame([(text,)], "text string"))
        .drop("text")
        .first()
    )
    assert row.asDict() == {
        "n_words": 11,
        "word_chars": 19,
        "n_short_words": 10,
        "n_distinct_words": 5,
        "n_top_word": 3,
        "n_repeat_words": 9,
        "n_lines": 4,
        "n_dup_lines": 1,
        "n_symbols": 1,
        "n_capitals": 2,
        "n_digits": 1,
        "n_exclamations": 1,
    }


def test_monotonic_constraints_hold_on_non_monotonic_data():
    rng = np.random.default_rng(0)
    features = rng.random((3000, 3))
    labels = (
        np.sin(9 * features[:, 0]) + 2 * features[:, 0] - np.cos(7 * features[:, 1])
        > 2 * features[:, 2]
    ) * 1.0

    def compute_probability_deltas(model, feature_index):
        grid = np.repeat(features[:40], 50, axis=0)
        grid[:, feature_index] = np.tile(np.linspace(0, 1, 50), 40)
        return np.diff(model.probabilities(grid).reshape(40, 50))

    unconstrained = fit_boosted_trees(
        features[:2000], labels[:2000], np.array([0, 0, 0])
    )
    assert (
        np.mean((unconstrained.probabilities(features[2000:]) > 0.5) == labels[2000:])
        > 0.93
    )
    assert (
        compute_probability_deltas(unconstrained, 0).min() < -0.05
        and compute_probability_deltas(unconstrained, 1).max() > 0.05
    )
    constrained = fit_boosted_trees(features, labels, np.array([1, -1, 0]))
    assert (
        compute_probability_deltas(constrained, 0).min() >= -1e-12
        and compute_probability_deltas(constrained, 0).max() > 0.05
    )
    assert compute_probability_deltas(constrained, 1).max() <= 1e-12


def test_model_is_accurate_on_held_out_labels(spark, realistic_folder):
    documents, labels = (
        spark.read.parquet(f"{realistic_folder}/{name}.parquet")
        for name in ("documents", "labels")
    )
    model = train_quality_model(documents, labels.filter("doc_id % 3 > 0"))
    rows = (
        score_quality(documents, model)
        .join(labels.filter("doc_id % 3 = 0"), "doc_id")
        .collect()
    )
    for label, min_recall in ((0, 0.8), (1, 0.97)):
        assert (
            np.mean(
                [
                    (row.quality_score >= 0.5) == label
                    for row in rows
                    if row.quality == label
                ]
            )
            >= min_recall
        )


def test_handles_edge_cases_and_conflicting_columns(spark, odd_documents, no_documents):
    labels = spark.createDataFrame(
        [(6, 1), (6, 1), (1, 0), (None, 1), (7, None)], "doc_id long, quality int"
    )
    documents = add_conflicting_columns(odd_documents, "kept", "label", "n_words")
    result = score_quality(
        documents, train_quality_model(documents, labels, max_examples=4)
    )
    assert list(map(tuple, result.select(*BASE_METRIC_COLUMNS).collect())) == [
        reference_quality_metrics(row[1]) for row in EDGE_CASE_DOCUMENTS
    ]
    assert_columns_preserved(result)
    untrained_model = train_quality_model(no_documents, labels)
    assert score_quality(no_documents, untrained_model).isEmpty()
    assert (
        score_quality(odd_documents, untrained_model)
        .filter("kept = base_failed")
        .isEmpty()
    )


def test_query_matches_reference_and_agrees_with_labels(
    spark, realistic_folder, corpus
):
    rows = {
        row.doc_id: row
        for row in queries.quality_verdicts(spark, realistic_folder).collect()
    }
    expected = {row["doc_id"]: reference_quality_metrics(row["text"]) for row in corpus}
    assert {
        key: tuple(row[name] for name in BASE_METRIC_COLUMNS)
        for key, row in rows.items()
    } == expected
    assert not any(row.kept and row.base_failed for row in rows.values())
    labels = pq.read_table(f"{realistic_folder}/labels.parquet").to_pylist()
    labeled_rows = [(rows[label["doc_id"]], label["quality"]) for label in labels]
    assert (
        np.mean(
            [
                row.kept == quality
                for row, quality in labeled_rows
                if not row.base_failed
            ]
        )
        > 0.95
    )
