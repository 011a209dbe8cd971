import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import regex

from barmart.llm import queries
from barmart.llm.language import (
    identify_language,
    filter_by_language_score,
    train_language_model,
)
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    assert_columns_preserved,
    make_document,
    generate_text,
    add_conflicting_columns,
)

TRAINING_DOCUMENTS = [
    make_document(seed, generate_text(seed, 12, lang), lang)
    for lang in SYLLABLES
    for seed in range(3)
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        spark.createDataFrame(TRAINING_DOCUMENTS, DOCUMENTS_SCHEMA)
    )


def features(word, ngram_size):
    padded = word if ngram_size == 1 else f" {word} "
    return (
        [
            padded[start : start + ngram_size]
            for start in range(len(padded) - ngram_size + 1)
        ]
        if ngram_size
        else [word]
    )


def reference_language_prediction(text):
    counts = defaultdict(Counter)
    for _, sample, lang, *_ in TRAINING_DOCUMENTS:
        for word in sample.split():
            for ngram_size in range(5):
                counts[lang, ngram_size].update(features(word, ngram_size))
    unseen_frequency = (
        min(min(counter.values()) / counter.total() for counter in counts.values()) / 10
    )

    def compute_log_frequencies(feature, ngram_size):
        return [
            math.log(
                counts[lang, ngram_size][feature] / counts[lang, ngram_size].total()
                or unseen_frequency
            )
            for lang in SYLLABLES
        ]

    words = regex.findall(r"\p{L}+", text.lower())
    scores = []
    coverage = 0
    for word in words:
        for ngram_size in (0, 4, 3, 2, 1):
            known_features = [
                feature
                for feature in features(word, ngram_size)
                if any(counts[lang, ngram_size][feature] for lang in SYLLABLES)
            ]
            if known_features:
                scores.append(
                    np.mean(
                        [
                            compute_log_frequencies(feature, ngram_size)
                            for feature in known_features
                        ],
                        axis=0,
                    )
                )
                coverage += (ngram_size or 4) / 4
                break
    likelihoods = np.exp(np.sum(scores, axis=0) / len(words))
    return list(SYLLABLES)[
        likelihoods.argmax()
    ], likelihoods.max() / likelihoods.sum() * coverage / len(words)


def test_backoff_matches_reference(spark, model):
    texts = [generate_text(50, 9, lang) for lang in SYLLABLES]
    texts += [
        "KALO, жидо! 12 stro",
        "qkq",
        "xzwx 日本",
        "ДОРЫ—ka",
        f"{generate_text(1, 4)} {generate_text(2, 5, 'bb')}",
    ]
    rows = identify_language(
        spark.createDataFrame([(text,) for text in texts], "text string"), model
    ).collect()
    for row in rows:
        assert (
            row.lang_pred,
            pytest.approx(row.lang_score, abs=1e-5),
        ) == reference_language_prediction(row.text)


def test_rejects_non_alphabetic_unknown_garbled_and_mixed_language_texts(spark, model):
    texts = [
        generate_text(60, 30, "cc"),
        None,
        "12 - 34 ²",
        "日本語 の 文章",
        "ka stro жи",
        "xqzw hcvf jwgb",
    ]
    documents = spark.createDataFrame(
        [make_document(*row) for row in enumerate(texts)], DOCUMENTS_SCHEMA
    )
    assert [
        (row.doc_id, row.lang_pred)
        for row in filter_by_language_score(documents, model).collect()
    ] == [(0, "cc")]


def test_pruned_model_keeps_most_frequent_features(spark, model):
    pruned_model = train_language_model(
        spark.createDataFrame(TRAINING_DOCUMENTS, DOCUMENTS_SCHEMA), model_size=40
    )
    assert np.count_nonzero(pruned_model.evidence) == 40
    max_evidence = model.evidence.max(axis=1)
    is_retained = np.isin(model.features, pruned_model.features)
    assert max_evidence[is_retained].min() >= max_evidence[~is_retained].max()


def test_handles_edge_cases_and_conflicting_columns(odd_documents, no_documents):
    documents = add_conflicting_columns(odd_documents, "lang_pred", "language")
    result = identify_language(documents, train_language_model(documents))
    for row in result.collect():
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred == (row.lang if has_letter else "und")
        assert 0 < row.lang_score <= 1 if has_letter else row.lang_score == 0
    assert_columns_preserved(result)
    untrained_model = train_language_model(no_documents)
    assert identify_language(no_documents, untrained_model).isEmpty()
    assert {
        row.lang_pred
        for row in identify_language(odd_documents, untrained_model).collect()
    } == {"und"}


def test_query_is_accurate_on_held_out_documents(spark, realistic_folder, corpus):
    true_labels = {row["doc_id"]: row["lang"] for row in corpus}
    rows = queries.languages(spark, realistic_folder).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        key: zlib.crc32(b"%d" % key) % 4 == 2 for key in true_labels
    }
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )
