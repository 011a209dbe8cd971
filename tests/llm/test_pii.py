"""Tests for PII detection and redaction. All names, addresses, numbers and keys are synthetic."""

import hashlib
import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from barmart.llm import queries
from barmart.llm.crf import Crf, Sequences, train_crf
from barmart.llm.pii import PATTERN_KINDS, detect_pii, find_pattern_spans, train_tagger
from barmart.llm.pii_examples import EXAMPLE_SCHEMA, generate_examples
from barmart.llm.ragged import RaggedArray
from tests.llm.samples import assert_columns_preserved, add_conflicting_columns


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(generate_examples(spark))


def reference_pii_matches(text):
    def extract_digits(match):
        return re.sub(r"[^0-9]", "", match)

    def is_luhn_valid(number):
        doubled = "".join(
            str(int(digit) * (1 + position % 2))
            for position, digit in enumerate(reversed(number))
        )
        return sum(map(int, doubled)) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 12 <= len(extract_digits(match)) <= 19
            and is_luhn_valid(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_pattern_spans_match_reference():
    rng = random.Random(0)
    parts = [
        "1",
        "25",
        "256",
        "007",
        "4111",
        "1111",
        ".",
        ".",
        ".1",
        "-",
        " ",
        "+1",
        "(",
        "@",
        "a",
        "é",
        "b.c",
        "٣",
    ]
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(5000)]
    expected = [reference_pii_matches(text) for text in texts]
    assert [
        [span[:3] for span in find_pattern_spans(text)] for text in texts
    ] == expected
    assert {span[0] for spans in expected for span in spans} == set(PATTERN_KINDS)
    assert find_pattern_spans("7" * 500_000 + " " + "a" * 500_000 + "@") == []


def test_viterbi_finds_highest_scoring_path():
    rng = np.random.default_rng(0)
    token_types = RaggedArray.from_lengths(
        rng.integers(0, 4, 16), np.array([3, 0, 6, 1, 6])
    )
    feature_names = ["a", "b", "c", "d", "boundary"]
    crf = Crf(
        {name: row for row, name in enumerate(feature_names)},
        rng.normal(size=(6, 5, 3)),
        2 * rng.normal(size=(3, 3)),
    )

    def find_best_path(sequence):
        padded = [4, 4, *sequence, 4, 4]
        return max(
            itertools.product(range(3), repeat=len(sequence)),
            key=lambda path: sum(
                crf.transitions[pair] for pair in itertools.pairwise(path)
            )
            + sum(
                crf.weights[padded[position + offset], offset, label]
                for position, label in enumerate(path)
                for offset in range(5)
            ),
        )

    expected = [
        label
        for row in range(len(token_types))
        for label in find_best_path(token_types[row])
    ]
    assert (
        crf.viterbi(
            Sequences(token_types, [(name,) for name in feature_names[:4]])
        ).tolist()
        == expected
    )


def test_crf_learns_labels_from_transitions_alone():
    token_types = RaggedArray.from_lengths(np.zeros(19, np.int64), np.array([9, 10]))
    crf = train_crf(
        Sequences(token_types, [("same",)]), np.r_[np.arange(9), np.arange(10)] % 3, 3
    )
    longer_sequence = Sequences(
        RaggedArray.from_lengths(np.zeros(16, np.int64), np.array([16])), [("same",)]
    )
    assert crf.viterbi(longer_sequence).tolist() == [
        position % 3 for position in range(16)
    ]


def test_tagger_is_accurate_on_held_out_examples(spark, tagger):
    rows = generate_examples(spark, 1500, seed=1).collect()
    expected = {
        (row_index, *span) for row_index, row in enumerate(rows) for span in row.spans
    }
    predicted = {
        (row_index, *span[:3])
        for row_index, span in tagger.spans(pa.array([row.text for row in rows]))
    }
    assert len(predicted & expected) > 0.97 * max(len(predicted), len(expected))


def test_redacts_known_examples(spark, tagger):
    cases = {
        "Écrivez à zoé.k@mail.example.org, merci": "Écrivez à <EMAIL>, merci",
        "Ask Dr. Ada Quill or call (415) 555-0134 today.": "Ask Dr. <NAME> or call <PHONE> today.",
        "Ring +1 (415) 555-0134 from 10.0.0.12\n4111 1111 1111 1111": "Ring <PHONE> from <IP>\n<CARD>",
        "Sent to 12 Larch Street by jo [at] example [dot] org": "Sent to <ADDRESS> by <EMAIL>",
        'set token = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b" now': 'set token = "<SECRET>" now',
    }
    non_pii_texts = [
        "Order 4111111111111112 of 2024-03-09, version 2.0.1",
        "The New York Times at 300.1.1.1 on 3 May",
    ]
    cases |= {text: text for text in non_pii_texts}
    rows = detect_pii(
        spark.createDataFrame([(text,) for text in cases], "text string"), tagger
    ).collect()
    assert {row.text: row.redacted for row in rows} == cases
    assert list(map(tuple, rows[0].pii_spans)) == [
        ("email", 10, 32, False),
        ("email", 13, 32, True),
    ]


def test_handles_edge_cases_and_conflicting_columns(
    spark, odd_documents, no_documents, tagger
):
    result = detect_pii(
        add_conflicting_columns(odd_documents, "redacted", "pii_spans"), tagger
    )
    assert all(
        row.redacted == row.text and row.pii_spans == [] for row in result.collect()
    )
    assert_columns_preserved(result)
    assert detect_pii(no_documents, tagger).isEmpty()
    for examples in ([], [(None, None), ("", []), ("word", None)]):
        untrained_tagger = train_tagger(spark.createDataFrame(examples, EXAMPLE_SCHEMA))
        assert list(untrained_tagger.spans(pa.array(["Dr. Ada Quill", ""]))) == []


def test_query_reports_all_pattern_matches_and_ignores_non_pii_text(
    spark, realistic_folder, corpus
):
    rows = {
        row.doc_id: row
        for row in queries.personal_data(spark, realistic_folder).collect()
    }
    assert len(rows) == len(corpus)
    for document in corpus:
        row, matches = rows[document["doc_id"]], sorted(
            reference_pii_matches(document["text"]), key=lambda span: span[1]
        )
        pattern_spans = [":".join(map(str, span)) for span in matches]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(pattern_spans).encode()).hexdigest()
        )
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in matches) for kind in PATTERN_KINDS
        ]
        secret_spans = [
            f"secret:{match.start(1)}:{match.end(1)}"
            for match in re.finditer(r'token = "(\w+)"', document["text"])
        ]
        assert set(pattern_spans + secret_spans) <= set(row.spans.split(","))
        assert (
            pattern_spans or secret_spans or "@" in document["text"] or row.spans == ""
        )
