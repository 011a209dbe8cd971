import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from barmart.llm import queries, sentence_pieces
from barmart.llm.ragged import splitmix64
from barmart.llm.sentence_pieces import Vocabulary, decode, encode
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    generate_text,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(queries.resolve_tokenizer_path(queries.PIECE_MODEL))


@pytest.fixture(scope="module")
def processor():
    return sentencepiece.SentencePieceProcessor(
        model_file=queries.resolve_tokenizer_path(queries.PIECE_MODEL)
    )


def enumerate_segmentations(processor, text):
    if not text:
        yield ()
    for length in range(1, len(text) + 1):
        if (piece_id := processor.piece_to_id(text[:length])) != processor.unk_id():
            yield from (
                (piece_id, *rest)
                for rest in enumerate_segmentations(processor, text[length:])
            )


@pytest.mark.parametrize(
    ("text", "alpha"), [("there is", 0.2), ("über", 0.1), ("a  the", 0.0)]
)
def test_samples_follow_enumerated_distribution(vocabulary, processor, text, alpha):
    weights = {
        ids: math.exp(alpha * vocabulary.log_probabilities[list(ids)].sum())
        for ids in enumerate_segmentations(processor, processor.normalize(text))
    }
    n_samples = 40_000
    sampled = vocabulary.sample(
        pa.array([text.encode()] * n_samples),
        splitmix64(np.arange(n_samples)).view(np.int64),
        alpha,
    )
    observed = Counter(map(tuple, sampled.to_list().to_pylist()))
    assert len(weights) > 5 and set(observed) <= set(weights)
    for ids, weight in weights.items():
        expected = n_samples * weight / sum(weights.values())
        assert abs(observed[ids] - expected) < 5 * math.sqrt(expected) + 2


@settings(deadline=None, database=None, max_examples=150)
@given(
    st.lists(st.one_of(st.text().map(str.encode), st.binary()), min_size=1, max_size=5)
)
def test_arbitrary_bytes_round_trip_regardless_of_batching(vocabulary, texts):
    seeds = np.arange(len(texts))
    ids = vocabulary.sample(pa.array(texts, pa.binary()), seeds, 0.3)
    assert vocabulary.decode(ids).to_pylist() == texts
    unbatched_ids = vocabulary.sample(
        pa.array(texts[-1:], pa.binary()), seeds[-1:], 0.3
    )
    assert unbatched_ids[0].tolist() == ids[len(texts) - 1].tolist()


def test_chunked_sampling_matches_unchunked_sampling(vocabulary, monkeypatch):
    texts = pa.array([generate_text(seed, 400, "bb").encode() for seed in (1, 2)])
    seeds = np.array([7, -7])
    expected = vocabulary.sample(texts, seeds, 0.3).to_list()
    monkeypatch.setattr(sentence_pieces, "_LATTICE_BYTES", 100)
    assert vocabulary.sample(texts, seeds, 0.3).to_list() == expected


def test_sampling_long_words_individually_matches_batched_sampling(
    vocabulary, monkeypatch
):
    words = [
        "a" * 700,
        " " * 641 + "x",
        "theresa" * 90,
        "привет" * 50 + " or " + "=" * 65,
        "a" * 700,
    ]
    texts = pa.array([word.encode() for word in words])
    seeds = np.arange(len(words)) * 1000
    expected = vocabulary.sample(texts, seeds, 0.3).to_list()
    monkeypatch.setattr(sentence_pieces, "_LONG_WORD", 64)
    assert vocabulary.sample(texts, seeds, 0.3).to_list() == expected


def test_sampling_depends_on_key_and_seed_but_not_on_partitioning(spark, vocabulary):
    documents = spark.range(40).selectExpr(
        "id AS doc_id", "repeat('another thing ', 30) AS text"
    )

    def sample_token_ids(df, seed):
        return {
            row.doc_id: tuple(row.token_ids)
            for row in encode(df, vocabulary, seed=seed).collect()
        }

    baseline = sample_token_ids(documents.coalesce(1), 0)
    assert sample_token_ids(documents.repartition(3), 0) == baseline
    assert (
        len({*baseline.values(), *sample_token_ids(documents.coalesce(1), 1).values()})
        == 80
    )


def test_handles_edge_cases_and_conflicting_columns(
    spark, odd_documents, no_documents, vocabulary
):
    encoded_df = encode(add_conflicting_columns(odd_documents, "token_ids"), vocabulary)
    rows = encoded_df.withColumn("decoded", decode("token_ids", vocabulary)).collect()
    assert len(rows) == len(EDGE_CASE_DOCUMENTS) and all(
        row.round_trip and row.decoded == row.text for row in rows
    )
    assert [row.token_ids for row in rows[:2]] == [None, []]
    assert_columns_preserved(encoded_df)
    assert encode(no_documents, vocabulary).isEmpty()
    invalid_ids_df = spark.createDataFrame(
        [([1, 272, None, -4, 99_999, 2],)], "ids array<int>"
    )
    assert invalid_ids_df.select(decode("ids", vocabulary)).first()[0] == "the"


def test_sentencepiece_library_decodes_query_output(
    spark, realistic_folder, corpus, processor
):
    rows = queries.sampled_pieces(spark, realistic_folder).toArrow().to_pylist()
    decoded = {row["doc_id"]: processor.decode(row["token_ids"]) for row in rows}
    assert decoded == {row["doc_id"]: row["text"] for row in corpus}
    baseline_token_count = sum(
        map(len, processor.encode([row["text"] for row in corpus], num_threads=1))
    )
    assert sum(row["n_tokens"] for row in rows) < 1.35 * baseline_token_count
