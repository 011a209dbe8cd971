from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from barmart.llm import queries
from barmart.llm.feistel import permute
from barmart.llm.token_shards import (
    SPLIT_PATTERN,
    BpeTokenizer,
    read_sequences,
    write_token_shards,
)
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    make_document,
    generate_text,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def tokenizer():
    return BpeTokenizer.load(queries.resolve_tokenizer_path(queries.BYTE_PAIR_RANKS))


@pytest.fixture(scope="module")
def encoding(tokenizer):
    return tiktoken.Encoding(
        "plain",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=tokenizer.ranks,
        special_tokens={},
    )


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 1000, 4097])
def test_permute_is_bijective_for_any_size(size):
    slots = permute(np.arange(size), size, 5)
    assert sorted(slots) == list(range(size))
    assert permute(np.arange(size)[::3], size, 5).tolist() == slots[::3].tolist()


def test_permutation_is_uncorrelated_with_input_and_across_keys():
    indices = np.arange(10_000)
    correlations = np.corrcoef(
        [indices, permute(indices, 10_000, 0), permute(indices, 10_000, -1)]
    )
    assert np.abs(np.triu(correlations, 1)).max() < 0.05


@settings(deadline=None, database=None)
@given(st.lists(st.text(" \n\t\u00a0\u2003's1é!<|>endoftx"), max_size=5))
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoding, texts):
    token_ids = tokenizer.encode(
        pa.array([text.encode() for text in texts], pa.binary()), "<u2"
    )
    assert token_ids.to_list().to_pylist() == [
        encoding.encode_ordinary(text) for text in texts
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(" \n\t\x1c\x85\u00a0\u3000's1!"),
            st.sampled_from([1, 2, 63, 64, 65, 200]),
        )
    )
)
def test_splitting_long_whitespace_runs_preserves_token_ids(tokenizer, encoding, runs):
    text = "".join(character * count for character, count in runs)
    assert tokenizer.encode(pa.array([text.encode()]), "<u2")[
        0
    ].tolist() == encoding.encode_ordinary(text)


@pytest.mark.parametrize("blank", [" ", "\n", "\u00a0"])
def test_whitespace_run_over_one_million_characters_round_trips(
    tokenizer, encoding, blank
):
    text = f"before{blank * 1_100_000}after"
    assert (
        encoding.decode(tokenizer.encode(pa.array([text.encode()]), "<u2")[0].tolist())
        == text
    )


def test_edge_case_documents_round_trip_through_shards(
    odd_documents, tokenizer, encoding, tmp_path
):
    documents = add_conflicting_columns(odd_documents, "lane", "order", "slot")
    options = {
        "sequence_length": 128,
        "sequences_per_shard": 500,
        "lane_bytes": 400_000,
    }
    index = (
        write_token_shards(documents, tokenizer, str(tmp_path), **options)
        .orderBy("sequence")
        .collect()
    )
    sequences = list(read_sequences(str(tmp_path)))
    assert [row.slot for row in index] == permute(
        np.arange(len(sequences)), len(sequences), 0
    ).tolist()

    token_stream = np.concatenate(
        [sequences[row.slot][: row.n_tokens] for row in index]
    )
    document_tokens = np.split(
        token_stream, np.flatnonzero(token_stream == tokenizer.end_of_text)[:-1] + 1
    )
    text_counts = Counter(
        encoding.decode(token_ids[:-1].tolist()) for token_ids in document_tokens
    )
    assert text_counts == Counter(row[1] for row in EDGE_CASE_DOCUMENTS if row[1])

    shards = [path.read_bytes() for path in sorted((tmp_path / "shards").iterdir())]
    assert {len(shard) for shard in shards[:-1]} == {500 * 256}
    assert all(
        xxhash.xxh64_hexdigest(shards[row.shard][row.byte_offset :][:256])
        == row.checksum
        for row in index
    )
    for slot in (499, 500, 777, len(sequences)):
        assert np.array_equal(
            list(read_sequences(str(tmp_path), slot)), sequences[slot:]
        )
    with pytest.raises(FileExistsError):
        write_token_shards(documents, tokenizer, str(tmp_path))


def test_shards_depend_on_seed_but_not_on_partitioning(spark, tokenizer, tmp_path):
    documents = spark.createDataFrame(
        [make_document(doc_id, generate_text(doc_id, 30)) for doc_id in range(60)],
        DOCUMENTS_SCHEMA,
    )

    def write_and_read_shards(name, df, seed):
        write_token_shards(
            df,
            tokenizer,
            str(tmp_path / name),
            sequence_length=32,
            seed=seed,
            lane_bytes=5000,
        )
        return np.array(list(read_sequences(str(tmp_path / name)))).tobytes()

    baseline = write_and_read_shards("first", documents.coalesce(1), 0)
    assert (
        write_and_read_shards("a second one", documents.repartition(3), 0)
        == baseline
        != write_and_read_shards("third", documents.coalesce(1), 1)
    )


def test_empty_input_writes_no_shards(no_documents, tokenizer, tmp_path):
    assert write_token_shards(no_documents, tokenizer, str(tmp_path)).isEmpty()
    assert list(read_sequences(str(tmp_path))) == []


def test_query_stores_every_token(spark, realistic_folder, corpus, encoding):
    index = queries.training_shards(spark, realistic_folder).collect()
    assert sorted(row.slot for row in index) == list(range(len(index)))
    assert sum(row.n_tokens for row in index) == sum(
        len(encoding.encode_ordinary(row["text"])) + 1 for row in corpus
    )
