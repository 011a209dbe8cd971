"""Tests for the corpus pipeline. All texts and addresses are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from barmart.llm import queries
from barmart.llm.sentence_pieces import Vocabulary, decode
from barmart.runtime import materialize_as_table
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    make_document,
    generate_text,
    add_conflicting_columns,
)


def test_pipeline_applies_every_stage(spark, tmp_path):
    rows = [
        make_document(
            key, generate_text(key, 300), source="web" if key < 40 else "books"
        )
        for key in range(50)
    ]
    rows += [
        make_document(50, "12 34 56", source="books"),
        make_document(51, generate_text(41, 300).upper(), source="books"),
        make_document(52, generate_text(42, 300) + " ka", source="books"),
        make_document(53, f"{generate_text(53, 150)} jo@example.org", None, "books"),
    ]
    spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(2).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    vocabulary = Vocabulary.load(queries.resolve_tokenizer_path(queries.PIECE_MODEL))
    result = (
        corpus_pipeline.run(spark, str(tmp_path))
        .withColumn("text", decode("token_ids", vocabulary))
        .collect()
    )

    book_counts = Counter(row.doc_id for row in result if row.source == "books")
    assert set(book_counts) == {*range(40, 50), 53} and max(book_counts.values()) == 2
    assert 35 < sum(row.source == "web" for row in result) < 40
    redacted_text = f"{generate_text(53, 150)} <EMAIL>"
    redacted_rows = {
        (row.text, row.lang, row.n_chars) for row in result if row.doc_id == 53
    }
    assert redacted_rows == {(redacted_text, "aa", len(redacted_text))}
    assert all(
        row.round_trip and (row.doc_id == 53 or row.text == rows[row.doc_id][1])
        for row in result
    )


@pytest.mark.parametrize(
    ("stage", "rows"),
    [
        (corpus_pipeline.filter_languages, 11),
        (corpus_pipeline.drop_near_duplicates, 10),
        (corpus_pipeline.redact_personal_data, len(EDGE_CASE_DOCUMENTS)),
        (corpus_pipeline.mix_sources, None),
        (corpus_pipeline.encode_pieces, len(EDGE_CASE_DOCUMENTS)),
    ],
)
def test_stage_handles_edge_cases_and_conflicting_columns(
    spark, odd_documents, no_documents, stage, rows
):
    documents = add_conflicting_columns(
        odd_documents, "lang_pred", "redacted", "epoch", "words"
    ).coalesce(2)
    result = materialize_as_table(stage(spark, documents, ""))
    assert (
        result.count() == rows
        if rows
        else result.filter(r"text RLIKE '\\S'").count() == result.count()
    )
    assert stage is corpus_pipeline.encode_pieces or result.dtypes == documents.dtypes
    assert_columns_preserved(result)
    assert stage(spark, no_documents.coalesce(1), "").isEmpty()
