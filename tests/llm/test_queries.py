"""Tests for the corpus queries on empty tables."""

import inspect
from functools import partial

import pyarrow.parquet as pq

import corpus_pipeline
from barmart.llm import queries
from barmart.runtime import run_concurrently

QUERIES = [
    function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
]


def test_queries_return_no_rows_for_empty_tables(spark, realistic_folder, tmp_path):
    for name in (
        "documents.parquet",
        "embeddings.parquet",
        "pages.parquet",
        "labels.parquet",
    ):
        pq.write_table(
            pq.read_schema(f"{realistic_folder}/{name}").empty_table(), tmp_path / name
        )

    def run_query(query):
        return query(spark, str(tmp_path)).collect()

    assert (
        run_concurrently(
            spark,
            [partial(run_query, query) for query in (*QUERIES, corpus_pipeline.run)],
        )
        == [[]] * 11
    )
