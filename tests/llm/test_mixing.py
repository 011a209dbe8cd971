import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from barmart.llm import queries
from barmart.llm.mixing import find_temperature, mix_sources
from tests.llm.samples import assert_columns_preserved, add_conflicting_columns

SOURCE_SIZES = np.array([1_000_000, 50_000, 20_000, 1_000])


@pytest.fixture(scope="module")
def sources(spark):
    return spark.createDataFrame(
        [(int(size),) for size in SOURCE_SIZES], "tokens long"
    ).coalesce(1)


def weights(temperature):
    return SOURCE_SIZES**temperature.exponent / temperature.normaliser


def test_bisection_reaches_target_entropy(sources):
    source_weights = weights(find_temperature(sources, 0.8, math.inf))
    assert source_weights.sum() == pytest.approx(1)
    assert -(source_weights * np.log(source_weights)).sum() == pytest.approx(
        0.8 * math.log(4), abs=1e-5
    )


def test_bisection_respects_repetition_limit(sources):
    source_weights = weights(find_temperature(sources, 0.8, 4, budget=500_000))
    assert 3.9999 < (500_000 * source_weights / SOURCE_SIZES).max() <= 4
    with pytest.raises(ValueError, match="cannot fill"):
        find_temperature(sources, 0.8, 2, budget=10**7)


def test_exponent_is_bounded_by_uniform_and_proportional_sampling(sources):
    assert find_temperature(sources, 1.0, math.inf).exponent == 0
    assert find_temperature(sources, 0.01, math.inf).exponent == 1


def test_sampling_fills_each_source_budget_epoch_by_epoch(spark):
    documents = spark.range(3000).selectExpr(
        "id AS doc_id",
        "CASE WHEN id < 100 THEN NULL WHEN id < 600 THEN 'books' ELSE 'web' END AS source",
    )

    def sample_mixture(df, seed=0):
        mixed_df = mix_sources(
            df,
            max_repeats=20,
            budget=15_000,
            tokens=F.col("doc_id") % 10 + 1,
            seed=seed,
        )
        return (
            mixed_df.fillna({"source": "none"})
            .toPandas()
            .sort_values(["mix_position", "source"], ignore_index=True)
        )

    samples = sample_mixture(documents)
    for source, size in {"none": 100, "books": 500, "web": 2400}.items():
        source_samples = samples[samples.source == source]
        assert 4990 < source_samples.n_tokens.sum() <= 5000 and np.allclose(
            source_samples.source_weight, 1 / 3
        )
        assert np.allclose(
            source_samples.mix_position * 5000,
            source_samples.n_tokens.cumsum() - source_samples.n_tokens,
        )
        assert not source_samples.duplicated(["doc_id", "epoch"]).any()
        assert source_samples.groupby("epoch").size().tolist()[:-1] == [size] * int(
            5000 / (5.5 * size)
        )
    epoch_orderings = (
        samples[samples.source == "none"].groupby("epoch").doc_id.agg(tuple)
    )
    assert epoch_orderings.nunique() == len(epoch_orderings)
    assert sample_mixture(documents.repartition(5)).equals(samples)
    assert set(sample_mixture(documents, seed=1).doc_id) != set(samples.doc_id)


def test_handles_edge_cases_and_conflicting_columns(odd_documents, no_documents):
    result = mix_sources(
        add_conflicting_columns(odd_documents, "epoch", "tokens"), max_repeats=1
    )
    non_blank_df = odd_documents.where(r"text RLIKE '\\S'")
    assert Counter(result.select(odd_documents.columns).collect()) == Counter(
        non_blank_df.collect()
    )
    assert_columns_preserved(result)
    assert mix_sources(no_documents).isEmpty()


def test_query_balances_sources_without_python_udfs(
    spark, realistic_folder, corpus, capsys
):
    result = queries.source_mixture(spark, realistic_folder)
    result.explain()
    plan = capsys.readouterr().out
    assert "Window" in plan and not any(
        node in plan for node in ("Python", "Pandas", "Arrow", "RDD")
    )
    tokens_before = Counter()
    for row in corpus:
        tokens_before[row["source"]] += len(row["text"].split())
    tokens_after = dict(result.groupBy("source").sum("n_tokens").collect())
    assert all(
        tokens_after[source] <= 1.25 * n_tokens + 1
        for source, n_tokens in tokens_before.items()
    )
    assert (
        np.std(list(tokens_after.values())) < np.std(list(tokens_before.values())) / 2
    )
