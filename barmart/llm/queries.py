"""Queries that run each corpus operator on a full table in `folder` with its production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barmart.llm import (
    embeddings,
    language,
    mixing,
    passages,
    pii,
    quality,
    sentence_pieces,
    simhash,
    token_shards,
    urls,
)
from barmart.llm.pii_examples import generate_examples
from barmart.runtime import materialize_as_table, new_scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_PAIR_RANKS = "byte_bpe_50k.tiktoken"
URL_RULES = (
    urls.Rule(urls.BLOCK, "net"),
    urls.Rule(urls.ALLOW, "example.net", "/en/"),
    urls.Rule(urls.BLOCK, "example.com", "/de/"),
    urls.Rule(urls.ALLOW, "org", "/fr/"),
)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-byte substrings that occur in earlier documents and return per-document deduplication statistics."""
    documents = _read_table(spark, folder, "documents").select("doc_id", "text")
    return passages.remove_repeated_passages(documents).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Resample documents to balance sources within the repetition limit, returning one row per sampled copy."""
    documents = _read_table(spark, folder, "documents")
    token_counts = materialize_as_table(
        documents.select("doc_id", "source", mixing.word_count().alias("n_tokens"))
    )
    return mixing.mix_sources(token_counts, tokens=F.col("n_tokens"))


def sampled_pieces(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Sample a SentencePiece segmentation of each document and report whether it decodes to the original text."""
    vocabulary = sentence_pieces.Vocabulary.load(
        resolve_tokenizer_path(PIECE_MODEL, tokenizers)
    )
    encoded_df = sentence_pieces.encode(
        _read_table(spark, folder, "documents"), vocabulary
    )
    return encoded_df.select(
        "doc_id", F.array_size("token_ids").alias("n_tokens"), "token_ids", "round_trip"
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII pattern match counts, a hash of those matches, and all pattern and tagger spans."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_matches, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    pattern_matches = F.filter("pii_spans", lambda span: span.by_pattern)
    tagger = pii.train_tagger(generate_examples(spark))
    return pii.detect_pii(_read_table(spark, folder, "documents"), tagger).select(
        "doc_id",
        *map(count_matches, pii.PATTERN_KINDS),
        F.sha2(format_spans(pattern_matches), 256).alias("base_sha256"),
        format_spans(F.col("pii_spans")).alias("spans"),
    )


def training_shards(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Write all documents as binary token shards to the shared scratch directory and return the sequence index."""
    tokenizer = token_shards.BpeTokenizer.load(
        resolve_tokenizer_path(BYTE_PAIR_RANKS, tokenizers)
    )
    output_path = new_scratch_path(spark, "token-shards")
    return token_shards.write_token_shards(
        _read_table(spark, folder, "documents"), tokenizer, output_path
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first document in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(_read_table(spark, folder, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page as allowed or blocked using `URL_RULES`, falling back to its host's link graph scores."""
    verdicts_df = urls.filter_urls(_read_table(spark, folder, "pages"), URL_RULES)
    return verdicts_df.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's count of near duplicates with the same label and the first vector in its group."""
    return embeddings.find_near_duplicate_vectors(
        _read_table(spark, folder, "embeddings")
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    documents = _read_table(spark, folder, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = language.train_language_model(documents.filter(~held_out))
    return language.identify_language(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and a classifier trained on `labels`."""
    documents = _read_table(spark, folder, "documents")
    model = quality.train_quality_model(documents, _read_table(spark, folder, "labels"))
    stats_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scored_df = quality.score_quality(documents, model)
    return scored_df.select(
        "doc_id", *stats_columns, "base_failed", "kept", "quality_score"
    )


def resolve_tokenizer_path(name: str, tokenizers: str | None = None) -> str:
    """Return the path to a vocabulary file in the `tokenizers` directory, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def _read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")
