"""Corpus preprocessing: language filtering, near-deduplication, PII redaction, source mixing and tokenization.

Every stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but the last
preserve the document schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barmart.llm import language, mixing, pii, sentence_pieces, simhash
from barmart.llm.frames import wrap_row
from barmart.llm.pii_examples import generate_examples
from barmart.llm.queries import PIECE_MODEL, resolve_tokenizer_path
from barmart.runtime import materialize_as_table


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language can be identified, and fill missing `lang` values with the prediction.

    The model is trained on documents that have a `lang` label; if there are none, no language is identified.
    Documents with null or empty text are dropped.
    """
    model = language.train_language_model(docs)
    filtered = language.filter_by_language_score(
        docs.select("text", wrap_row(docs)), model
    )
    return filtered.withColumn(
        "row", F.col("row").withField("lang", F.coalesce("row.lang", "lang_pred"))
    ).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash within a Hamming distance of 3, keeping the row with the smallest id per cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. All rows are kept, and null text stays null."""
    tagger = pii.train_tagger(generate_examples(spark))
    tagged = pii.detect_pii(docs.select("text", wrap_row(docs)), tagger)
    row = (
        F.col("row")
        .withField("text", F.col("redacted"))
        .withField("n_chars", F.length("redacted").cast("long"))
    )
    return tagged.withColumn("row", row).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to balance sources while preserving total size. A document appears once per time it is sampled.

    Null is treated as its own source, and documents with no words are never sampled.
    """
    with_word_counts = docs.select(
        "doc_id", "source", mixing.word_count().alias("words"), wrap_row(docs)
    )
    return mixing.mix_sources(with_word_counts, tokens=F.col("words")).select("row.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with sampled `token_ids` (null for null text). `round_trip` flags lossless decoding."""
    vocabulary = sentence_pieces.Vocabulary.load(resolve_tokenizer_path(PIECE_MODEL))
    return sentence_pieces.encode(docs, vocabulary).drop("text")


STAGES = [
    ("language_id", filter_languages),
    ("simhash_dedup", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output to shared storage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs
