"""Small test corpora. All texts, addresses and numbers are synthetic."""

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "nu", "pe", "ta", "ki"],
    "bb": ["stro", "schü", "zwe", "ruß", "gry", "dft"],
    "cc": ["жи", "до", "ры", "ню", "фа", "ще"],
}


def generate_text(seed: int, n_words: int, language: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "aa",
    source: str | None = "web",
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


EDGE_CASE_DOCUMENTS = [
    make_document(1, None),
    make_document(2, ""),
    make_document(3, " \t\r\n\x0b\x0c ", None, None),
    make_document(4, "one"),
    make_document(5, "Two words \U0001f600\x00▁ é"),
    make_document(6, generate_text(1, 80)),
    make_document(6, generate_text(1, 80)),
    make_document(6, generate_text(2, 80)),
    make_document(7, generate_text(1, 80), "aa", "books"),
    make_document(None, generate_text(2, 80)),
    make_document(None, None, None, None),
    make_document(-(2**63), generate_text(3, 60, "bb"), "bb"),
    make_document(2**62, generate_text(4, 60, "cc"), "cc"),
    make_document(8, generate_text(5, 200_000)),
    make_document(9, "z" * 20_000),
    make_document(10, "12345 67890"),
]

_TYPED_COLUMN_EXPRS = {
    "seen_at": "TIMESTAMP '2024-05-06 07:08:09'",
    "tags": "map('a', array(1.50, NULL))",
    "origin": "named_struct('day', DATE '2024-05-06', 'bytes', X'00FF')",
}


def add_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns whose names conflict with output or intermediate columns, plus timestamp, map and struct columns."""
    names = (
        "row",
        "block",
        "rank",
        "salt",
        "count",
        "node",
        "key",
        "odd.name",
        *extra_columns,
    )
    return df.withColumns(
        dict.fromkeys(names, F.lit("mine"))
        | {name: F.expr(sql) for name, sql in _TYPED_COLUMN_EXPRS.items()}
    )


def assert_columns_preserved(result: DataFrame) -> None:
    """Assert that the passthrough columns are unchanged and all column names are unique."""
    assert len(set(result.columns)) == len(result.columns)
    equality_exprs = (
        f"string({name}) = string({sql})" for name, sql in _TYPED_COLUMN_EXPRS.items()
    )
    passthrough_df = result.selectExpr(
        "row",
        "block",
        "rank",
        "salt",
        "count",
        "node",
        "key",
        "`odd.name`",
        *equality_exprs,
    )
    assert {value for row in passthrough_df.collect() for value in row} == {
        "mine",
        True,
    }
