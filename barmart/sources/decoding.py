"""Parse JSON responses and CSV lines into typed candles. Malformed input is flagged and never fails a scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barmart.functions.values import nan_as_null
from barmart.runtime import is_small, materialize
from barmart.tables import CANDLES, VALUES

_VALUE_FIELDS = ", ".join(f"{name} {CANDLES.columns[name]}" for name in VALUES)

# `begin` is read as a variant because a string field would coerce numbers and objects to text.
_JSON_CANDLES = f"array<struct<`begin` variant, {_VALUE_FIELDS}>>"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Patterns for a well-formed line. Spark's CSV parser alone would also accept `Inf`, `1d` or a stray quote.
_CSV_TEXT = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_CSV_DECIMAL = r"(?:NaN|[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?)?"
_CSV_INTEGER = r"(?:[+-]?\d++)?"
_CSV_LINE = (
    rf'^{_CSV_TEXT},{_CSV_TEXT}(?:,(?:"{_CSV_DECIMAL}"|{_CSV_DECIMAL})){{4}}'
    rf',(?:"{_CSV_INTEGER}"|{_CSV_INTEGER})\z'
)
_CSV_FIELDS = ("ticker", "begin", *VALUES)
_CSV_CANDLE = f"ticker string, `begin` string, {_VALUE_FIELDS}, unparsed string"
_CSV_OPTIONS = {"escape": '"', "columnNameOfCorruptRecord": "unparsed"}


def decode_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate responses and explode them into one row per array element, with a 1-based `position`.

    A field with the wrong JSON type becomes null without affecting the others. A body that is not a single
    array of objects yields one row with position 0 and `readable` set to false.
    """
    body = F.col("body")
    candles = F.when(
        _is_array_of_objects(body), F.from_json(body, _JSON_CANDLES, _STRICT_JSON)
    )
    exploded = _deduplicate_responses(responses).select(
        "*",
        F.posexplode(candles.otherwise(F.array(F.lit(None)))).alias("index", "candle"),
    )
    is_readable = F.isnotnull("candle")
    begin = F.col("candle.begin")
    return exploded.select(
        "response_id",
        F.when(is_readable, F.col("index") + 1).otherwise(0).alias("position"),
        "ticker",
        is_readable.alias("readable"),
        F.when(F.schema_of_variant(begin) == "STRING", begin.cast("string")).alias(
            "begin"
        ),
        *(f"candle.{name}" for name in VALUES),
        "fetched_at",
    )


def decode_csv_lines(lines: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Parse each data line into seven typed fields, or `bad_line` if malformed. `carry` columns pass through."""
    text = F.col("line_text")
    parsed = lines.filter((F.col("line_no") != 1) & (text != "")).select(
        "*",
        _prevent_inlining(
            F.when(text.rlike(_CSV_LINE), F.from_csv(text, _CSV_CANDLE, _CSV_OPTIONS))
        ).alias("candle"),
    )
    is_well_formed = F.isnotnull("candle") & F.isnull("candle.unparsed")
    return parsed.select(
        "file_id",
        *carry,
        *(
            F.when(is_well_formed, F.col("candle")[name]).alias(name)
            for name in _CSV_FIELDS
        ),
        F.when(~is_well_formed, text).alias("bad_line"),
    ).withColumns(nan_as_null())


def _deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate by `response_id`. If the duplicate IDs can be broadcast, only their bodies are shuffled."""
    key = ["response_id"]
    duplicate_ids = materialize(
        responses.groupBy(key).count().filter("count > 1").select(key)
    )
    if not is_small(duplicate_ids):
        return responses.dropDuplicates(key)
    unique, duplicates = (
        responses.join(F.broadcast(duplicate_ids), key, how)
        for how in ("left_anti", "left_semi")
    )
    return unique.unionByName(duplicates.dropDuplicates(key))


def _prevent_inlining(expr: Column) -> Column:
    """Wrap `expr` in a single-row generator so a downstream filter cannot inline and re-evaluate it."""
    return F.explode(F.array(expr))


def _is_array_of_objects(body: Column) -> Column:
    """Check whether the entire body is a single JSON array of objects. Treat a null result as false.

    Spark's parser tolerates errors inside requested fields, so this pass requests none of the body's fields.
    It also stops after the first complete value and ignores trailing text. To detect that, the body is wrapped
    in an outer array, followed by a sentinel holding its hash, which is reached only if the body is one value.
    """
    sentinel = F.xxhash64(body)
    wrapped = F.concat(
        F.lit("["),
        body,
        F.lit(',[{"end marker":'),
        sentinel.cast("string"),
        F.lit("}]]"),
    )
    parsed = F.from_json(
        wrapped, "array<array<struct<`end marker` bigint>>>", _STRICT_JSON
    )

    def is_well_formed(arrays: Column) -> Column:
        elements = F.get(arrays, 0)
        trailer = F.get(arrays, 1)
        return F.forall(elements, F.isnotnull) & (
            F.get(trailer, 0)["end marker"] == sentinel
        )

    return F.exists(F.array(parsed), is_well_formed)
