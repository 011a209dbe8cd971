"""PII detection and redaction using four validated regex patterns and a word-shape CRF for other PII types.

The tagger treats each line as a sequence of words. Its only features are word shape (letters, digit groups,
punctuation, case and length) and a small set of context keywords, so it cannot memorise PII values.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmart.llm.crf import Crf, Sequences, train_crf
from barmart.llm.frames import text_bytes, with_text_fields
from barmart.llm.ragged import (
    RaggedArray,
    as_strings,
    is_word_byte,
    run_bounds,
    is_code_point_start,
)

PATTERN_KINDS = ("email", "ip", "card", "phone")

# Keywords that indicate the type of a nearby value. These are the tagger's only lexical features.
CONTEXT_KEYWORDS = """
    [at] (at) [dot] (dot) call tel tél telefon phone mobile token api_key key password secret bearer
    commit sha256 version mr mrs ms dr herr frau mme sra name street avenue road lane rue straße calle
    ssn passport dni
""".split()

# The email and IP patterns consume a non-matching run in one step. Retrying from each character would find no
# additional matches and would take quadratic time.
_EMAIL_PATTERN = re.compile(
    r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"
)
_IP_PATTERN = re.compile(r"[0-9]++((?:\.[0-9]++){3})?")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_PUNCTUATION = "!\"#$%&'()*,.:;<>?[]`{|}"
_BYTE_TO_SHAPE = np.frombuffer(
    re.sub(rb"[0-9]", b"d", re.sub(rb"[A-Za-z\x80-\xff]", b"x", bytes(range(256)))),
    np.uint8,
)
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "by_pattern": pa.bool_(),
    }
)


class Span(NamedTuple):
    """A PII span with code point offsets. The end offset is exclusive."""

    kind: str
    start: int
    end: int
    by_pattern: bool


@dataclass(frozen=True)
class Tagger:
    """CRF-based PII tagger. Label 0 means no PII, and label `i + 1` maps to `kinds[i]`."""

    kinds: list[str]
    crf: Crf

    def spans(self, texts: pa.Array) -> Iterator[tuple[int, Span]]:
        """Yield (row index, span) for each run of words with the same PII label within a line."""
        words = _TokenizedTexts(texts)
        labels = self.crf.viterbi(words.sequences)
        bounds = run_bounds(labels + words.lines.owners() * (len(self.kinds) + 1))
        is_pii = labels[bounds[:-1]] > 0
        first_words = bounds[:-1][is_pii]
        last_words = bounds[1:][is_pii] - 1
        rows, starts, ends = words.extents(first_words, last_words)
        for first, last, row, start, end in zip(
            first_words, last_words, rows, starts, ends, strict=True
        ):
            head = words.content[first].tobytes().decode()
            tail = words.content[last].tobytes().decode()
            is_bracketed = first < last and head.startswith("(") and head.endswith(")")
            start += 0 if is_bracketed else len(head) - len(head.lstrip(_PUNCTUATION))
            end -= len(tail) - len(tail.rstrip(_PUNCTUATION))
            if start < end:
                yield int(row), Span(
                    self.kinds[labels[first] - 1], int(start), int(end), False
                )


def train_tagger(examples: DataFrame, max_examples: int = 10_000) -> Tagger:
    """Train a tagger on at most `max_examples` rows, each with a short `text` and its `spans` (kind, start, end).

    `pii_examples.generate_examples` produces suitable training data. Rows with null text are ignored, and null
    spans are treated as empty. With no training examples, the tagger detects nothing.
    """
    sample_df = (
        examples.dropna(subset="text")
        .orderBy(F.xxhash64("text", "spans"))
        .limit(max_examples)
    )
    table = sample_df.select(text_bytes("text").alias("text"), "spans").toArrow()
    annotations = [
        (row, span)
        for row, spans in enumerate(table["spans"].to_pylist())
        for span in spans or ()
        if span and None not in span.values()
    ]
    kinds = sorted({span["kind"] for _, span in annotations})
    words = _TokenizedTexts(as_strings(table["text"].combine_chunks()))
    labels = np.zeros(len(words.content), np.int64)
    _, starts, ends = words.extents(np.arange(len(labels)), np.arange(len(labels)))
    for row, span in annotations:
        in_row = slice(*words.starts.bounds[row : row + 2])
        labels[in_row][
            (starts[in_row] < span["end"]) & (ends[in_row] > span["start"])
        ] = (kinds.index(span["kind"]) + 1)
    return Tagger(kinds, train_crf(words.sequences, labels, len(kinds) + 1))


def detect_pii(
    documents: DataFrame, tagger: Tagger, *, text: str = "text"
) -> DataFrame:
    """Add `pii_spans` and `redacted`, the text with each span replaced by a placeholder such as `<EMAIL>`.

    Spans have the fields of `Span` and are sorted by start offset, then in `PATTERN_KINDS` order. They include
    every match from `find_pattern_spans`, plus any tagger span not contained in one of those matches.
    Overlapping spans share the first span's placeholder. Null or empty text has no spans and is left unchanged.
    Duplicate rows get identical results, and empty input returns no rows.
    """

    def detect_batch(column: pa.Array) -> dict:
        texts = as_strings(column)
        spans_by_row: dict[int, list[Span]] = defaultdict(list)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, "[0-9@]")
        ).to_pylist():
            spans_by_row[row] += find_pattern_spans(texts[row].as_py())
        for row, span in tagger.spans(texts):
            spans_by_row[row].append(span)
        spans = [_resolve_spans(spans_by_row.get(row, [])) for row in range(len(texts))]
        updates = [
            _redact(texts[row].as_py(), row_spans) if row_spans else None
            for row, row_spans in enumerate(spans)
        ]
        redacted = pc.if_else(
            column.is_valid(), pc.coalesce(pa.array(updates, pa.string()), texts), None
        )
        return {
            "pii_spans": pa.array(spans, pa.list_(_SPAN_TYPE)),
            "redacted": redacted,
        }

    schema = "pii_spans array<struct<kind: string, start: long, end: long, by_pattern: boolean>>, redacted string"
    return with_text_fields(documents, detect_batch, schema, text, slice_bytes=2 << 20)


def find_pattern_spans(text: str) -> list[Span]:
    """Find email addresses, IPv4 addresses, Luhn-valid card numbers and international phone numbers.

    Matches of each kind are leftmost and non-overlapping. A match that fails validation is dropped, not retried.
    """
    matches = (
        (
            match
            for match in _EMAIL_PATTERN.finditer(text if "@" in text else "")
            if match[1]
        ),
        (
            match
            for match in _IP_PATTERN.finditer(text)
            if match[1] and all(map(_is_octet, match[0].split(".")))
        ),
        (
            match
            for match in _CARD_PATTERN.finditer(text)
            if _is_card(_extract_digits(match[0]))
        ),
        (
            match
            for match in _PHONE_PATTERN.finditer(text)
            if 9 <= len(_extract_digits(match[0])) <= 15
        ),
    )
    matches_by_kind = zip(PATTERN_KINDS, matches, strict=True)
    return [
        Span(kind, *match.span(), True)
        for kind, kind_matches in matches_by_kind
        for match in kind_matches
    ]


class _TokenizedTexts:
    """A batch of texts split into words on whitespace and equals signs, with one CRF input sequence per line."""

    def __init__(self, column: pa.Array):
        self.texts = texts = RaggedArray.from_binary(column)
        self.starts, self.content = texts.split(
            is_word_byte(texts.values) & (texts.values != ord("="))
        )
        line_starts = np.searchsorted(
            self.starts.values, np.flatnonzero(texts.values == ord("\n"))
        )
        unique_words, codes = self.content.distinct()
        type_ids, attributes = _classify_words(unique_words)
        self.lines = RaggedArray(
            type_ids[codes], np.union1d(line_starts, self.starts.bounds)
        )
        self.sequences = Sequences(self.lines, attributes)

    def extents(
        self, first_words: np.ndarray, last_words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index and the start and end code point offsets of each inclusive range of word indices."""
        rows = self.starts.rows_at(first_words)
        ends = self.starts.values[last_words] + self.content.lengths[last_words]
        offsets = np.stack(
            (self.texts.starts[rows], self.starts.values[first_words], ends)
        )
        offsets -= np.searchsorted(
            np.flatnonzero(~is_code_point_start(self.texts.values)), offsets
        )
        return rows, offsets[1] - offsets[0], offsets[2] - offsets[0]


def _classify_words(words: RaggedArray) -> tuple[np.ndarray, list[tuple[str, ...]]]:
    """Return a type ID per word, based on shape, case and context keyword, and the CRF attributes of each type."""
    raw = words.to_binary().cast(pa.string())
    trimmed = pc.ascii_trim(raw, _PUNCTUATION)
    keywords = pc.coalesce(
        *(
            pc.index_in(pc.utf8_lower(form), pa.array(CONTEXT_KEYWORDS))
            for form in (raw, trimmed)
        )
    )
    keywords = keywords.fill_null(len(CONTEXT_KEYWORDS)).to_numpy()
    cases = np.asarray(pc.utf8_is_title(trimmed)) + 2 * np.asarray(
        pc.utf8_is_upper(trimmed)
    )
    shapes, shape_codes = words.holding(_BYTE_TO_SHAPE[words.values]).distinct()
    dims = (len(shapes) + 1, 4, len(CONTEXT_KEYWORDS) + 1)
    types, type_ids = np.unique(
        np.ravel_multi_index((shape_codes, cases, keywords), dims), return_inverse=True
    )
    shape_attrs = [
        _shape_attributes(shape.decode()) for shape in shapes.to_binary().to_pylist()
    ]
    names = [*CONTEXT_KEYWORDS, ""]
    indices = zip(*np.unravel_index(types, dims), strict=True)
    return type_ids, [
        (*shape_attrs[shape], f"case {case}", f"cue {names[keyword]}")
        for shape, case, keyword in indices
    ]


def _shape_attributes(shape: str) -> tuple[str, ...]:
    trimmed = shape.strip(_PUNCTUATION)
    short_shape = re.sub(
        "d+", lambda digits: str(min(len(digits[0]), 12)), re.sub("x+", "x", trimmed)
    )
    groups = re.sub("[0-9]+", "d", short_shape)
    char_classes = "".join(sorted(set(trimmed)))
    return (
        f"outline {short_shape if len(short_shape) < 12 else 'long'}",
        f"groups {groups if len(groups) < 12 else 'many'}",
        f"classes {char_classes}",
        f"size {char_classes} {len(trimmed).bit_length()}",
        f"edges {shape[0] * (shape[0] in _PUNCTUATION)} {shape[-1] * (shape[-1] in _PUNCTUATION)}",
    )


def _resolve_spans(spans: list[Span]) -> list[Span]:
    """Sort spans by start offset and drop tagger spans that are contained in a pattern match."""
    resolved, max_pattern_end = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.by_pattern:
            max_pattern_end = max(max_pattern_end, span.end)
        if span.by_pattern or span.end > max_pattern_end:
            resolved.append(span)
    return resolved


def _redact(text: str, spans: list[Span]) -> str:
    parts, offset = [], 0
    for span in spans:
        if span.start >= offset:
            parts += text[offset : span.start], f"<{span.kind.upper()}>"
        offset = max(offset, span.end)
    return "".join((*parts, text[offset:]))


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_octet(digits: str) -> bool:
    return not digits[:-3].strip("0") and int(digits[-3:]) <= 255


def _is_card(digits: list[int]) -> bool:
    checksum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 12 <= len(digits) <= 19 and checksum % 10 == 0
