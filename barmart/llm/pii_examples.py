"""A small synthetic training set for bootstrapping the PII tagger until real annotations are available.

All values are randomly generated from templates, so no real personal data is used. The labelled examples cover
formats that the regex patterns miss. Formats handled entirely by the patterns, such as IPv4 addresses and card
numbers, appear only as negative examples, so the tagger does not flag values that failed pattern validation.
"""

from __future__ import annotations

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

EXAMPLE_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)

# Template placeholders: {d3} is three digits, {h4} four hex digits and {b9-12} nine to twelve alphanumeric characters.
# {w}, {W} and {U} are lowercase, capitalised and uppercase words. ‹ and › delimit the labelled span.
_TEMPLATES = {
    "email": (
        "‹{w}@{w}.{w}›|‹{w}.{w}@{w}.{w}›|‹{w}.{d1-4}@{w}{d1}.{w}.{w}›|‹{W}_{w}{d2}@{w}-{w}.{w}›"
        "|‹{w} [at] {w} [dot] {w}›|‹{w}.{w} (at) {w} (dot) {w}›|‹{w}[at]{w}.{w}›|‹{w} [at] {w}.{w}›"
    ),
    "ip": "‹{h4}:{h4}:{h4}:{h4}:{h4}:{h4}:{h4}:{h4}›|‹{d4}:{h3}::{h4}:{h3}:{h4}›|‹{d4}:{h3}:{h4}::{h1-4}›",
    "phone": (
        "‹({d3}) {d3}-{d4}›|‹{d3}-{d3}-{d4}›|‹{d3}.{d3}.{d4}›|call ‹{d3}-{d4}›|Tel. ‹{d3-5} {d6-8}›"
        "|phone: ‹{d10-11}›|Tél. ‹{d2} {d2} {d2} {d2} {d2}›|Telefon ‹{d4}/{d6-7}›|mobile ‹{d3} {d3} {d3-4}›"
    ),
    "secret": (
        "token = \"‹{h32-64}›\"|api_key=‹{b24-40}›|password: ‹{b8-16}{d1}›|secret = '‹{b20-44}›'"
        "|Bearer ‹{b20}.{b30}.{b24}›|key ‹{w}_{b24-36}›|token: ‹{b20-40}›"
    ),
    "name": (
        "Mr. ‹{W} {W}›|Mrs. ‹{W}›|Ms. ‹{W} {W}›|Dr. ‹{W} {W}›|Dr. ‹{W}›|my name is ‹{W} {W}›"
        "|Name: ‹{W} {W}›|Herr ‹{W}›|Frau ‹{W} {W}›|Mme ‹{W} {W}›|Sra. ‹{W} {W}›"
    ),
    "address": (
        "‹{d1-4} {W} Street›|‹{d1-4} {W} Avenue›|‹{d1-4} {W} Road›|‹{d1-4} {W} Lane›|‹{d1-3} rue {W}›"
        "|‹{W} Straße {d1-3}›|‹Calle {W} {d1-3}›"
    ),
    "national_id": "‹{d3}-{d2}-{d4}›|SSN ‹{d9}›|passport ‹{b1}{d8}›|DNI ‹{d8}{b1}›",
    None: (
        "{d1-9}|{d10-19}|{d16}|{d4} {d4} {d4} {d4}|{d4}-{d4}-{d4}-{d4}|{d1-3}.{d1-3}.{d1-3}.{d1-3}|+{d1-7}"
        "|{d4}-{d2}-{d2}|{d2}/{d2}/{d4}|{d2}:{d2}:{d2}|{d4}-{d4}|{d1-3}-{d2-3}|{d1-3},{d3}.{d2}|${d1-4}|{d2}%"
        "|version {d1}.{d1}.{d1-2}|{W} {W} {d1}.{d1}|{U} {U}-{U} {d1}.{d1}|{W} {W} {W}|{d1-4} {W} {w}|({d4})"
        "|{d1-3} {d1-3} {d1-4}|{d2} {W} {d4}|https://{w}.{w}/{w}/{d3-8}|{w}.{w}|@{w}|{w} @ {d1-2}|{w}{d1-3}"
        '|commit {h7-40}|sha256 {h64}|{h32-40}|{h8}-{h4}-{h4}-{h4}-{h12}|{w} = "{w}"|{w}{w}{w}{w}|{w}@{w}'
        "|{d3}-{d1}-{d2}-{d6}-{d1}|at {W}|at {w} {w}|is {W} {W}|the name of|a key {w}|the token {w}|the road"
        "|your password {w}|a secret {w}|call {w}|by phone {w}|the street|a dot {w}|{W} {W} {d1-3}"
    ),
}
_ALPHABETS = {
    "d": string.digits,
    "h": "0123456789abcdef",
    "b": string.ascii_letters + string.digits,
}
_PLACEHOLDER_PATTERN = re.compile(r"\{([a-zA-Z])(\d*)-?(\d*)\}")
_FILLERS = (
    ["{w}"] * 12
    + ["{W}"] * 3
    + ["{U}", "|", "-", "({w})", '"{W}', "{w}'{w}", "{w}-{w}", "{w}.{w}"]
)
_ENDINGS = [""] * 20 + [",", "."] * 3 + [":", ";", "?", "!!", "***", ".###"]


def generate_examples(
    spark: SparkSession, num_rows: int = 2400, seed: int = 0
) -> DataFrame:
    """Generate `EXAMPLE_SCHEMA` rows, each a value surrounded by filler words. Half are negative examples."""
    rng = random.Random(seed)
    kinds = [kind for kind in _TEMPLATES if kind]
    examples = [
        _generate_example(rng, kinds[row // 2 % len(kinds)] if row % 2 else None)
        for row in range(num_rows)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(examples), EXAMPLE_SCHEMA)


def _generate_example(rng: random.Random, kind: str | None) -> dict:
    def fill_placeholder(match: re.Match) -> str:
        code, min_len, max_len = match.groups()
        if code in _ALPHABETS:
            return "".join(
                rng.choices(
                    _ALPHABETS[code],
                    k=rng.randint(int(min_len), int(max_len or min_len)),
                )
            )
        word = "".join(rng.choices(string.ascii_lowercase + "éü", k=rng.randint(2, 9)))
        return {"w": word, "W": word.capitalize(), "U": word.upper()}[code]

    prefix, suffix = (rng.choices(_FILLERS, k=rng.randint(0, 3)) for _ in range(2))
    # Include lists of non-PII values, which the tagger would otherwise mistake for one long value.
    templates = [rng.choice(_TEMPLATES[kind].split("|"))] * (
        1 if kind else rng.choice((1, 1, 1, 5))
    )
    parts = [part + rng.choice(_ENDINGS) for part in (*prefix, *templates, *suffix)]
    line = _PLACEHOLDER_PATTERN.sub(fill_placeholder, " ".join(parts))
    spans = (
        [{"kind": kind, "start": line.index("‹"), "end": line.index("›") - 1}]
        if kind
        else []
    )
    return {"text": line.replace("‹", "").replace("›", ""), "spans": spans}
