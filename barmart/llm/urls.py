"""URL filtering by explicit rules, falling back to host trust scores computed from the link graph.

Trust propagates from trusted hosts along outgoing links (personalised PageRank; Gyöngyi et al., 2004). Distrust
propagates in reverse, from blocked hosts to the hosts that link to them (Krishnan and Raj, 2006).
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barmart.llm.frames import unwrap_row, wrap_row
from barmart.operators.joins import salted_left_join
from barmart.runtime import materialize_as_table, get_shuffle_partitions

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)


class Rule(NamedTuple):
    """An allow or block rule matching URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    seeds: DataFrame | None = None,
    *,
    min_distrust: float = 0.02,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` and the host's `trust` and `distrust`, and drop the `html` column.

    The longest matching rule takes precedence, with ties broken by rule order. An unmatched page is blocked if
    its host's distrust is at least `min_distrust` and exceeds its trust. A host's seed distrust is the fraction
    of its pages blocked by a host-wide rule, and its seed trust is the fraction allowed by a rule. Rules are
    compiled into a single expression, so pass long host lists as additional `seeds` (`host`, `trusted`, `mass`).

    A URL that is null or lacks `://` gets an empty host and path, is excluded from the graph, and is allowed.
    Null HTML contributes no links. Duplicate rows get identical results, and empty input returns no rows.
    """
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    rows = pages.select(
        _ascii_lower(host).alias("host"), path.alias("path"), wrap_row(pages.drop(html))
    )
    rows = rows.withColumn("ruling", _match_rule(rules))

    trusted = F.when(F.col("ruling.verdict") == ALLOW, True).when(
        F.col("ruling.whole_host"), False
    )
    rule_seeds = (
        rows.groupBy("host", trusted.alias("trusted"))
        .count()
        .select(
            "host",
            "trusted",
            (F.col("count") / F.sum("count").over(Window.partitionBy("host"))).alias(
                "mass"
            ),
        )
    )
    seeds = (
        rule_seeds
        if seeds is None
        else rule_seeds.unionByName(seeds.select(rule_seeds.columns))
    )
    linked_hosts = F.array_distinct(
        F.regexp_extract_all(html, F.lit(_LINKED_HOST_PATTERN))
    )
    links = pages.select(
        _ascii_lower(host).alias("host"), F.explode(linked_hosts).alias("target")
    )
    host_scores = compute_host_trust(
        links.withColumn("target", _ascii_lower(F.col("target"))),
        seeds,
        damping,
        tolerance,
    )

    scored_pages = salted_left_join(rows, host_scores, "host", F.to_json("row"))
    scored_pages = scored_pages.fillna(0.0, ["trust", "distrust"])
    distrusted = (F.col("distrust") >= min_distrust) & (
        F.col("distrust") > F.col("trust")
    )
    verdict = F.coalesce("ruling.verdict", F.when(distrusted, BLOCK).otherwise(ALLOW))
    return unwrap_row(
        scored_pages,
        host="host",
        path="path",
        rule="ruling.rule",
        verdict=verdict,
        trust="trust",
        distrust="distrust",
    )


def compute_host_trust(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute `trust` and `distrust` for every `host` reachable from the seeds via the links `(host, target)`.

    Each host retains `1 - damping` of its incoming mass and distributes the rest evenly among its neighbours.
    Links are deduplicated across pages. Trust and distrust propagate together, one join per iteration, until
    the residual mass is at most `tolerance` times the seed mass. Each iteration is materialized in the shared
    folder.
    """
    links = links.filter(
        (F.col("host") != F.col("target")) & (F.col("host") != "")
    ).select("host", "target")
    forward_edge = F.struct(F.lit(True).alias("trusted"), "host", "target")
    reverse_edge = F.struct(
        F.lit(False).alias("trusted"),
        F.col("target").alias("host"),
        F.col("host").alias("target"),
    )
    edges = links.distinct().select(F.inline(F.array(forward_edge, reverse_edge)))
    # Salt the join key with `fan` so that a high-degree host's edges are not all processed by one task.
    edges = materialize_as_table(
        edges.withColumn(
            "fan", F.pmod(F.xxhash64("target"), get_shuffle_partitions(links))
        )
    )
    node_key = ["trusted", "host"]
    degree = F.sum("count").over(Window.partitionBy(node_key)).alias("degree")
    node_salts = materialize_as_table(
        edges.groupBy(*node_key, "fan").count().select(*node_key, "fan", degree)
    )

    def aggregate_mass(contributions: DataFrame) -> tuple[DataFrame, float]:
        node_mass = materialize_as_table(
            contributions.groupBy(node_key).agg(
                F.sum("mass").cast("double").alias("mass")
            )
        )
        return node_mass, node_mass.agg(F.sum("mass")).first()[0] or 0.0

    node_mass, seed_mass = aggregate_mass(seeds.dropna(subset=[*node_key, "mass"]))
    mass_by_iteration = [node_mass]
    residual_mass = seed_mass
    while residual_mass > tolerance * seed_mass:
        contributions = node_mass.join(node_salts, node_key).withColumn(
            "mass", damping * F.col("mass") / F.col("degree")
        )
        node_mass, residual_mass = aggregate_mass(
            contributions.join(edges, [*node_key, "fan"]).withColumn(
                "host", F.col("target")
            )
        )
        mass_by_iteration.append(node_mass)
    retained_mass = (1 - damping) * F.col("mass")
    return (
        reduce(DataFrame.unionByName, mass_by_iteration)
        .groupBy("host")
        .agg(
            F.sum(F.when(F.col("trusted"), retained_mass).otherwise(0.0)).alias(
                "trust"
            ),
            F.sum(F.when(F.col("trusted"), 0.0).otherwise(retained_mass)).alias(
                "distrust"
            ),
        )
    )


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _match_rule(rules: Sequence[Rule]) -> Column:
    dotted_host = F.concat(F.lit("."), "host")
    rule_matches = (
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
                F.lit(rule.path in ("", "/")).alias("whole_host"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    )
    return F.coalesce(
        *rule_matches,
        F.lit(None).cast("struct<rule: string, verdict: string, whole_host: boolean>"),
    )
