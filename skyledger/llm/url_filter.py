"""URL filtering by rules and by reputation propagated over the host link graph.

Trust propagates from trusted seeds along links, as good sites rarely link to bad ones (Gyöngyi et
al., "Combating Web Spam with TrustRank", 2004). Distrust propagates backwards from blocked seeds to
the sites that link to them. Both are personalised PageRank, computed in the same iterations.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    translate,
    when,
    xxhash64,
)

from skyledger.llm.frames import (
    compact,
    checkpoint_and_clean_shuffles,
    unpack_with_results,
)
from skyledger.operators.skew import lookup_join

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)


class Rule(NamedTuple):
    """An allow or block rule for paths starting with `path`, on `host` and all its subdomains."""

    verdict: str
    host: str
    path: str = ""


def extract_host(url: Column | str) -> Column:
    """Extract the host (first `://` up to `/`, `?` or `#`), lower-casing A-Z; empty if absent."""
    return _ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column | str) -> Column:
    """Extract the path (after the host, up to `?` or `#`); empty if the URL has no `://`."""
    return _extract_url_part(url, 2)


def extract_hyperlinks(pages: DataFrame) -> DataFrame:
    """Return the `src` and `dst` hosts of every anchor in `html` whose href includes a host."""
    targets = regexp_extract_all("html", lit(_LINKED_HOST), 1)
    anchors = pages.select(
        extract_host("url").alias("src"), explode(targets).alias("dst")
    )
    return anchors.withColumn("dst", _ascii_lower(col("dst")))


def filter_urls(
    pages: DataFrame,
    links: DataFrame,
    rules: Sequence[Rule],
    threshold: float = 0.6,
    damping: float = 0.85,
    iterations: int = 20,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` and the host's `trust` and `distrust` to each `url`.

    The longest matching rule applies, and block rules take precedence on ties. Each host's seed
    weights are the fractions of its pages that rules allow or block. A URL with no matching rule is
    blocked if its host has distrust > `threshold` * (trust + distrust), so it is allowed if no seed
    reaches the host.

    A URL that is null or has no `://` has an empty host and path, and is allowed. Duplicate rows
    get the same verdict, and other columns may be null. Empty input gives an empty result.
    """
    parsed = pages.withColumns(
        {"host": extract_host("url"), "path": extract_path("url")}
    )
    rule_match = _match_longest_rule(rules)
    with_rules = parsed.withColumns(
        {"rule": rule_match["rule"], "verdict": rule_match["verdict"]}
    )
    seeds = with_rules.groupBy("host").agg(
        (count_if(col("verdict") == ALLOW) / count("*")).alias("trust"),
        (count_if(col("verdict") == BLOCK) / count("*")).alias("distrust"),
    )
    scores = _node_reputation(links, seeds, damping, iterations)

    keyed = with_rules.select(struct("*").alias("row"), xxhash64("host").alias("node"))
    scored = lookup_join(keyed, scores, ["node"], "row.url", "left").fillna(0)
    is_distrusted = col("distrust") > threshold * expr("trust + distrust")
    verdict = coalesce("row.verdict", when(is_distrusted, BLOCK).otherwise(ALLOW))
    return unpack_with_results(
        scored.withColumn("verdict", verdict), ["verdict", "trust", "distrust"]
    )


def host_reputation(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Compute `trust` and `distrust` for each `host` within `iterations` hops of a seed.

    `links` has hosts `src` and `dst`; `seeds` has `host` and the weights `trust` and `distrust`.
    Each weight column is normalised to sum to 1. Duplicate links count once. Self-links and null or
    empty hosts are ignored. Scores that reach dangling nodes are not redistributed.
    """
    hostnames = links.select(explode(array("src", "dst")).alias("host")).union(
        seeds.select("host")
    )
    hosts = hostnames.distinct().withColumn("node", xxhash64("host"))
    return hosts.join(_node_reputation(links, seeds, damping, iterations), "node").drop(
        "node"
    )


def _node_reputation(
    links: DataFrame, seeds: DataFrame, damping: float, iterations: int
) -> DataFrame:
    """Compute reputation keyed by `node`, the host's hash, to keep each iteration's rows narrow."""
    transitions = checkpoint_and_clean_shuffles(_transition_probabilities(links))
    restarts = checkpoint_and_clean_shuffles(_restart_distribution(seeds))
    n_transitions = transitions.count()
    n_restarts = restarts.count()
    max_score_rows = (
        transitions.select("forward", "target").distinct().count() + n_restarts
    )
    transitions = compact(transitions, n_transitions)
    scores = compact(restarts, n_restarts)
    restarts = scores.withColumn("score", (1 - damping) * col("score"))
    for _ in range(iterations):
        joined = lookup_join(
            transitions, scores, ["forward", "node"], "target", count=max_score_rows
        )
        contributions = joined.select(
            "forward", "target", damping * col("score") * col("chance")
        )
        new_scores = (
            restarts.union(contributions)
            .groupBy("forward", "node")
            .agg(F.sum("score").alias("score"))
        )
        scores = checkpoint_and_clean_shuffles(compact(new_scores, max_score_rows))
    return scores.groupBy("node").agg(
        expr("sum(if(forward, score, 0))").alias("trust"),
        expr("sum(if(forward, 0, score))").alias("distrust"),
    )


def _transition_probabilities(links: DataFrame) -> DataFrame:
    """Return the transition probability (`chance`) from `node` to `target`.

    Edges follow the link direction where `forward` is true and are reversed otherwise.
    """
    edges = checkpoint_and_clean_shuffles(
        links.filter("src != dst AND src != '' AND dst != ''")
        .select(xxhash64("src").alias("src"), xxhash64("dst").alias("dst"))
        .distinct()
    )
    bidirectional = edges.selectExpr(
        "stack(2, true, src, dst, false, dst, src) AS (forward, node, target)"
    )
    probabilities = bidirectional.groupBy("forward", "node").agg(
        (1 / count("*")).alias("chance")
    )
    return lookup_join(bidirectional, probabilities, ["forward", "node"], "target")


def _restart_distribution(seeds: DataFrame) -> DataFrame:
    weights = checkpoint_and_clean_shuffles(
        seeds.filter("host != ''")
        .selectExpr(
            "xxhash64(host) AS node",
            "stack(2, true, double(trust), false, double(distrust)) AS (forward, weight)",
        )
        .filter("weight > 0")
    )
    totals = weights.groupBy("forward").agg(F.sum("weight").alias("total"))
    with_totals = weights.join(broadcast(totals), "forward")
    return with_totals.selectExpr("forward", "node", "weight / total AS score")


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    """Return the longest `rule` matching `host` and `path` with its `verdict`; null if none."""
    if any(rule.verdict not in (ALLOW, BLOCK) or not rule.host for rule in rules):
        raise ValueError(f"A rule needs a host and the verdict '{ALLOW}' or '{BLOCK}'")
    dotted_host = concat(lit("."), "host")
    matches = [
        when(
            dotted_host.endswith(_ascii_lower(lit(f".{host}")))
            & col("path").startswith(path),
            struct(lit(host + path).alias("rule"), lit(verdict).alias("verdict")),
        )
        for verdict, host, path in sorted(
            rules,
            key=lambda rule: (
                -len(rule.host + rule.path),
                rule.verdict == ALLOW,
                rule.host,
            ),
        )
    ]
    return coalesce(*matches, lit(None).cast("STRUCT<rule: STRING, verdict: STRING>"))


def _extract_url_part(url: Column | str, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, group)


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
