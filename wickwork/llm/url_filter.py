"""Filter URLs by rules and host reputation, using only built-in DataFrame functions.

Trust propagates from trusted seeds along links as personalised PageRank, since good hosts rarely
link to bad ones (TrustRank; Gyöngyi, Garcia-Molina and Pedersen, 2004). Distrust propagates from
blocked seeds along reversed links, since a host that links to bad ones is suspect (Anti-TrustRank;
Krishnan and Raj, 2006). Each host is then thresholded on the two scores.

Edges are partitioned once and cached, so each iteration shuffles only scores. The edges of
high-degree hosts are salted across several buckets to avoid skew.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickwork.llm.frames import digest, get_shuffle_partitions
from wickwork.llm.words import ascii_lower
from wickwork.session import cached, truncate_lineage, prepare_join_side

ALLOW, BLOCK = "allow", "block"

# Keywords that indicate gambling, adult and spam sites, matched as whole words in the host name.
BLOCKED_HOST_WORDS = (
    *("adult", "bets", "betting", "casino", "escort", "gambling"),
    *("pills", "poker", "porn", "spam", "viagra", "xxx"),
)

_NODE_KEY = ["walk", "host"]
_SALTED_KEY = [*_NODE_KEY, "lane"]
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINK_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*+=\s*+["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)


class UrlRule(NamedTuple):
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class PropagationConfig:
    """Settings for reputation propagation and the blocking threshold.

    Attributes:
        damping: The fraction of its score that a host propagates to its neighbours.
        tolerance: The fraction of a seed's probability mass that truncating the walk may drop.
        min_distrust: A host is blocked if its distrust is at least this and exceeds its trust. A
            seed without links has a score of 1.
        lane_links: Approximate number of a host's edges per salt bucket. Does not affect scores.
    """

    damping: float = 0.85
    tolerance: float = 1e-3
    min_distrust: float = 0.1
    lane_links: int = 100_000

    def __post_init__(self) -> None:
        if not (0 < self.damping < 1 and 0 < self.tolerance < 1):
            raise ValueError("damping and tolerance must lie between 0 and 1.")

    @property
    def n_steps(self) -> int:
        """The number of iterations needed for the residual mass to fall to ``tolerance``."""
        return math.ceil(math.log(self.tolerance, self.damping))


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    seeds: DataFrame | None = None,
    *,
    blocked_words: Sequence[str] = BLOCKED_HOST_WORDS,
    propagation: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Allow or block each page by its longest matching rule, falling back to host reputation.

    Block rules win ties on length. A null URL or one without ``://`` has an empty host and path, is
    excluded from the graph and is allowed, as is any host without a reputation. Null HTML has no
    links, and HTML is never truncated. Duplicate rows and rows with null ids are preserved, other
    columns are ignored, and empty input produces an empty result.

    Args:
        pages: Rows of ``page_id``, ``url`` and ``html``.
        rules: A short list of overrides. Use ``seeds`` for long lists of hosts.
        seeds: Rows of ``host`` and ``verdict``. By default a host is a blocked seed if its name
            contains one of ``blocked_words``, and is otherwise seeded with the verdict that the
            rules assign to a majority of its pages.
        blocked_words: See ``seeds``.
        propagation: Settings for trust and distrust propagation.

    Returns:
        ``page_id``, ``host``, ``path``, the ``rule`` or null, ``verdict``, ``trust``, ``distrust``.
    """
    parsed = truncate_lineage(_parse_pages(pages, rules))
    pages_with_host = parsed.filter("host != ''")
    if seeds is None:
        seeds = _derive_default_seeds(pages_with_host, blocked_words)
    links = pages_with_host.select("host", F.explode("linked_hosts").alias("target"))
    reputation = compute_host_reputation(links, seeds, propagation)
    # Host names can be any length. Join on digests so that the row count bounds the table's size.
    reputation_by_digest = prepare_join_side(
        reputation.withColumn("digest", digest("host")).drop("host")
    )
    scored_pages = parsed.withColumn("digest", digest("host")).join(
        reputation_by_digest, "digest", "left"
    )
    return scored_pages.select(
        "page_id",
        "host",
        "path",
        F.col("rule.name").alias("rule"),
        F.coalesce("rule.verdict", "verdict", F.lit(ALLOW)).alias("verdict"),
        F.zeroifnull("trust").alias("trust"),
        F.zeroifnull("distrust").alias("distrust"),
    )


def compute_host_reputation(
    links: DataFrame,
    seeds: DataFrame,
    propagation: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Return ``host``, ``trust``, ``distrust`` and ``verdict`` for each host reached from a seed.

    ``links`` has rows of ``host`` and ``target``. Links are deduplicated so that a link farm gains
    nothing by repeating them; self-loops and rows with nulls are ignored. The scores of each random
    walk are normalised to sum to its number of seeds.
    """
    edges = links.filter("host != target").select("host", "target").distinct()
    walk_edges = edges.selectExpr(
        f"stack(2, '{ALLOW}', host, target, '{BLOCK}', target, host) AS (walk, host, next_host)"
    )
    seed_nodes = (
        seeds.select(F.col("verdict").alias("walk"), "host").dropna().distinct()
    )
    visits = _propagate_scores(
        walk_edges, seed_nodes.filter(F.col("walk").isin(ALLOW, BLOCK)), propagation
    )

    scales_df = visits.groupBy("walk").agg(F.sum("seed") / F.sum("visits"))
    scale_by_walk = {ALLOW: 0.0, BLOCK: 0.0} | dict(scales_df.collect())

    def score(walk: str) -> Column:
        return F.sum(
            F.when(
                F.col("walk") == walk, F.col("visits") * scale_by_walk[walk]
            ).otherwise(0.0)
        )

    scores = visits.groupBy("host").agg(
        score(ALLOW).alias("trust"), score(BLOCK).alias("distrust")
    )
    distrust = F.col("distrust")
    is_blocked = (distrust >= propagation.min_distrust) & (distrust > F.col("trust"))
    return scores.withColumn("verdict", F.when(is_blocked, BLOCK).otherwise(ALLOW))


def _propagate_scores(
    edges: DataFrame, seed_nodes: DataFrame, propagation: PropagationConfig
) -> DataFrame:
    """Compute the expected ``visits`` to each host for random walks starting from the seeds.

    Up to a factor per walk, this is PageRank with restarts and dangling nodes teleporting to the
    seeds. Each iteration propagates only the previous iteration's residuals (``fresh``). Many small
    residuals can accumulate at one host, so they are not a safe criterion for stopping early.
    """
    edges = truncate_lineage(edges)
    out_degrees = edges.groupBy(*_NODE_KEY).agg(F.count("*").alias("degree"))
    initial_scores = seed_nodes.withColumns(
        dict.fromkeys(["seed", "visits", "fresh"], F.lit(1.0))
    )
    state = _merge_totals(initial_scores, out_degrees)
    n_salt_buckets = F.ceil(F.col("degree") / propagation.lane_links)
    with cached(
        _salt_edges(edges, state.withColumn("n_lanes", n_salt_buckets))
    ) as salted_edges:
        for _ in range(propagation.n_steps):
            outgoing = state.filter("fresh > 0 AND degree > 0").select(
                *_NODE_KEY,
                F.explode(F.sequence(F.lit(0), n_salt_buckets - 1)).alias("lane"),
                (propagation.damping * F.col("fresh") / F.col("degree")).alias("share"),
            )
            if outgoing.isEmpty():
                break
            incoming = salted_edges.join(
                outgoing.hint("merge"), _SALTED_KEY
            ).selectExpr(
                "walk", "next_host AS host", "share AS visits", "share AS fresh"
            )
            state = _merge_totals(state.drop("fresh"), incoming)
    return state.filter("visits > 0")


def _merge_totals(state: DataFrame, updates: DataFrame) -> DataFrame:
    """Sum both inputs into one row per walk and host, treating missing columns as 0."""
    sum_columns = ("seed", "visits", "fresh", "degree")
    grouped = state.unionByName(updates, allowMissingColumns=True).groupBy(*_NODE_KEY)
    return truncate_lineage(
        grouped.agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in sum_columns))
    )


def _salt_edges(edges: DataFrame, hosts: DataFrame) -> DataFrame:
    """Salt each host's edges into ``n_lanes`` buckets, then partition and sort by the join key."""
    host_digest = digest("host").alias("digest")
    skewed_hosts = prepare_join_side(
        hosts.filter("n_lanes > 1").select("walk", host_digest, "n_lanes")
    )
    salt = F.zeroifnull(F.pmod(F.xxhash64("next_host"), "n_lanes"))
    return (
        edges.select("*", host_digest)
        .join(skewed_hosts, ["walk", "digest"], "left")
        .select(*_NODE_KEY, salt.alias("lane"), "next_host")
        .repartition(get_shuffle_partitions(edges.sparkSession), *_SALTED_KEY)
        .sortWithinPartitions(*_SALTED_KEY)
    )


def _parse_pages(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    url = F.coalesce("url", F.lit(""))
    linked_hosts = F.regexp_extract_all("html", F.lit(_LINK_HOST_PATTERN), 1)
    has_links = F.col("html").contains("//")
    return pages.select(
        "page_id",
        ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
        F.when(
            has_links, F.array_distinct(F.transform(linked_hosts, ascii_lower))
        ).alias("linked_hosts"),
    ).withColumn("rule", _match_longest_rule(rules, F.col("host"), F.col("path")))


def _match_longest_rule(rules: Sequence[UrlRule], host: Column, path: Column) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        host_matches = (host == rule.host) | host.endswith(f".{rule.host}")
        name = F.lit(rule.host + rule.path)
        verdict = F.lit(rule.verdict)
        rule_struct = F.struct(name.alias("name"), verdict.alias("verdict"))
        return F.when(host_matches & path.startswith(rule.path), rule_struct)

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
    )
    no_match = F.lit(None).cast("STRUCT<name: STRING, verdict: STRING>")
    return F.coalesce(*map(match_rule, sorted_rules), no_match)


def _derive_default_seeds(parsed: DataFrame, blocked_words: Sequence[str]) -> DataFrame:
    def has_majority(verdict: str) -> Column:
        return 2 * F.count_if(F.col("rule.verdict") == verdict) > F.count("*")

    blocklist = F.lit(list(blocked_words)).cast("ARRAY<STRING>")
    has_blocked_word = F.arrays_overlap(F.split("host", "[^a-z]+"), blocklist)
    verdict = F.when(has_blocked_word | has_majority(BLOCK), BLOCK).when(
        has_majority(ALLOW), ALLOW
    )
    return parsed.groupBy("host").agg(verdict.alias("verdict"))
