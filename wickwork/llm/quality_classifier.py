"""Classify document quality from text, host and path using hierarchical empirical Bayes.

A text classifier scores each document. Scores aggregated by host update the corpus-wide rate of
high-quality documents into a host prior; scores aggregated by path update the host prior into a
path prior. Each prior's weight is a pseudo-count of documents, estimated from the between-group
variance at that level, so sparse sites shrink toward the parent level. The path prior then replaces
the corpus prior in the document's posterior.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickwork.llm.frames import sigmoid
from wickwork.llm.text_classifier import predict_log_odds
from wickwork.session import truncate_lineage, prepare_join_side

# Prior weights range from one document to this cap, which is used when groups differ only by chance.
_MAX_PRIOR_WEIGHT = 1e12


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column | str,
    path: Column | str,
    *,
    max_examples: int = 50_000,
) -> DataFrame:
    """Score every row for quality and toxicity, and flag high-quality, non-toxic rows as ``kept``.

    Null text is scored as empty text, and long texts are never truncated. A null host or path forms
    its own group. Null labels are ignored in training; with no labels, every row is kept.
    Duplicate rows and rows with null ids are each counted and scored separately, other columns are
    ignored, and empty input returns an empty result.

    Args:
        docs: DataFrame with ``doc_id`` and ``text``.
        labels: DataFrame with ``doc_id`` and the 0/1 labels ``quality`` and ``toxic``.
        host: The document's source site.
        path: The section of that site, such as the first URL path segment.
        max_examples: Maximum number of labelled documents used to fit the classifier. Host and
            path statistics are computed over all documents.

    Returns:
        ``doc_id``, the text-only probability of high quality (``p_text``), ``host_prior``,
        ``path_prior``, the posterior ``p_quality``, ``p_toxic``, and the flags ``high_quality``,
        ``toxic`` and ``kept``.
    """
    site_keys = [_hash_key(host).alias("host"), _hash_key(path).alias("path")]
    log_odds = predict_log_odds(
        docs, labels, ["quality", "toxic"], carry=site_keys, max_examples=max_examples
    )
    scored = add_hierarchical_priors(log_odds.withColumnRenamed("quality", "log_odds"))
    is_high_quality = F.col("posterior") >= 0.5
    is_toxic = F.col("toxic") > 0
    return scored.select(
        "doc_id",
        sigmoid(F.col("log_odds")).alias("p_text"),
        "host_prior",
        "path_prior",
        F.col("posterior").alias("p_quality"),
        sigmoid(F.col("toxic")).alias("p_toxic"),
        is_high_quality.alias("high_quality"),
        is_toxic.alias("toxic"),
        (is_high_quality & ~is_toxic).alias("kept"),
    )


def add_hierarchical_priors(scored: DataFrame) -> DataFrame:
    """Add ``host_prior``, ``path_prior`` and ``posterior`` to a DataFrame with ``log_odds``.

    ``host`` and ``path`` must not be null. Priors are leave-one-out estimates, so a row's own
    score is not counted twice.
    """
    scored = truncate_lineage(scored)
    p_text = sigmoid(F.col("log_odds"))
    path_stats = prepare_join_side(
        scored.groupBy("host", "path").agg(
            F.count("*").cast("double").alias("path_n"),
            F.sum(p_text).alias("path_sum"),
            F.sum(p_text * p_text).alias("path_squares"),
        )
    )
    host_aggs = (
        F.sum(f"path_{name}").alias(f"host_{name}") for name in ("n", "sum", "squares")
    )
    host_stats = prepare_join_side(path_stats.groupBy("host").agg(*host_aggs))
    n_docs, total = (
        host_stats.agg(F.sum("host_n"), F.sum("host_sum")).fillna(0.0).first()
    )
    corpus_prior = (total + 0.5) / (n_docs + 1)

    def update_prior(level: str, prior: Column, weight: float) -> Column:
        leave_one_out_sum = F.greatest(F.col(f"{level}_sum") - p_text, F.lit(0.0))
        return (leave_one_out_sum + weight * prior) / (F.col(f"{level}_n") - 1 + weight)

    host_weight = _estimate_prior_weight(
        host_stats, "host", F.lit(n_docs), F.lit(total)
    )
    joined_stats = path_stats.join(host_stats, "host")
    path_weight = _estimate_prior_weight(
        joined_stats, "path", F.col("host_n"), F.col("host_sum")
    )
    host_prior = update_prior("host", F.lit(corpus_prior), host_weight)
    path_prior = update_prior("path", host_prior, path_weight)
    log_odds_shift = F.log(path_prior / F.greatest(1 - path_prior, F.lit(1e-15)))
    log_odds_shift -= math.log(corpus_prior / (1 - corpus_prior))
    return (
        scored.join(path_stats, ["host", "path"])
        .join(host_stats, "host")
        .select(
            *scored.columns,
            host_prior.alias("host_prior"),
            path_prior.alias("path_prior"),
            sigmoid(F.col("log_odds") + log_odds_shift).alias("posterior"),
        )
    )


def _estimate_prior_weight(
    group_stats: DataFrame, level: str, parent_n: Column, parent_sum: Column
) -> float:
    """Estimate a level's within-group to between-group variance ratio by the method of moments."""
    n, total, sum_squares = (
        F.col(f"{level}_{name}") for name in ("n", "sum", "squares")
    )
    within_var = F.try_divide(F.sum(sum_squares - total * total / n), F.sum(n - 1))
    between_sum_squares = F.sum(
        n * (total / n - F.try_divide(parent_sum, parent_n)) ** 2
    )
    dof = 1 - F.try_divide(n, parent_n)
    between_var = F.try_divide(
        between_sum_squares - within_var * F.sum(dof), F.sum(n * dof)
    )
    within_var, between_var = group_stats.agg(within_var, between_var).first()
    if between_var is None or between_var <= 0:
        return _MAX_PRIOR_WEIGHT
    return min(max(within_var / between_var, 1.0), _MAX_PRIOR_WEIGHT)


def _hash_key(column: Column | str) -> Column:
    return F.xxhash64(column, F.isnull(column))
