"""Detect calm and turbulent regimes with a two-state hidden Markov model of each symbol's returns.

Returns are zero-mean normal with one variance per regime, mixed with a small fraction of outliers
(bad prints). Outliers follow the same Cauchy distribution in both regimes, whose heavy tails keep
them from biasing either variance or forming their own regime. The models of all symbols are fitted
together by expectation-maximisation (Rabiner, 1989). The Markov chain resets overnight, so each
symbol-day is an independent sequence. The forward-backward pass runs per day on any partition, and
the aggregated expected counts update the symbol's model. No task needs a symbol's full history.
"""

import math
import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork.functions.clock import micros_between
from wickwork.operators.market import with_log_returns
from wickwork.operators.series import TRADING_DAY_SLICING
from wickwork.session import (
    truncate_lineage,
    prepare_join_side,
    register_pickle_by_value,
)

register_pickle_by_value(__name__)

# Ratio of the variance to the median squared return, assuming normally distributed returns.
_MEDIAN_TO_VARIANCE_FACTOR = 2.198
# Mixture weight of the outlier component, and its scale in baseline standard deviations.
_BAD_SHARE, _BAD_SCALE = 0.005, 10.0
# Floor the standard deviation at a fifth of the baseline so stale prices can't form a regime.
_MIN_VARIANCE = 0.04
# Days are padded to equal length and processed in chunks sized to fit this many bars.
_BARS_PER_CHUNK = 1 << 18

_SUFFICIENT_STATS = (
    "first_calm",
    "first_turbulent",
    "calm_to_calm",
    "calm_to_turbulent",
    "turbulent_to_calm",
    "turbulent_to_turbulent",
    "bars_calm",
    "bars_turbulent",
    "squares_calm",
    "squares_turbulent",
    "log_likelihood",
)
# Each estimate includes pseudo-counts as a prior. They define the initial model and regularise
# symbols with little data towards persistent regimes with well-separated variances.
_PARAMETER_EXPRS = {
    "starts_turbulent": "(first_turbulent + 1) / (first_calm + first_turbulent + 4)",
    "calm_persists": "(calm_to_calm + 19) / (calm_to_calm + calm_to_turbulent + 20)",
    "turbulence_persists": (
        "(turbulent_to_turbulent + 9) / (turbulent_to_turbulent + turbulent_to_calm + 10)"
    ),
    "calm_variance": f"greatest((squares_calm + 2) / (bars_calm + 4), {_MIN_VARIANCE}D)",
    "turbulent_variance": (
        "greatest((squares_turbulent + 16) / (bars_turbulent + 4), calm_variance)"
    ),
}


class _Posterior(NamedTuple):
    """Forward-backward results for a chunk of days; regime index 0 is calm, 1 is turbulent."""

    squares: np.ndarray
    """Shape (bar, day): squared returns, NaN where missing."""
    sound: np.ndarray
    """Shape (bar, day, regime): probability that the return is not an outlier, given the regime."""
    regimes: np.ndarray
    """Shape (bar, day, regime): posterior probability of the regime."""
    switches: np.ndarray
    """Shape (day, from regime, to regime): expected transition counts."""
    log_likelihood: np.ndarray
    """Shape (day,): log-likelihood of the day's returns, up to a constant."""


def label_regimes(clean_bars: DataFrame, tolerance: float = 1e-3) -> DataFrame:
    """Label every clean bar ``calm`` or ``turbulent`` using its whole day, including later bars.

    Besides ``regime``, each bar gets its ``log_return`` (null for a day's first bar), the
    probability ``p_turbulent``, and ``regime_volatility``: the per-minute standard deviation of its
    symbol's returns in that regime. A symbol with no intraday price changes is calm throughout.

    Fitting stops once no symbol's log-likelihood per return changes by more than ``tolerance``.
    """
    days = truncate_lineage(_build_daily_sequences(clean_bars))
    sequences = days.select("symbol", "squares")
    zero_counts = dict.fromkeys(_SUFFICIENT_STATS, F.lit(0.0))
    models = prepare_join_side(
        _estimate_parameters(
            _estimate_baseline_variances(sequences).withColumns(zero_counts)
        )
    )
    counts_schema = ", ".join(
        f"{name} DOUBLE" for name in ("usual_variance", *_SUFFICIENT_STATS)
    )
    max_delta = sys.float_info.max
    while max_delta > tolerance:
        counts = (
            sequences.join(models, "symbol")
            .mapInPandas(_compute_expected_counts, f"symbol STRING, {counts_schema}")
            .groupBy("symbol", "usual_variance")
            .agg(*(F.sum(name).alias(name) for name in _SUFFICIENT_STATS))
        )
        previous_fits = models.selectExpr("symbol", "fit AS former_fit")
        models = prepare_join_side(_estimate_parameters(counts))
        fit_delta = F.coalesce(
            F.abs(F.col("fit") - F.col("former_fit")), F.lit(math.inf)
        )
        max_delta = (
            models.join(previous_fits, "symbol").agg(F.max(fit_delta)).first()[0] or 0.0
        )

    predict_udf = F.pandas_udf(_predict_turbulence_probabilities, "array<double>")
    is_turbulent = F.col("p_turbulent") > 0.5
    variance = F.when(is_turbulent, F.col("turbulent_variance")).otherwise(
        F.col("calm_variance")
    )
    return (
        days.join(models, "symbol", "left")
        .withColumn(
            "chances",
            predict_udf(F.struct("squares", "usual_variance", *_PARAMETER_EXPRS)),
        )
        .select(*models.columns, F.inline(F.arrays_zip("bars", "chances")))
        .withColumn("p_turbulent", F.coalesce("chances", F.lit(0.0)))
        .select(
            "symbol",
            "bars.time",
            "bars.log_return",
            "p_turbulent",
            F.when(is_turbulent, "turbulent").otherwise("calm").alias("regime"),
            F.zeroifnull(F.sqrt(variance * F.col("usual_variance"))).alias(
                "regime_volatility"
            ),
        )
    )


def _build_daily_sequences(clean_bars: DataFrame) -> DataFrame:
    """Collect the time-ordered ``bars`` and per-minute squared returns for each symbol and day."""
    elapsed_micros = micros_between(
        F.lag("time").over(TRADING_DAY_SLICING.within), F.col("time")
    )
    squared_return = F.pow("log_return", 2) / F.greatest(
        elapsed_micros / 60e6, F.lit(1.0)
    )
    return (
        with_log_returns(clean_bars)
        .withColumn("square", squared_return)
        .groupBy(*TRADING_DAY_SLICING.keys)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("time", "log_return", "square"))
            ).alias("bars")
        )
        .select("symbol", "bars", F.col("bars.square").alias("squares"))
    )


def _estimate_baseline_variances(sequences: DataFrame) -> DataFrame:
    """Estimate an outlier-robust variance per symbol. Regime variances are relative to it."""
    return (
        sequences.select("symbol", F.explode("squares").alias("square"))
        .where(F.col("square") > 0)
        .groupBy("symbol")
        .agg(
            (F.percentile_approx("square", 0.5) * _MEDIAN_TO_VARIANCE_FACTOR).alias(
                "usual_variance"
            )
        )
    )


def _estimate_parameters(counts: DataFrame) -> DataFrame:
    estimates = (f"{formula} AS {name}" for name, formula in _PARAMETER_EXPRS.items())
    fit = "try_divide(log_likelihood, bars_calm + bars_turbulent) AS fit"
    return counts.selectExpr("symbol", "usual_variance", *estimates, fit)


def _compute_expected_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for days in _iter_chunks(batch):
            (
                squared_returns,
                inlier_probs,
                regime_probs,
                transition_counts,
                log_likelihood,
            ) = _forward_backward(days)
            weights = regime_probs * inlier_probs
            weighted_squares = weights * np.nan_to_num(squared_returns)[..., None]
            counts = [
                regime_probs[0],
                transition_counts.reshape(-1, 4),
                weights.sum(0),
                weighted_squares.sum(0),
            ]
            stats = pd.DataFrame(
                np.column_stack([*counts, log_likelihood]),
                days.index,
                _SUFFICIENT_STATS,
            )
            yield days[["symbol", "usual_variance"]].join(stats)


def _predict_turbulence_probabilities(batch: pd.DataFrame) -> pd.Series:
    probabilities = []
    for days in _iter_chunks(batch):
        turbulent_probs = _forward_backward(days).regimes[..., 1]
        probabilities += [
            turbulent_probs[: len(bars), day]
            for day, bars in enumerate(days["squares"])
        ]
    return pd.Series(probabilities, dtype=object)


def _iter_chunks(days: pd.DataFrame) -> Iterator[pd.DataFrame]:
    start = max_length = 0
    for end, length in enumerate(days["squares"].map(len)):
        max_length = max(max_length, length)
        if end > start and max_length * (end + 1 - start) > _BARS_PER_CHUNK:
            yield days[start:end]
            start, max_length = end, length
    yield days[start:]


def _forward_backward(days: pd.DataFrame) -> _Posterior:
    """Run the scaled forward-backward pass, vectorised over days, each with its own model."""
    lengths = days["squares"].map(len).to_numpy()
    bar_mask = np.arange(lengths.max())[:, None] < lengths
    squared_returns = np.full(bar_mask.shape, np.nan)
    squared_returns.T[bar_mask.T] = np.concatenate(days["squares"].to_numpy())
    squared_returns /= days["usual_variance"].to_numpy()

    variances = days[["calm_variance", "turbulent_variance"]].to_numpy()
    normal = np.exp(-0.5 * squared_returns[..., None] / variances) / np.sqrt(
        2 * np.pi * variances
    )
    cauchy = _BAD_SCALE / (np.pi * (_BAD_SCALE**2 + squared_returns[..., None]))
    density = (1 - _BAD_SHARE) * normal + _BAD_SHARE * cauchy
    inlier_probs = np.nan_to_num((1 - _BAD_SHARE) * normal / density)
    emissions = np.nan_to_num(density, nan=1.0)
    log_likelihood = np.zeros(len(days))
    stay_probs = days[["calm_persists", "turbulence_persists"]].to_numpy()
    switch_probs = 1 - stay_probs

    forward = np.empty_like(emissions)
    prior = np.column_stack([1 - days["starts_turbulent"], days["starts_turbulent"]])
    for bar in range(len(forward)):
        forward[bar] = _shares(prior * emissions[bar])
        log_likelihood += np.log((prior * emissions[bar]).sum(-1))
        prior = forward[bar] * stay_probs + (forward[bar] * switch_probs)[:, ::-1]
    backward = np.ones_like(emissions)
    for bar in range(len(backward) - 1, 0, -1):
        future_likelihood = backward[bar] * emissions[bar]
        backward[bar - 1] = _shares(
            future_likelihood * stay_probs + future_likelihood[:, ::-1] * switch_probs
        )

    transitions = np.where(
        np.eye(2, dtype=bool), stay_probs[..., None], switch_probs[..., None]
    )
    pairwise_probs = (
        forward[:-1, :, :, None] * transitions * (backward * emissions)[1:, :, None, :]
    )
    pairwise_probs *= bar_mask[1:, :, None, None] / pairwise_probs.sum(
        (-2, -1), keepdims=True
    )
    return _Posterior(
        squared_returns,
        inlier_probs,
        _shares(forward * backward),
        pairwise_probs.sum(0),
        log_likelihood,
    )


def _shares(weights: np.ndarray) -> np.ndarray:
    return weights / (weights[..., :1] + weights[..., 1:])
