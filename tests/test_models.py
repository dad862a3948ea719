"""Tests for fitted models using held-out days, brute-force references and synthetic data."""

import math
from itertools import pairwise, product
from random import Random
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_matches_sql, assert_rows_equal, fetch_sql_rows
from tests.tables import make_bar, frame, minute
from wickwork.models import clusters, forecasts, regimes
from wickwork.operators.series import clean_bars
from wickwork.plans import learning
from wickwork.plans.common_sql import CLEAN_BARS_CTE
from wickwork.plans.settings import TRAINING_CUTOFF
from wickwork.sources.dataset import read_table

FORECASTS = [forecasts.predict_direction, forecasts.forecast_volume]


def held_out(columns: str) -> str:
    return f"""WITH {CLEAN_BARS_CTE}
        SELECT bar.symbol, bar.time, {columns} FROM clean AS bar JOIN clean AS next
            ON next.symbol = bar.symbol AND next.time = bar.time + INTERVAL 1 MINUTE
        WHERE bar.time >= TIMESTAMP '{TRAINING_CUTOFF}' ORDER BY ALL"""


def area_under_curve(labels: np.ndarray, scores: list[float]) -> float:
    ranks = pd.Series(scores).rank().to_numpy()
    n_pos = labels.sum()
    return (
        (ranks[labels].sum() - n_pos * (n_pos + 1) / 2) / n_pos / (len(labels) - n_pos)
    )


def test_direction_holdout_auc_is_comparable_to_reversal_baseline(spark, sample_dir):
    predictions = sorted(learning.predict_next_direction(spark, sample_dir).collect())
    reference = fetch_sql_rows(
        sample_dir, held_out("next.close >= next.open, 1 - bar.close / bar.open")
    )
    assert [row[:3] for row in predictions] == [row[:3] for row in reference]
    labels = np.array([row.next_up for row in predictions])
    model_auc, baseline_auc = (
        area_under_curve(labels, [row[3] for row in rows])
        for rows in (predictions, reference)
    )
    assert model_auc > max(0.52, baseline_auc - 0.02)
    assert np.mean([row.p_up for row in predictions]) == pytest.approx(
        labels.mean(), abs=0.03
    )


def test_volume_forecast_outperforms_last_value_baseline(spark, sample_dir):
    predictions = sorted(learning.forecast_bar_volume(spark, sample_dir).collect())
    reference = fetch_sql_rows(sample_dir, held_out("next.volume, bar.volume"))
    assert [row[:3] for row in predictions] == [row[:3] for row in reference]
    model_msle, baseline_msle = (
        np.mean([(math.log1p(row[2]) - math.log1p(row[3])) ** 2 for row in rows])
        for rows in (predictions, reference)
    )
    assert model_msle <= 0.9 * baseline_msle


def test_examples_pair_bars_across_midnight_and_unaligned_timestamps(spark, odd_dir):
    predictions_df = learning.forecast_bar_volume(spark, odd_dir)
    assert predictions_df.where("NOT forecast_volume BETWEEN 0 AND 1e19").isEmpty()
    examples_df = predictions_df.drop("forecast_volume")
    assert_matches_sql(examples_df, odd_dir, held_out("next.volume AS next_volume"))


@pytest.mark.parametrize("forecast", FORECASTS)
def test_forecast_has_no_lookahead_bias(spark, odd_dir, forecast):
    clean_df = clean_bars(read_table(spark, odd_dir, "served_bars"))
    as_of_filter = "time <= TIMESTAMP_NTZ '2025-02-25 00:01:00'"
    perturbed_df = clean_df.withColumns(
        {
            name: F.expr(f"IF({as_of_filter}, {name}, {name} * 3 + 1)")
            for name in ("close", "volume")
        }
    )
    expected, actual = (
        [
            (*row[:2], row[3])
            for row in forecast(bars_df, TRAINING_CUTOFF).where(as_of_filter).collect()
        ]
        for bars_df in (clean_df, perturbed_df)
    )
    assert expected
    assert_rows_equal(actual, expected)


@pytest.mark.parametrize(
    ("forecast", "fallback"), list(zip(FORECASTS, [0.5, 100], strict=True))
)
def test_example_ending_at_cutoff_is_excluded_from_training(spark, forecast, fallback):
    clean_df = clean_bars(
        frame(spark, "served_bars", [make_bar(n, time=minute(n)) for n in range(3)])
    )
    [row] = forecast(clean_df, minute(1)).collect()
    assert (row.time, row[3]) == (minute(1), fallback)


def test_forecasts_handle_constant_training_data(spark):
    clean_df = clean_bars(
        frame(spark, "served_bars", [make_bar(n, time=minute(n)) for n in range(9)])
    )
    assert 0.5 < forecasts.predict_direction(clean_df, minute(7)).first().p_up < 1
    assert forecasts.forecast_volume(clean_df, minute(7)).first()[3] == pytest.approx(
        100
    )


def squared_distances(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    centroids = np.array(
        [points[labels == label].mean(0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(-1)


def best_clustering_cost(points: np.ndarray, n_starts: int = 500) -> float:
    rng, costs = np.random.default_rng(9), []
    for _ in range(n_starts):
        initial_centroids = rng.choice(points, 4, replace=False)
        labels = ((points[:, None] - initial_centroids) ** 2).sum(-1).argmin(1)
        for _ in range(15):
            labels = squared_distances(points, labels).argmin(1)
        costs.append(squared_distances(points, labels).min(1).sum())
    return min(costs)


def test_clustering_converges_with_near_optimal_cost(spark, data_dir):
    clusters_df = learning.cluster_symbols(spark, data_dir)
    features_sql = f"""WITH {CLEAN_BARS_CTE}
        SELECT symbol, ln(count(*)) AS log_bars, avg(ln(1 + volume)) AS log_volume,
            avg(abs(high - low) / close) AS mean_range
        FROM clean GROUP BY symbol HAVING count(*) >= 20"""
    assert_matches_sql(clusters_df.drop("cluster_no"), data_dir, features_sql)
    pdf = clusters_df.toPandas()
    points = pdf[list(clusters.FEATURE_COLUMNS)].to_numpy()
    labels = pdf["cluster_no"].to_numpy()
    points = (points - points.mean(0)) / points.std(0)
    distances = squared_distances(points, labels)
    assert set(labels) == {0, 1, 2, 3}
    assert (distances.argmin(1) == labels).mean() >= 0.98
    assert distances[
        np.arange(len(labels)), labels
    ].sum() <= 1.5 * best_clustering_cost(points)


@pytest.mark.parametrize(
    ("volumes", "n_clusters"),
    [([5], 1), ([5] * 6, 1), ([5, 5, 6], 2), ([5] * 300 + [6, 7, 90], 4)],
)
def test_cluster_count_is_limited_by_distinct_feature_vectors(
    spark, volumes, n_clusters
):
    rows = [(f"S{n}", 3.0, float(volume), 0.1) for n, volume in enumerate(volumes)]
    features_df = spark.createDataFrame(rows, ["symbol", *clusters.FEATURE_COLUMNS])
    assert (
        clusters.cluster_by_features(features_df)
        .select("cluster_no")
        .distinct()
        .count()
        == n_clusters
    )


def test_simulated_regimes_are_recovered_across_volatility_scales(spark):
    rng, bars, true_regimes = Random(10), [], {}
    for symbol, calm_stddev in [("quiet", 0.0002), ("wild", 0.003)]:
        close, is_turbulent = 1_000.0, False
        for step in range(3_000):
            is_turbulent ^= rng.random() < (0.04 if is_turbulent else 0.015)
            close *= math.exp(rng.gauss(0, calm_stddev * (4 if is_turbulent else 1)))
            outlier_factor = 10 if step % 500 == 250 else 1
            bars.append(
                make_bar(
                    len(bars),
                    symbol=symbol,
                    time=minute(step),
                    close=close * outlier_factor,
                )
            )
            true_regimes[symbol, minute(step)] = "turbulent" if is_turbulent else "calm"
    labelled = regimes.label_regimes(
        clean_bars(frame(spark, "served_bars", bars))
    ).collect()
    assert len(labelled) == len(true_regimes)
    assert (
        np.mean([row.regime == true_regimes[row.symbol, row.time] for row in labelled])
        > 0.93
    )
    assert {
        (row.symbol, row.regime): row.regime_volatility for row in labelled
    } == pytest.approx(
        {
            ("quiet", "calm"): 0.0002,
            ("quiet", "turbulent"): 0.0008,
            ("wild", "calm"): 0.003,
            ("wild", "turbulent"): 0.012,
        },
        rel=0.15,
    )


def test_every_clean_bar_is_assigned_a_regime(spark, odd_dir):
    labelled = learning.volatility_regimes(spark, odd_dir).collect()
    expected_keys = fetch_sql_rows(
        odd_dir, f"WITH {CLEAN_BARS_CTE} SELECT symbol, time FROM clean"
    )
    assert_rows_equal([row[:2] for row in labelled], expected_keys)
    assert all(
        0 <= row.p_turbulent <= 1 and row.regime_volatility >= 0 for row in labelled
    )
    assert {row.regime for row in labelled if row.symbol == "FLAT"} == {"calm"}


def test_regime_posteriors_match_brute_force_path_enumeration(spark):
    returns = [0.01, -0.03, 0.0, 0.002, 0.05, -0.01]
    closes = 100 * np.exp(np.cumsum([0, *returns]))
    bars = [make_bar(n, time=minute(n), close=close) for n, close in enumerate(closes)]
    longer_series = [
        make_bar(n, symbol="B", time=minute(n), close=n + 1) for n in range(20)
    ]
    clean_df = clean_bars(frame(spark, "served_bars", bars + longer_series))
    labelled_df = (
        regimes.label_regimes(clean_df, math.inf).where("symbol = 'A'").orderBy("time")
    )

    baseline_variance = 0.01**2 * 2.198
    variances = [baseline_variance / 2, baseline_variance * 4]
    persistence = [0.95, 0.9]
    outlier_scale = 10 * math.sqrt(baseline_variance)
    paths = np.array(list(product([0, 1], repeat=len(closes))))
    weights = [
        (0.25 if path[0] else 0.75)
        * math.prod(
            (
                persistence[prev_state]
                if state == prev_state
                else 1 - persistence[prev_state]
            )
            * (
                0.995 * NormalDist(0, math.sqrt(variances[state])).pdf(log_return)
                + 0.005 * outlier_scale / math.pi / (outlier_scale**2 + log_return**2)
            )
            for (prev_state, state), log_return in zip(
                pairwise(path), returns, strict=True
            )
        )
        for path in paths
    ]
    expected = np.average(paths, axis=0, weights=weights)
    assert [row.p_turbulent for row in labelled_df.collect()] == pytest.approx(expected)
