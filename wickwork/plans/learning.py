"""Queries that fit a model to the served table's cleaned bars."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wickwork.models import beta, clusters, forecasts, regimes
from wickwork.plans.analytics import read_clean_bars
from wickwork.plans.settings import TRAINING_CUTOFF
from wickwork.schemas import PRICE_COLUMNS


def fit_market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's beta by regressing its one-minute returns on market returns."""
    return beta.compute_market_betas(read_clean_bars(spark, data_dir, "close"))


def predict_next_direction(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train on bars before ``cutoff``; for the rest, predict the probability the next candle is up."""
    return forecasts.predict_direction(
        read_clean_bars(spark, data_dir, *PRICE_COLUMNS), cutoff
    )


def forecast_bar_volume(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train on bars before ``cutoff``; for the rest, forecast the next minute's volume."""
    return forecasts.forecast_volume(read_clean_bars(spark, data_dir, "volume"), cutoff)


def cluster_symbols(spark: SparkSession, data_dir: str, *, k: int = 4) -> DataFrame:
    """Cluster symbols by trading activity, volume and price range."""
    bars = read_clean_bars(spark, data_dir, "high", "low", "close", "volume")
    return clusters.cluster_by_features(clusters.build_symbol_features(bars), k)


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each cleaned bar as calm or turbulent using a per-symbol hidden Markov model."""
    return regimes.label_regimes(read_clean_bars(spark, data_dir, "close"))
