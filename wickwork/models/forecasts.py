"""Next-minute forecasts per symbol, trained before a cutoff and scored at or after it.

An example is a clean bar followed by another exactly one minute later. To avoid look-ahead bias,
features use only the current and earlier bars, and an example is used for training only if its
target bar is before the cutoff.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickwork.functions.clock import timestamp_ntz_literal
from wickwork.operators.ordering import cumulative_window
from wickwork.operators.series import (
    BAR_KEY,
    MINUTE,
    TRADING_DAY_SLICING,
    with_next_minute_bar,
)
from wickwork.session import truncate_lineage

# Typical body and range of a one-minute bar, relative to its open.
_BODY_SCALE = 0.001
_RANGE_SCALE = 0.002
_LOOKBACK_BARS = 5
# Light regularisation keeps the fits well defined with collinear features or separable classes.
_REG_PARAM = 1e-4
# Bounds that keep probabilities strictly between 0 and 1, and volumes within 64 bits.
_MAX_LOG_ODDS = 20.0
_MAX_LOG_VOLUME = 43.0


def predict_direction(clean: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the next bar's actual direction and predicted up probability, from ``cutoff`` onward.

    The model is a logistic regression on the bar's body and range, both bounded with tanh so that a
    bad tick has no more influence than a large move. With no training data the probability is 0.5.
    """
    features = F.array(
        F.tanh(F.expr("(close - open) / open") / _BODY_SCALE),
        F.tanh(F.expr("abs(high - low) / open") / _RANGE_SCALE),
    )
    bars = with_next_minute_bar(clean.withColumn("up", F.expr("close >= open")), ["up"])
    examples = bars.select(*BAR_KEY, "next_up", features.alias("features"))
    train_df, test_df = _train_test_split(examples, F.col("next_up"), cutoff)
    log_odds = F.lit(0.0)
    if not train_df.isEmpty():
        model = LogisticRegression(
            family="binomial", regParam=_REG_PARAM, tol=1e-5
        ).fit(train_df)
        log_odds = _linear_score(model.intercept, model.coefficients.toArray().tolist())
    p_up = 1 / (1 + F.exp(-_clamp(log_odds, -_MAX_LOG_ODDS, _MAX_LOG_ODDS)))
    return test_df.select(*BAR_KEY, "next_up", p_up.alias("p_up"))


def forecast_volume(clean: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the next bar's actual and forecast volume for each example from ``cutoff`` onward.

    Log volume reverts to its rolling and daily means, and a linear regression estimates the
    reversion per minute. With no training data the forecast is the current bar's volume.
    """
    log_volume = F.log1p("volume")
    day_window = TRADING_DAY_SLICING.within
    features = F.array(
        F.avg(log_volume).over(day_window.rowsBetween(1 - _LOOKBACK_BARS, 0))
        - log_volume,
        F.avg(log_volume).over(cumulative_window(day_window)) - log_volume,
    )
    bars = with_next_minute_bar(clean, ["volume"])
    examples = bars.select(
        *BAR_KEY, "volume", "next_volume", features.alias("features")
    )
    train_df, test_df = _train_test_split(
        examples, F.log1p("next_volume") - log_volume, cutoff
    )
    forecast = F.col("volume").cast("double")
    if not train_df.isEmpty():
        model = LinearRegression(solver="normal", regParam=_REG_PARAM).fit(train_df)
        log_forecast = log_volume + _linear_score(
            model.intercept, model.coefficients.toArray().tolist()
        )
        forecast = F.expm1(_clamp(log_forecast, 0.0, _MAX_LOG_VOLUME))
    return test_df.select(*BAR_KEY, "next_volume", forecast.alias("forecast_volume"))


def _train_test_split(
    examples: DataFrame, label: Column, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split at ``cutoff`` into an MLlib-format training set and a test set, dropping null labels."""
    examples = truncate_lineage(examples.filter(label.isNotNull()))
    train_df = examples.filter(
        F.col("time") < timestamp_ntz_literal(cutoff - MINUTE)
    ).select(
        array_to_vector(F.col("features")).alias("features"),
        label.cast("double").alias("label"),
    )
    return train_df, examples.filter(F.col("time") >= timestamp_ntz_literal(cutoff))


def _linear_score(intercept: float, weights: Sequence[float]) -> Column:
    terms = (F.get("features", i) * weight for i, weight in enumerate(weights))
    return sum(terms, F.lit(intercept))


def _clamp(value: Column, low: float, high: float) -> Column:
    return F.greatest(F.lit(low), F.least(value, F.lit(high)))
