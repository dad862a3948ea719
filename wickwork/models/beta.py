"""Estimate each symbol's market beta from one-minute returns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickwork.operators.series import with_next_minute_bar


def compute_market_betas(
    clean_bars: DataFrame, min_symbols: int = 5, min_returns: int = 30
) -> DataFrame:
    """Regress each symbol's one-minute returns on the market return by ordinary least squares.

    The market return is the cross-sectional median at each timestamp, with at most one return per
    symbol, and requires at least ``min_symbols`` returns. The fit runs as a single aggregation.
    """
    time_window = Window.partitionBy("time")
    market_return = F.when(
        F.count("*").over(time_window) >= min_symbols, F.median("own").over(time_window)
    )
    return (
        with_next_minute_bar(clean_bars, ["close"])
        .filter(F.isnotnull("next_close"))
        .selectExpr("symbol", "time", "next_close / close - 1 AS own")
        .withColumn("market", market_return)
        .filter(F.isnotnull("market"))
        .groupBy("symbol")
        .agg(
            F.count("*").alias("n_returns"),
            F.regr_slope("own", "market").alias("beta"),
            F.regr_intercept("own", "market").alias("alpha"),
            F.when(F.min("own") < F.max("own"), F.regr_r2("own", "market")).alias(
                "r_squared"
            ),
            (F.min("market") < F.max("market")).alias("market_moves"),
        )
        .filter(F.col("market_moves") & (F.col("n_returns") >= min_returns))
        .drop("market_moves")
    )
