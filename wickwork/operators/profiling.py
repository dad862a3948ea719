"""Data profiling and approximate statistics for the serving table, using mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickwork.functions.clock import seconds_between
from wickwork.operators.quality import column_named

# Log2 of the HyperLogLog sketch sizes, giving standard errors of about 0.8% and 0.4%.
_COLUMN_SKETCH_BITS = 14
_DAY_SKETCH_BITS = 16
# The relative rank error of approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
_LATENCY_QUANTILES = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}


def sample_batch(
    df: DataFrame, key_columns: Sequence[str], n: int = 1_000
) -> DataFrame:
    """Return the first ``n`` rows by key as a deterministic sample for drafting a suite."""
    return df.orderBy(*key_columns).limit(n)


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact row and null counts and approximate distinct counts per column in one scan."""
    profiles = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("n_rows"),
            F.count_if(column_named(name).isNull()).alias("n_nulls"),
            _approx_distinct(column_named(name)).alias("approx_distinct"),
        )
        for name in df.columns
    )
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def _approx_distinct(column: Column) -> Column:
    # Hash first: HLL sketches accept only integers, strings and binary, and ignore empty strings.
    hashed = F.when(column.isNotNull(), F.xxhash64(column))
    return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, _COLUMN_SKETCH_BITS))


def compute_latency_percentiles(bars: DataFrame) -> DataFrame:
    """Compute percentile and maximum latency per symbol, in seconds from market time to insert."""
    quantiles = F.percentile_approx(
        "latency", list(_LATENCY_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        bars.dropna(subset=["time", "event_time"])
        .withColumn("latency", seconds_between(F.col("time"), F.col("event_time")))
        .groupBy("symbol")
        .agg(
            F.count("*").alias("n_rows"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(_LATENCY_QUANTILES)
            ),
            F.max("latency").alias("max_seconds"),
        )
    )


def build_daily_bar_sketches(bars: DataFrame) -> DataFrame:
    """Compute the row count and an HLL sketch of (symbol, time) pairs per insertion date."""
    return (
        bars.dropna(subset=["symbol", "time", "event_time"])
        .groupBy(F.col("event_time").cast("date").alias("day"))
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg(F.xxhash64("symbol", "time"), _DAY_SKETCH_BITS).alias(
                "sketch"
            ),
        )
    )


def estimate_distinct_bars_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct bar counts per day, per week and overall by merging the daily sketches."""
    periods_sql = """stack(3,
        'day', day,
        'week', trunc(day, 'week'),
        'all', CAST(NULL AS DATE)
    ) AS (grain, period)"""
    return (
        sketches.selectExpr("*", periods_sql)
        .groupBy("grain", "period")
        .agg(
            F.coalesce("period", F.min("day")).alias("period_start"),
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_bars"),
        )
        .drop("period")
    )
