"""Cluster symbols by trading behaviour."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork.session import truncate_lineage

FEATURE_COLUMNS = ("log_bars", "log_volume", "mean_range")

# Features within this relative tolerance are constant, apart from rounding due to summation order.
_CONSTANT_TOLERANCE = 1e-12


def build_symbol_features(clean_bars: DataFrame, min_bars: int = 20) -> DataFrame:
    """Compute activity, volume and price range features for symbols with at least ``min_bars`` bars."""
    return (
        clean_bars.groupBy("symbol")
        .agg(
            F.count("*").alias("n_bars"),
            F.avg(F.log1p("volume")).alias("log_volume"),
            F.avg(F.expr("abs(high - low) / close")).alias("mean_range"),
        )
        .filter(F.col("n_bars") >= min_bars)
        .withColumn("log_bars", F.log("n_bars"))
        .select("symbol", *FEATURE_COLUMNS)
    )


def cluster_by_features(
    features_df: DataFrame, k: int = 4, n_init: int = 8
) -> DataFrame:
    """Add ``cluster_no`` by running k-means on the standardised features.

    A single initialisation can converge to a poor local optimum, so ``n_init`` models are fitted in
    parallel and the one with the lowest training cost is used.
    """
    features_df = truncate_lineage(features_df)
    stats = features_df.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in FEATURE_COLUMNS)
    ).first()
    standardised = [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURE_COLUMNS, stats, strict=True)
        if stddev and stddev > abs(mean) * _CONSTANT_TOLERANCE
    ]
    if not standardised:
        return features_df.withColumn("cluster_no", F.lit(0))
    vectors_df = features_df.withColumn(
        "features", array_to_vector(F.array(*standardised))
    )

    @inheritable_thread_target(features_df.sparkSession)
    def fit(seed: int) -> KMeansModel:
        # Each initialisation step may find only one extreme outlier, so k steps ensure k centroids.
        kmeans = KMeans(
            k=k, seed=seed, initSteps=k, maxIter=100, predictionCol="cluster_no"
        )
        return kmeans.fit(vectors_df)

    with ThreadPoolExecutor(n_init) as pool:
        best_model = min(
            pool.map(fit, range(n_init)), key=lambda model: model.summary.trainingCost
        )
    return best_model.transform(vectors_df).drop("features")
