"""Helpers for parsing raw rows and splitting them into valid and rejected records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add a column that is evaluated once per row, however many downstream filters use it.

    With a plain projection, predicate pushdown duplicates the expression into every filter.
    A generator prevents this because filters on its output cannot be pushed below it.
    """
    return df.withColumn(name, F.explode(F.array(expression)))


def has_split_per_core(df: DataFrame) -> bool:
    """Return whether the input has at least one partition per core."""
    return df.rdd.getNumPartitions() >= df.sparkSession.sparkContext.defaultParallelism


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input of a few small files across all cores before expensive per-row work.

    Inputs with at least one partition per core are unchanged, so large inputs are never shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df if has_split_per_core(df) else df.repartition(parallelism)


def filter_valid(validated: DataFrame) -> DataFrame:
    """Return the rows with no rejection ``reason``, dropping that column."""
    return validated.filter(F.isnull("reason")).drop("reason")


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the rows with a rejection ``reason``.

    Rejected rows are sparse, so they are rebalanced to avoid one small quarantine file per task.
    """
    return validated.filter(F.isnotnull("reason")).hint("rebalance")
