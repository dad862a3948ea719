"""Exact medians of groups too large for one task's memory.

Spark's exact ``median`` keeps a count for every distinct value in a group. Clamping values to a
range around the median doesn't change it, so a large group is first clamped to tight bounds around
its approximate median. Nearly all values then equal one of the two bounds and are combined by
partial aggregation before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LARGE_GROUP_ROWS = 100_000
# The sketch's relative rank error is at most 1 / accuracy, so these bounds contain the median.
_ACCURACY = 10_000
_MEDIAN_QUANTILE_BOUNDS = [0.5 - 2 / _ACCURACY, 0.5 + 2 / _ACCURACY]


def clamp_around_median(
    df: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add a low-cardinality column that has the same median per group as ``value_col``.

    Neither ``value_col`` nor ``group_cols`` may contain nulls.
    """
    bounds_df = (
        df.groupBy(*group_cols)
        .agg(
            F.count("*").alias("n_rows"),
            F.percentile_approx(value_col, _MEDIAN_QUANTILE_BOUNDS, _ACCURACY).alias(
                output_col
            ),
        )
        .filter(F.col("n_rows") > _LARGE_GROUP_ROWS)
        .drop("n_rows")
    )
    # Small groups stay unclamped: their bounds are null, which ``greatest`` and ``least`` skip.
    clamped = F.greatest(F.get(output_col, 0), F.least(value_col, F.get(output_col, 1)))
    return df.join(bounds_df, list(group_cols), "left").withColumn(output_col, clamped)
