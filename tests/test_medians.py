"""Tests that clamping preserves the median of each group."""

import pytest
from pyspark.sql import functions as F

from wickwork.operators.medians import clamp_around_median


@pytest.mark.parametrize(
    "value", ["xxhash64(id) DIV 1000000", "id", "IF(id % 2 = 0, 1, 1000000)"]
)
def test_clamping_preserves_median_and_limits_cardinality(spark, value):
    group_expr = (
        "CASE WHEN id < 300000 THEN 'even' WHEN id < 400001 THEN 'odd' ELSE 'small' END"
    )
    df = spark.range(400_101).selectExpr(f"{group_expr} AS name", f"{value} AS value")
    group_stats = (
        clamp_around_median(df, ["name"], "value", "clamped")
        .groupBy("name")
        .agg(F.median("value"), F.median("clamped"), F.count_distinct("clamped"))
        .collect()
    )
    assert len(group_stats) == 3
    for _, median, clamped_median, n_distinct in group_stats:
        assert clamped_median == median
        assert n_distinct < 200
