"""Tests that computations over slices match a single pass over each full sequence."""

from itertools import groupby
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal
from wickwork.operators import ordering
from wickwork.operators.ordering import SliceSpec, before
from wickwork.operators.smoothing import ExponentialSmoother, with_prior_levels

SCHEMA = "name STRING, place BIGINT, value DOUBLE"
COLUMNS = ["name", "place", "value"]


@pytest.fixture(scope="module")
def rows():
    """Return sorted rows for three groups: a hot key, a small group and a single row."""
    rng = Random(3)
    group_sizes = {"hot": 3_000, "short": 40, "single": 1}
    return [
        (name, position, rng.choice([0.0, rng.uniform(-1e3, 1e3)]))
        for name, size in group_sizes.items()
        for position in sorted(rng.sample(range(-2_000, 9_000), size))
    ]


@pytest.fixture
def table(spark, rows, separate_tasks):
    return spark.createDataFrame(Random(4).sample(rows, len(rows)), SCHEMA)


def partition_by_position(df, width):
    slice_spec = SliceSpec(by=("name",), slice="block", order="place")
    return df.withColumn("block", F.floor(F.col("place") / width)), slice_spec


@pytest.mark.parametrize("width", [1, 700, 10**6, "ranges"])
def test_sliced_measures_match_native_window_functions(table, width):
    value = F.col("value")
    window = Window.partitionBy("name").orderBy("place")
    cases = {
        "total": (ordering.running_total(F.col("place")), F.sum("place").over(window)),
        "peak": (ordering.running_maximum(value), F.max(value).over(window)),
        "earlier_peak": (
            ordering.preceding_maximum(value),
            F.max(value).over(before(window)),
        ),
        "last": (ordering.lag_value(value), F.lag(value).over(window)),
        "next": (ordering.lead_value(value), F.lead(value).over(window)),
    }
    if width == "ranges":
        sliced_df, slice_spec = ordering.range_partition(table, ["name"], ["place"])
    else:
        sliced_df, slice_spec = partition_by_position(table, width)
    measures = {name: measure for name, (measure, _) in cases.items()}
    assert_rows_equal(
        ordering.with_window_measures(sliced_df, slice_spec, **measures).select(
            *COLUMNS, *cases
        ),
        table.select(
            *COLUMNS, *(window_expr for _, window_expr in cases.values())
        ).collect(),
    )


def test_range_partition_splits_hot_key(table, rows):
    partitioned_df, slice_spec = ordering.range_partition(table, ["name"], ["place"])
    max_slice_size = (
        partitioned_df.groupBy(*slice_spec.keys).count().agg(F.max("count")).first()[0]
    )
    assert max_slice_size < len(rows) / 4


def test_group_row_numbers_are_contiguous(table, rows):
    expected = [
        (*row, n)
        for _, group in groupby(rows, lambda row: row[0])
        for n, row in enumerate(group)
    ]
    assert_rows_equal(
        ordering.with_group_row_number(table, ["name"], ["place"], "n"), expected
    )


def test_global_row_numbers_are_contiguous(table, rows):
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[0]))
    numbered_df = ordering.with_global_row_number(
        table, [F.desc("place"), "name"], "n", start=2**40
    )
    assert_rows_equal(
        numbered_df, [(*row, n) for n, row in enumerate(sorted_rows, start=2**40)]
    )


@pytest.mark.parametrize("width", [3, 700, 10**6])
def test_smoothing_matches_sequential_recurrence(table, rows, width):
    decays = {"quick": 0.25, "slow": 0.999}
    expected = []
    for _, group in groupby(rows, lambda row: row[0]):
        levels = None
        for row in group:
            levels = levels or [row[2] + 1] * len(decays)
            expected.append((*row, *levels))
            levels = [
                decay * level + (1 - decay) * row[2]
                for decay, level in zip(decays.values(), levels, strict=True)
            ]
    value = F.col("value")
    smoothers = {
        name: ExponentialSmoother(value, decay, value + 1)
        for name, decay in decays.items()
    }
    smoothed_df = with_prior_levels(*partition_by_position(table, width), **smoothers)
    assert_rows_equal(smoothed_df.select(*COLUMNS, *decays), expected)


def test_smoothing_rejects_decay_that_would_overflow(table):
    with pytest.raises(ValueError, match="decay"):
        with_prior_levels(
            *partition_by_position(table, 1),
            level=ExponentialSmoother(F.lit(1.0), 0.01, F.lit(0.0)),
        )


def test_row_numbers_start_at_per_sequence_offsets(spark, separate_tasks):
    lengths = [3, 0, 500, 1, 2, 90]
    offsets = [10, 20, 0, 2**40, 7, 7]
    rows = [
        (sequence, n) for sequence, length in enumerate(lengths) for n in range(length)
    ]
    df = spark.createDataFrame(rows, "sequence BIGINT, place BIGINT").repartition(3)
    numbered_df = ordering.with_offset_row_number(
        df, "sequence", ["place"], "number", offsets
    )
    assert_rows_equal(
        numbered_df, [(sequence, n, offsets[sequence] + n) for sequence, n in rows]
    )
