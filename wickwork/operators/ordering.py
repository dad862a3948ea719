"""Running aggregates and row numbers over sequences too large for a single task.

A window partitioned only by symbol sends a hot symbol's entire history to one task. To avoid this
skew, each sequence is split into consecutive *slices*. Windows run within a slice, one summary row
per slice propagates values across boundaries, and those are joined back on the same partitioning.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wickwork.session import truncate_lineage, prepare_join_side

_RANGE_COLUMN = "_range"
_POSITION_COLUMN = "_place"
_BOUNDARY_COLUMN = "_on_edge"
_SINGLE_SEQUENCE_COLUMN = "_only_sequence"


@dataclass(frozen=True)
class SliceSpec:
    """Specification for grouping rows into ordered sequences and splitting those into slices.

    Attributes:
        by: Key columns that identify a sequence; empty for one global sequence. They must be
            non-null, so wrap a nullable column in a struct.
        slice: Slice id column. Must be non-null and non-decreasing within a sequence.
        order: Sort column. Must be unique within a sequence.
        on_edge: Optional boolean column, false where a sequence is known to fit in one slice.
    """

    by: tuple[str, ...]
    slice: str
    order: str
    on_edge: str | None = None

    @property
    def keys(self) -> list[str]:
        """Key columns that identify a slice."""
        return [*self.by, self.slice]

    @property
    def within(self) -> WindowSpec:
        """Ordered window over the rows of a slice."""
        return Window.partitionBy(*self.keys).orderBy(self.order)

    @property
    def across(self) -> WindowSpec:
        """Ordered window over the per-slice summary rows of a sequence."""
        return Window.partitionBy(*self.by).orderBy(self.slice)


class WindowMeasure(NamedTuple):
    """A window function over a sliced sequence, computed in three steps.

    Attributes:
        summarize: Aggregates one slice.
        carry: Derives each slice's carry-over value, possibly null, from the slice summaries.
        finish: Computes each row's result from its own slice and the carry-over value.
    """

    summarize: Callable[[SliceSpec], Column]
    carry: Callable[[Column, WindowSpec], Column]
    finish: Callable[[Column, WindowSpec], Column]


def before(window: WindowSpec) -> WindowSpec:
    """Return ``window`` with a frame of all preceding rows, excluding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Return ``window`` with a frame of all preceding rows and the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def running_total(value: Column) -> WindowMeasure:
    """Build a measure for the cumulative sum of a non-null ``value``, including the current row."""
    return WindowMeasure(
        lambda _: F.sum(value),
        lambda slice_sum, across: F.sum(slice_sum).over(before(across)),
        lambda carry, within: F.zeroifnull(carry)
        + F.sum(value).over(cumulative_window(within)),
    )


def running_maximum(value: Column) -> WindowMeasure:
    """Build a measure for the running maximum. Sort ties are allowed and share a window frame."""
    return preceding_maximum(value)._replace(
        finish=lambda carry, within: F.greatest(carry, F.max(value).over(within))
    )


def preceding_maximum(value: Column) -> WindowMeasure:
    """Build a measure for the maximum ``value`` over preceding rows; null for the first row."""
    return WindowMeasure(
        lambda _: F.max(value),
        lambda slice_max, across: F.max(slice_max).over(before(across)),
        lambda carry, within: F.greatest(carry, F.max(value).over(before(within))),
    )


def first(value: Column) -> WindowMeasure:
    """Build a measure for the first row's ``value``. The input must be non-null."""
    return WindowMeasure(
        lambda spec: F.min_by(value, spec.order),
        lambda slice_first, across: F.first(slice_first).over(
            cumulative_window(across)
        ),
        lambda carry, _: carry,
    )


def lag_value(value: Column) -> WindowMeasure:
    """Build a measure for the one-row lag of a non-null ``value``; null for the first row."""
    return WindowMeasure(
        lambda spec: F.max_by(value, spec.order),
        lambda slice_last, across: F.lag(slice_last).over(across),
        lambda carry, within: F.coalesce(F.lag(value).over(within), carry),
    )


def lead_value(value: Column) -> WindowMeasure:
    """Build a measure for the one-row lead of a non-null ``value``; null for the last row."""
    return WindowMeasure(
        lambda spec: F.min_by(value, spec.order),
        lambda slice_first, across: F.lead(slice_first).over(across),
        lambda carry, within: F.coalesce(F.lead(value).over(within), carry),
    )


def with_window_measures(
    rows: DataFrame, spec: SliceSpec, **measures: WindowMeasure
) -> DataFrame:
    """Add one column per measure, equivalent to a window function over the entire sequence."""
    partitioned = rows.repartition(*spec.keys)
    summary_input = partitioned.filter(spec.on_edge) if spec.on_edge else partitioned
    summaries = summary_input.groupBy(*spec.keys).agg(
        *(measure.summarize(spec).alias(name) for name, measure in measures.items())
    )
    carry_values = summaries.withColumns(
        {
            name: measure.carry(F.col(name), spec.across)
            for name, measure in measures.items()
        }
    ).dropna(how="all", subset=list(measures))
    # With an inner join, Spark would infer a filter on one branch, preventing scan reuse.
    return partitioned.join(carry_values, spec.keys, "left").withColumns(
        {
            name: measure.finish(F.col(name), spec.within)
            for name, measure in measures.items()
        }
    )


def range_partition(
    rows: DataFrame, by: Sequence[str], order: Sequence[Column | str]
) -> tuple[DataFrame, SliceSpec]:
    """Range-partition sequences with no natural slice column into roughly equal slices.

    Partitioning on both ``by`` and ``order`` spreads a hot key across partitions. Spark resamples
    the range boundaries on every action, so the result is checkpointed to keep them stable.
    """
    partitioned = (
        rows.repartitionByRange(*by, *order)
        .sortWithinPartitions(*by, *order)
        .withColumns(
            {
                _RANGE_COLUMN: F.spark_partition_id(),
                _POSITION_COLUMN: F.monotonically_increasing_id(),
            }
        )
    )
    return truncate_lineage(partitioned), SliceSpec(
        tuple(by), _RANGE_COLUMN, _POSITION_COLUMN
    )


def range_partition_short_sequences(
    rows: DataFrame, by: str, order: Sequence[Column | str]
) -> tuple[DataFrame, SliceSpec]:
    """Like ``range_partition``, but avoid a summary row per sequence when most are short.

    Only a partition's first and last sequences can cross a boundary, so only those are summarized.
    """
    partitioned, spec = range_partition(rows, [by], order)
    boundary_keys = partitioned.groupBy(_RANGE_COLUMN).agg(
        F.array(F.min(by), F.max(by)).alias(_BOUNDARY_COLUMN)
    )
    is_boundary = F.array_contains(_BOUNDARY_COLUMN, F.col(by))
    flagged = partitioned.join(
        prepare_join_side(boundary_keys), _RANGE_COLUMN
    ).withColumn(_BOUNDARY_COLUMN, is_boundary)
    return flagged, replace(spec, on_edge=_BOUNDARY_COLUMN)


def with_group_row_number(
    rows: DataFrame, by: Sequence[str], order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add consecutive zero-based row numbers within each group, using a single sort."""
    partitioned, spec = range_partition(rows, by, order)
    preceding_count = F.zeroifnull(F.sum("n_rows").over(before(spec.across)))
    offsets = _compute_slice_sizes(partitioned, spec).select(
        *spec.keys, (preceding_count - F.col("first_place")).alias("_shift")
    )
    joined = partitioned.join(prepare_join_side(offsets), spec.keys)
    return joined.select(
        *rows.columns, (F.col(_POSITION_COLUMN) + F.col("_shift")).alias(name)
    )


def with_global_row_number(
    rows: DataFrame, order: Sequence[Column | str], name: str, start: int
) -> DataFrame:
    """Add consecutive global row numbers beginning at ``start``, using a single sort."""
    return with_offset_row_number(
        rows.withColumn(_SINGLE_SEQUENCE_COLUMN, F.lit(0)),
        _SINGLE_SEQUENCE_COLUMN,
        order,
        name,
        [start],
    ).drop(_SINGLE_SEQUENCE_COLUMN)


def with_offset_row_number(
    rows: DataFrame,
    by: str,
    order: Sequence[Column | str],
    name: str,
    starts: Sequence[int],
) -> DataFrame:
    """Add consecutive row numbers for a few groups, from ``starts[n]`` where ``by`` is ``n``."""
    partitioned, spec = range_partition(rows, [by], order)
    offsets, next_numbers = {}, list(starts)
    # Each slice starts a new group or a new sort partition, so there are few slices regardless of
    # input size, and group_id + partition_id uniquely identifies each one.
    for group_id, partition_id, n_rows, first_position in sorted(
        _compute_slice_sizes(partitioned, spec).collect()
    ):
        offsets[group_id + partition_id] = next_numbers[group_id] - first_position
        next_numbers[group_id] += n_rows
    offset_list = [
        offsets.get(slice_id) for slice_id in range(max(offsets, default=0) + 1)
    ]
    slice_index = (F.col(by) + F.col(_RANGE_COLUMN)).cast("int")
    offset = F.get(
        F.from_json(F.lit(json.dumps(offset_list)), "ARRAY<BIGINT>"), slice_index
    )
    return partitioned.select(
        *rows.columns, (F.col(_POSITION_COLUMN) + offset).alias(name)
    )


def _compute_slice_sizes(partitioned: DataFrame, spec: SliceSpec) -> DataFrame:
    return partitioned.groupBy(*spec.keys).agg(
        F.count("*").alias("n_rows"), F.min(_POSITION_COLUMN).alias("first_place")
    )
