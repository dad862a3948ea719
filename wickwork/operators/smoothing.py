"""Exact exponential smoothing of long series, computed in parallel within the JVM.

The recurrence ``level = decay * level + (1 - decay) * value`` is linear. After ``k`` rows of a
chunk with starting level ``start``, the level is::

    decay**k * (start + sum((1 - decay) * value[j] / decay**(j + 1) for j in range(k)))

The sum is a window aggregate within the chunk. A prefix scan over one summary row per chunk then
gives each chunk's starting level. History is never truncated: the first bar still affects the last.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickwork.operators.ordering import SliceSpec, before

# Chunks are small enough that 1 / decay**k stays well within the range of a double.
_CHUNK_ROWS = 400
_MIN_DECAY = 0.25


class ExponentialSmoother(NamedTuple):
    """Definition of an exponential moving average.

    Attributes:
        value: The expression to smooth. Must be non-null.
        decay: The weight given to the previous level at each row.
        start: The initial level before a sequence's first row, evaluated on that row.
    """

    value: Column
    decay: float
    start: Column

    def step(self, level: Column) -> Column:
        """Return the level after the current row, given the prior ``level``."""
        return level + (self.value - level) * (1 - self.decay)


def with_prior_levels(
    rows: DataFrame, spec: SliceSpec, **smoothers: ExponentialSmoother
) -> DataFrame:
    """Add one column per smoother with its level before the current row is applied."""
    if not all(_MIN_DECAY <= smoother.decay < 1 for smoother in smoothers.values()):
        raise ValueError(f"A decay must be at least {_MIN_DECAY} and below 1.")
    chunk_keys = [*spec.keys, "_stretch"]
    step = F.col("_step")
    terms = {
        name: smoother.value * (1 - smoother.decay) / F.pow(smoother.decay, step + 1)
        for name, smoother in smoothers.items()
    }
    weighted = (
        rows.withColumn("_step", F.row_number().over(spec.within) - 1)
        .withColumns(
            {"_stretch": F.floor(step / _CHUNK_ROWS), "_step": step % _CHUNK_ROWS}
        )
        .withColumns(terms)
    )
    preceding_window = before(Window.partitionBy(*chunk_keys).orderBy(step))
    levels = {
        name: F.pow(smoother.decay, step)
        * (F.col(f"_carried.{name}") + F.zeroifnull(F.sum(name).over(preceding_window)))
        for name, smoother in smoothers.items()
    }
    return (
        weighted.join(
            _compute_chunk_start_levels(weighted, spec, smoothers), spec.keys, "left"
        )
        .withColumn("_carried", F.element_at("_carried", F.col("_stretch")))
        .withColumns(levels)
        .select(*rows.columns, *smoothers)
    )


def _compute_chunk_start_levels(
    weighted: DataFrame, spec: SliceSpec, smoothers: dict[str, ExponentialSmoother]
) -> DataFrame:
    """Return one row per slice with a map from chunk index to that chunk's starting levels."""
    summaries = weighted.groupBy(*spec.keys, "_stretch").agg(
        F.count("*").alias("n_rows"),
        *(F.sum(name).alias(name) for name in smoothers),
        *(
            F.min_by(smoother.start, "_step").alias(f"{name}_start")
            for name, smoother in smoothers.items()
        ),
    )
    summary = F.struct(*(name for name in summaries.columns if name not in spec.by))
    start_levels = {
        name: _prefix_scan_levels(name, smoother.decay)
        for name, smoother in smoothers.items()
    }
    map_entry = F.struct("stretches._stretch", F.struct(*smoothers))
    return (
        summaries.groupBy(*spec.by)
        .agg(F.sort_array(F.collect_list(summary)).alias("stretches"))
        .withColumns(start_levels)
        .select(*spec.by, F.inline(F.arrays_zip("stretches", *smoothers)))
        .filter(F.isnotnull("stretches"))
        .groupBy(*spec.by, F.col(f"stretches.{spec.slice}").alias(spec.slice))
        .agg(F.map_from_entries(F.collect_list(map_entry)).alias("_carried"))
    )


def _prefix_scan_levels(name: str, decay: float) -> Column:
    """Return the starting level of each chunk in ``stretches``, followed by the final level.

    Each chunk is an affine transform of the level. The scan uses recursive doubling, composing
    twice as many transforms in each round, to avoid work quadratic in the history length.
    """

    def make_affine(scale: Column, shift: Column) -> Column:
        return F.struct(scale.alias("scale"), shift.alias("shift"))

    def chunk_to_affine(chunk: Column) -> Column:
        scale = F.pow(decay, chunk["n_rows"])
        return make_affine(scale, scale * chunk[name])

    def apply_scan_round(transforms: Column, round_index: Column) -> Column:
        def compose(current: Column, index: Column) -> Column:
            prior = F.get(transforms, index - F.pow(2, round_index).cast("int"))
            composed = make_affine(
                current.scale * prior.scale, current.scale * prior.shift + current.shift
            )
            return F.when(prior.isNull(), current).otherwise(composed)

        return F.transform(transforms, compose)

    rounds = F.sequence(F.lit(0), F.log2(F.size("stretches")).cast("int"))
    prefixes = F.aggregate(
        rounds, F.transform("stretches", chunk_to_affine), apply_scan_round
    )
    start = F.get("stretches", 0)[f"{name}_start"].cast("double")
    return F.array_prepend(
        F.transform(prefixes, lambda f: f.scale * start + f.shift), start
    )
