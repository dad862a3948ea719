"""Curriculum sampling: mix sources using weights that vary over the course of training.

Training time is normalized to [0, 1]. A source's *schedule* lists its weights at evenly spaced
points, with linear interpolation in between. Its integral determines the source's share of the
budget, and the integral up to a given time determines its cumulative word target. Each source's
documents are shuffled and concatenated, and the sequence repeats for each epoch. A document's
position is the time at which the cumulative target reaches its midpoint. Sorting all documents by
position interleaves the sources according to their schedules.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickwork.llm.frames import (
    digest,
    document_key,
    let,
    deduplicate_documents,
    get_shuffle_partitions,
    text_hash,
)
from wickwork.llm.words import tokenize_column
from wickwork.operators.ordering import (
    SliceSpec,
    with_global_row_number,
    running_total,
    with_window_measures,
)
from wickwork.session import truncate_lineage, prepare_join_side

Schedule = Sequence[float]


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Schedule]
) -> DataFrame:
    """Assign schedules round-robin to sources sorted by code point, nulls last."""
    sources = docs.select("source").distinct()
    ranked = with_global_row_number(
        sources, [F.asc_nulls_last("source")], "rank", start=0
    )
    schedule_array = F.array(
        *(F.lit([float(weight) for weight in schedule]) for schedule in schedules)
    )
    schedule_index = (F.col("rank") % len(schedules)).cast("int")
    return ranked.select(
        "source", F.get(schedule_array, schedule_index).alias("weights")
    )


def plan_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    *,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Build a deterministic plan of how often and when each document is sampled for training.

    Documents are never split, so a source deviates from its target by at most half a document. If
    a source can't fill its share within ``max_epochs``, the remainder is redistributed to the
    other sources in proportion to their weights.

    A document's size is its word count; null and empty texts have no words and are never sampled.
    A null source is treated as a regular source, and sources without a schedule get no budget.
    Duplicate rows and rows with null ids count as separate documents. Other columns are ignored,
    and empty input produces an empty result.

    Args:
        docs: Documents with ``doc_id``, ``source`` and ``text`` columns.
        schedules: One row per ``source`` with its ``weights``, an array of non-negative numbers.
        budget_share: Total word budget, as a fraction of the words in ``docs``.
        max_epochs: Maximum number of times a document may be sampled.
        seed: Seed for shuffling the documents within each source.

    Returns:
        A DataFrame with ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` (the source's
        word target), ``taken`` (words sampled from the document), ``text_hash`` (distinguishes
        documents with the same id) and ``positions`` (training times at which it is sampled).
    """
    doc_sizes = truncate_lineage(
        docs.select(
            "doc_id",
            "source",
            text_hash().alias("text_hash"),
            _source_key().alias("source_key"),
            F.size(tokenize_column(F.col("text"))).cast("long").alias("size"),
        )
    )
    targets = _compute_source_targets(doc_sizes, schedules, budget_share, max_epochs)
    with_targets = _with_cumulative_words(doc_sizes, seed).join(
        prepare_join_side(targets), "source_key"
    )
    size, target = F.col("size"), F.col("target")
    midpoints = F.transform(
        F.sequence(F.lit(0), F.lit(max_epochs - 1)),
        lambda epoch: epoch * F.col("source_size") + F.col("words_so_far") - size / 2,
    )
    within_target = F.filter(
        midpoints, lambda midpoint: (size > 0) & (midpoint < target)
    )
    positions = F.transform(
        within_target, lambda midpoint: _schedule_inverse_cdf(midpoint / target)
    )
    return with_targets.withColumn("positions", positions).select(
        *("doc_id", "source", "size", "source_size", "target"),
        (size * F.size("positions")).alias("taken"),
        *("text_hash", "positions"),
    )


def apply_training_order(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` unchanged, once per planned position, range-sorted by position.

    Rows with the same ``doc_id``, source and text all use a single representative row.
    """
    key = document_key(F.col("doc_id"), F.col("text_hash")).alias("key")
    source_key = _source_key().alias("source_key")
    scheduled = plan.filter("taken > 0").select(key, source_key, "positions")
    return (
        deduplicate_documents(docs, source_key)
        .join(scheduled, ["key", "source_key"])
        .withColumn("position", F.explode("positions"))
        .orderBy("position", "key", "source_key")
        .select("row.*")
    )


def _source_key() -> Column:
    """Return a compact, non-null join key for the source."""
    return F.coalesce(digest(F.col("source").cast("string")), F.lit(b""))


def _with_cumulative_words(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Add ``words_so_far``, each source's running word count in shuffled order.

    Each source is spread across all tasks to avoid skew.
    """
    random_key = F.shiftrightunsigned(
        F.xxhash64("doc_id", "text_hash", F.lit(seed)), 24
    )
    with_sort_keys = doc_sizes.withColumns(
        {
            "slice": F.shiftright(
                random_key * get_shuffle_partitions(doc_sizes.sparkSession), 40
            ),
            "turn": F.struct(random_key.alias("draw"), "doc_id", "text_hash"),
        }
    )
    slice_spec = SliceSpec(("source_key",), "slice", "turn")
    return with_window_measures(
        with_sort_keys, slice_spec, words_so_far=running_total(F.col("size"))
    )


def _compute_source_targets(
    doc_sizes: DataFrame, schedules: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Return each source's size, schedule and word target.

    Targets are allocated by water-filling: weight times a shared scale factor, capped per source.
    """
    sources = truncate_lineage(
        doc_sizes.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"))
        .join(_integrate_schedules(schedules), "source_key", "left")
    )
    weight = F.zeroifnull(F.try_element_at("areas", F.lit(-1)))
    cap = max_epochs * F.col("source_size")
    scale = 0.0
    # The scale increases monotonically and converges once an iteration caps no new source.
    while True:
        is_capped = scale * weight >= cap
        remaining_budget = F.sum(
            budget_share * F.col("source_size") - F.when(is_capped, cap).otherwise(0)
        )
        next_scale = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale * (1 + 1e-12):
            return sources.withColumn(
                "target", F.least(scale * weight, cap.cast("double"))
            )
        scale = next_scale


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Pad non-empty schedules to at least two weights and add cumulative integrals as ``areas``."""

    def cumulative_trapezoid(weights: Column) -> Column:
        n_segments = F.size(weights) - 1
        return F.aggregate(
            F.sequence(F.lit(1), n_segments),
            F.array(F.lit(0.0)),
            lambda acc, i: F.array_append(
                acc, acc[i - 1] + (weights[i - 1] + weights[i]) / (2 * n_segments)
            ),
        )

    raw_weights = F.col("weights").cast("ARRAY<DOUBLE>")
    weights = F.when(
        F.size(raw_weights) == 1, F.concat(raw_weights, raw_weights)
    ).otherwise(raw_weights)
    return schedules.filter(F.size("weights") > 0).select(
        _source_key().alias("source_key"),
        weights.alias("weights"),
        let(weights, cumulative_trapezoid).alias("areas"),
    )


def _schedule_inverse_cdf(fraction: Column) -> Column:
    """Return the time at which the row's schedule integral reaches ``fraction`` of its total."""
    weights, areas = F.col("weights"), F.col("areas")
    n_segments = F.size(weights) - 1
    target_area = fraction * F.element_at(areas, -1)

    def solve_in_segment(segment: Column) -> Column:
        # Solve intercept * x + slope * x^2 / 2 = residual, in a form that is stable at zero slope.
        intercept = weights[segment]
        slope = weights[segment + 1] - weights[segment]
        residual = (target_area - areas[segment]) * n_segments
        root = F.sqrt(
            F.greatest(intercept * intercept + 2 * slope * residual, F.lit(0.0))
        )
        return (segment + 2 * residual / (intercept + root)) / n_segments

    return let(
        F.size(F.filter(areas, lambda area: area < target_area)) - 1, solve_in_segment
    )
