"""Curriculum data mixing with source weights that vary over the course of training.

Training time is normalized to the range 0 to 1. A source's *schedule* gives its weight at evenly spaced
times, with linear interpolation between them. The schedule's integral determines the source's share of
the budget, and its cumulative integral determines how much of that share is consumed by a given time.
Each source's documents are shuffled, repeated for each epoch, and positioned at the time when the
source's cumulative consumption reaches their word offset.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    col,
    concat,
    count,
    element_at,
    explode,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    raise_error,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from courtlens.llm.corpus import join_documents, row_key, text_key, unpack_documents
from courtlens.llm.expressions import evaluate_once, ngrams, prefix_scan, word_count
from courtlens.llm.skew import skew_join, with_exclusive_prefix_sum
from courtlens.storage import snapshot


@dataclass(frozen=True)
class MixBudget:
    """A word budget of ``share`` times the corpus size, with each document sampled at most ``max_epochs`` times."""

    share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self):
        if self.share < 0 or self.max_epochs < 1:
            raise ValueError("Need share >= 0 and max_epochs >= 1.")


def plan_mix(
    documents: DataFrame, schedules: DataFrame, budget: MixBudget = MixBudget()
) -> DataFrame:
    """What the mix takes of every row, given one row of ``(source, schedule array<double>)`` per source.

    Returns ``doc_id``, its ``size`` in words, the ``source_size`` and ``target`` of its source, the words
    ``taken``, the ``source`` and the training ``positions`` of its copies. A target that exceeds
    ``max_epochs`` of its source stops there, and the others share the excess by weight. Documents are
    taken whole, so a source misses its target by at most half a document.

    Null is a source like any other, and a source without a schedule has weight 0. A null or empty text
    has size 0 and is never taken; a long one is counted whole. Repeated rows are separate documents,
    and ties in the shuffled order go by id and content, so reruns agree. Other columns are ignored,
    and no rows give no rows.
    """
    plan = _build_mix_plan(documents, text_key(), schedules, budget)
    sampled_words = (col("size") * size("positions")).alias("taken")
    return plan.select(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "origin.source",
        "positions",
    )


def mix_documents(
    documents: DataFrame,
    schedules: DataFrame,
    budget: MixBudget = MixBudget(),
    position_column: str | None = None,
) -> DataFrame:
    """Return the documents in training order with all their columns, repeated according to :func:`plan_mix`.

    The output is range-partitioned by position, so files written from it are also in order. If
    ``position_column`` is given, the position is added as a column with that name.
    """
    plan = _build_mix_plan(documents, row_key(), schedules, budget).select(
        "key", explode("positions").alias("position")
    )
    ordered = join_documents(documents, snapshot(plan)).orderBy("position", "key")
    return unpack_documents(
        ordered, **({position_column: col("position")} if position_column else {})
    )


def assign_schedules(
    documents: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Return ``(source, schedule)``, assigned round-robin to sources sorted by code point with nulls last."""
    sources = snapshot(documents.select("source").distinct())
    ranked = with_exclusive_prefix_sum(
        sources, "rank", lit(1), [col("source").asc_nulls_last()]
    )
    schedule_array = array(
        *(lit([float(weight) for weight in schedule]) for schedule in schedules)
    )
    return ranked.select(
        "source",
        schedule_array[(col("rank") % len(schedules)).cast("int")].alias("schedule"),
    )


def _build_mix_plan(
    documents: DataFrame, key: Column, schedules: DataFrame, budget: MixBudget
) -> DataFrame:
    doc_sizes = documents.select(
        key.alias("key"),
        _null_safe_source_key(),
        word_count(col("text")).alias("size"),
        xxhash64(lit(budget.seed), "doc_id").alias("draw"),
        monotonically_increasing_id().alias("copy"),
    )
    doc_sizes = snapshot(doc_sizes)
    with_offsets = with_exclusive_prefix_sum(
        doc_sizes, "ahead", col("size"), ["draw", "key", "copy"], within=["origin"]
    )
    with_targets = skew_join(
        snapshot(with_offsets),
        _compute_source_targets(doc_sizes, schedules, budget),
        "origin",
    )

    epochs = sequence(lit(0), lit(budget.max_epochs - 1))
    midpoints = transform(
        epochs,
        lambda epoch: epoch * col("source_size") + col("ahead") + col("size") / 2,
    )
    in_budget = F.filter(
        midpoints, lambda midpoint: (midpoint < col("target")) & (col("size") > 0)
    )
    positions = transform(
        in_budget,
        lambda midpoint: evaluate_once(
            midpoint / col("target") * col("weight"), _invert_schedule_integral
        ),
    )
    return with_targets.withColumn("positions", positions)


def _null_safe_source_key() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return struct("source").alias("origin")


def _compute_source_targets(
    doc_sizes: DataFrame, schedules: DataFrame, budget: MixBudget
) -> DataFrame:
    source_sizes = doc_sizes.groupBy("origin").agg(
        F.sum("size").alias("source_size"), count("*").alias("n_rows")
    )
    sources = snapshot(
        source_sizes.join(_integrate_schedules(schedules), "origin", "left").fillna(
            {"weight": 0.0}
        )
    )
    max_words = col("source_size") * budget.max_epochs
    weight = col("weight")

    # Water-filling allocation: increase the words per unit of weight until no further source reaches its cap.
    words_per_weight = 0.0
    while True:
        is_capped = max_words <= words_per_weight * weight
        remaining_words = budget.share * F.sum("source_size") - F.sum(
            when(is_capped, max_words).otherwise(0)
        )
        next_words_per_weight = sources.agg(
            try_divide(remaining_words, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", least(max_words, words_per_weight * weight)
            )
        words_per_weight = next_words_per_weight


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Return each source's validated ``schedule``, its cumulative ``areas`` and its total area as ``weight``."""
    raw_schedule = F.max(col("schedule").cast("array<double>"))
    is_valid = (
        (raw_schedule == F.min("schedule"))
        & (size(raw_schedule) > 0)
        & forall(raw_schedule, lambda w: w.between(0, 1e100))
    )
    error = raise_error(
        "A source needs one schedule, of finite weights that are not negative."
    )
    validated = schedules.groupBy(_null_safe_source_key()).agg(
        when(is_valid, raw_schedule).otherwise(error).alias("given")
    )

    schedule = when(size("given") == 1, concat("given", "given")).otherwise(
        col("given")
    )
    trapezoids = ngrams(
        schedule, 2, lambda start, end: (start + end) / 2 / (size(schedule) - 1)
    )
    integrated = validated.select(
        "origin",
        schedule.alias("schedule"),
        array_prepend(prefix_scan(trapezoids), 0.0).alias("areas"),
    )
    return integrated.withColumn("weight", element_at("areas", -1))


def _invert_schedule_integral(area: Column) -> Column:
    """Return the time at which the integral of the row's schedule reaches ``area``, which must be positive."""
    schedule = col("schedule")
    areas = col("areas")
    num_segments = size(schedule) - 1

    def solve_in_segment(segment: Column) -> Column:
        start = schedule[segment]
        slope = schedule[segment + 1] - schedule[segment]
        remaining = (area - areas[segment]) * num_segments
        # Solve start * x + slope * x ** 2 / 2 = remaining, in a form that is also valid for zero slope.
        fraction = (
            2
            * remaining
            / (start + sqrt(greatest(start * start + 2 * slope * remaining, lit(0.0))))
        )
        return (segment + fraction) / num_segments

    return evaluate_once(
        size(F.filter(areas, lambda cumulative_area: cumulative_area < area)) - 1,
        solve_in_segment,
    )
