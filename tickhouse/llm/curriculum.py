"""Curriculum sampling: mix sources using weights that vary over training.

A source's ``schedule`` gives its weight at evenly spaced knots from the start of training to the
end, with linear interpolation in between. The area under it is the source's demand for words.
"""

import operator
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickhouse.functions.columns import quoted
from tickhouse.llm.documents import (
    apply_text_udf,
    on_all_cores,
    stored,
    text_or_empty,
    row_as_struct,
)
from tickhouse.llm.spans import let, prefix_scan
from tickhouse.llm.words import count_words
from tickhouse.operators.ranking import add_global_rank
from tickhouse.sizing import get_shuffle_partitions


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign ``schedules`` round-robin to the sources, sorted by code point with nulls last."""
    sources = docs.select(F.col("source").cast("string")).distinct()
    ranked = add_global_rank(sources, [F.asc_nulls_last("source")], "rank")
    choices = F.array(
        *(F.lit([float(weight) for weight in schedule]) for schedule in schedules)
    )
    return ranked.select(
        "source", choices[(F.col("rank") - 1) % len(schedules)].alias("schedule")
    )


def plan_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    budget_fraction: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Compute how many times, and at which positions, each document is sampled for training.

    ``schedules`` has one row per ``source``, and null is treated as a regular source. The budget is
    ``budget_fraction`` times the total word count, allocated by the sources' mean weights. Targets
    are capped at ``max_epochs`` times the source's size, and the excess is redistributed by weight.
    A source without a schedule is not sampled.

    Each source is read cyclically in a random order determined by ``seed``, and a sample is kept if
    its midpoint is within the target. The sampled word count is thus within half a document of the
    target. Inverting the source's cumulative demand gives the time of each sample, and the demand
    of all sources up to that time is its position, in words from the start of training.

    Returns one row per input row: ``row`` (its ``columns``, all by default), ``size`` (word count,
    split on ASCII whitespace), ``source_size``, ``target`` and ``positions``. Texts with no words
    are never sampled. All of ``row`` is shuffled even if unused, so pass only the required columns.
    """
    if budget_fraction < 0 or max_epochs < 1:
        raise ValueError("budget_share must not be negative, and max_epochs at least 1")
    sort_key = F.xxhash64(F.lit(seed), "doc_id", text_or_empty())
    # Compute running totals within slices of the sort order to spread a hot source over many tasks.
    slice_bits = (4 * get_shuffle_partitions(docs)).bit_length()
    keyed_docs = on_all_cores(docs).select(
        row_as_struct(docs if columns is None else docs.select(*map(quoted, columns))),
        "doc_id",
        _source_key(),
        apply_text_udf(lambda texts: pa.array(count_words(texts)), "long").alias(
            "size"
        ),
        sort_key.alias("lot"),
        F.shiftrightunsigned(sort_key, 64 - slice_bits).alias("slice"),
    )

    source_window = Window.partitionBy("source_key")
    slices = stored(
        keyed_docs.groupBy("source_key", "slice")
        .agg(F.sum("size").alias("size"))
        .select(
            "source_key",
            "slice",
            _exclusive_prefix_sum(source_window.orderBy("slice")).alias("before_slice"),
            F.sum("size").over(source_window).alias("source_size"),
        )
        .join(_integrate_schedules(schedules), "source_key", "left")
        .fillna({"weight": 0.0}),
        "source-slices",
    )
    sources = stored(slices.dropDuplicates(["source_key"]), "sources")
    target = _target_words(sources, budget_fraction, max_epochs)
    demand = _total_demand(sources, target)

    slice_window = Window.partitionBy("source_key", "slice").orderBy("lot", "doc_id")
    midpoint = F.col("before_slice") + F.col("before") + F.col("size") / 2
    epochs = F.sequence(F.lit(0), F.lit(max_epochs - 1))
    midpoints = F.transform(
        epochs, lambda epoch: epoch * F.col("source_size") + midpoint
    )
    sample_offsets = F.filter(
        midpoints, lambda offset: (offset <= target) & (F.col("size") > 0)
    )
    sample_times = F.transform(
        sample_offsets, lambda offset: _time_at_demand_share(offset / target)
    )
    positions = F.transform(
        sample_times, lambda time: F.round(_cumulative_area(demand, time), 3)
    )
    return (
        keyed_docs.withColumn("before", _exclusive_prefix_sum(slice_window))
        .join(slices, ["source_key", "slice"])
        .select(
            "row",
            "size",
            "source_size",
            target.alias("target"),
            positions.alias("positions"),
        )
    )


def training_order(plan: DataFrame) -> DataFrame:
    """Return a row per sample, range-sorted: ``position``, 0-based ``epoch`` and document columns.

    Document columns named ``position`` or ``epoch`` are replaced.
    """
    field_names = plan.schema["row"].dataType.names
    doc_columns = [
        name for name in field_names if name.lower() not in ("position", "epoch")
    ]
    samples = plan.select("row", F.posexplode("positions").alias("epoch", "position"))
    flat_df = samples.select(
        "position", "epoch", *(f"row.{quoted(name)}" for name in doc_columns)
    )
    return flat_df.orderBy("position", "doc_id")


def _source_key() -> Column:
    return F.concat_ws(":", F.lit("source"), F.col("source").cast("string")).alias(
        "source_key"
    )


def _exclusive_prefix_sum(window: Window) -> Column:
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum("size").over(running_window) - F.col("size")


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Add the cumulative ``areas`` at each knot, using unit steps, and the mean ``weight``."""
    knots = F.col("schedule").cast("array<double>")
    length = F.size(knots)
    is_valid = F.forall(knots, lambda w: (w >= 0) & (w < float("inf"))) & (length > 1)
    checks = (
        F.count_if(is_valid),
        F.count_distinct(_source_key()),
        F.count_distinct(length),
    )
    num_rows, num_valid, num_sources, num_lengths = schedules.agg(
        F.count("*"), *checks
    ).first()
    if not num_rows == num_valid == num_sources or num_lengths > 1:
        raise ValueError(
            "each source needs one schedule, and all need equally many weights: two or more, from 0"
        )

    step_areas = F.transform(
        F.sequence(F.lit(1), length - 1), lambda k: (knots[k - 1] + knots[k]) / 2
    )
    areas = F.array_prepend(prefix_scan(step_areas, operator.add), 0.0)
    mean_weight = F.element_at("areas", -1) / (F.size("areas") - 1)
    integrated = schedules.select(
        _source_key(), knots.alias("schedule"), areas.alias("areas")
    )
    return integrated.withColumn("weight", mean_weight)


def _target_words(
    sources: DataFrame, budget_fraction: float, max_epochs: int
) -> Column:
    """Allocate the word budget by weighted water-filling, up to each source's capacity."""
    capacity = F.col("source_size").cast("double") * max_epochs
    weight = F.col("weight")
    words_per_weight, prev_num_uncapped = 0.0, None
    while True:
        is_uncapped = (weight * words_per_weight < capacity) & (weight > 0)
        total_words, num_uncapped, uncapped_weight, capped_words = sources.agg(
            F.sum("source_size"),
            F.count_if(is_uncapped),
            F.sum(F.when(is_uncapped, weight)),
            F.sum(F.when(~is_uncapped & (weight > 0), capacity).otherwise(0.0)),
        ).first()
        if num_uncapped in (0, prev_num_uncapped):
            return F.least(capacity, weight * words_per_weight)
        words_per_weight = max(
            words_per_weight,
            (budget_fraction * total_words - capped_words) / uncapped_weight,
        )
        prev_num_uncapped = num_uncapped


def _total_demand(sources: DataFrame, target: Column) -> np.ndarray:
    """Return the combined schedule of all sources, scaled so that its area is in words."""
    scaled = F.transform(
        "schedule", lambda weight: weight * target / F.element_at("areas", -1)
    )
    knots = sources.filter("weight > 0").select(
        F.posexplode(scaled).alias("knot", "words")
    )
    totals = sorted(knots.groupBy("knot").sum("words").collect())
    return np.array([words for _, words in totals] or [0.0, 0.0])


def _time_at_demand_share(share: Column) -> Column:
    """Return the time, in schedule steps, when a source reaches a positive ``share`` of demand."""
    knots, areas = F.col("schedule"), F.col("areas")

    def solve_for_time(area: Column) -> Column:
        step = F.size(F.filter(areas, lambda cumulative: cumulative < area)) - 1
        height = knots[step]
        slope = knots[step + 1] - knots[step]
        remainder = area - areas[step]
        # Solve height * x + slope * x * x / 2 = remainder, in a form that also handles zero slope.
        final_height = F.sqrt(
            F.greatest(height * height + 2 * slope * remainder, F.lit(0.0))
        )
        return step + 2 * remainder / (height + final_height)

    return let(share * F.element_at(areas, -1), solve_for_time)


def _cumulative_area(knots: np.ndarray, time: Column) -> Column:
    areas = F.lit([0.0, *np.cumsum((knots[:-1] + knots[1:]) / 2).tolist()])
    heights = F.lit(knots.tolist())
    slopes = F.lit(np.diff(knots).tolist())
    step = F.least(F.floor(time), F.lit(len(knots) - 2)).cast("int")
    offset = time - step
    return areas[step] + heights[step] * offset + slopes[step] * offset * offset / 2
