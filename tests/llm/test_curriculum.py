"""Test curriculum targets, sampling and positions against hand-calculated values."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import collect_stage_metrics, make_frame, physical_plan, rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text
from tickhouse.llm import queries
from tickhouse.llm.curriculum import (
    assign_schedules_round_robin,
    plan_curriculum,
    training_order,
)


@pytest.fixture
def corpus(spark):
    """Return a factory that builds a documents DataFrame from per-source lists of word counts."""

    def make_corpus(doc_sizes: dict):
        records = [
            (source, "w " * size)
            for source, sizes in doc_sizes.items()
            for size in sizes
        ]
        return documents(
            spark, [text for _, text in records], sources=[s for s, _ in records]
        )

    return make_corpus


@pytest.fixture
def schedules(spark):
    return lambda *records: make_frame(
        spark, "source string, schedule array<double>", list(records)
    )


def test_assigns_schedules_in_code_point_order_with_nulls_last(corpus):
    docs = corpus(dict.fromkeys([None, "b", "😀", "", "ｚ", "B"], [1]))
    assignments = rows(assign_schedules_round_robin(docs, [[1, 1], [2, 2], [3, 3]]))
    weights = {source: schedule[0] for source, schedule in assignments}
    assert weights == {"": 1, "B": 2, "b": 3, "ｚ": 1, "😀": 2, None: 3}


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark, corpus, tmp_path):
    # With a 1,000-word budget, c and the empty null source hit their caps immediately.
    # Source b hits its cap once their excess is redistributed.
    doc_sizes = {"a": [10] * 80, "b": [10] * 19, "c": [10, 0], None: [0]}
    corpus(doc_sizes).write.parquet(str(tmp_path / "documents.parquet"))
    mix_df = queries.source_mix(spark, str(tmp_path))
    per_source = mix_df.groupBy("source_size", "target").agg(
        F.sum("taken"), F.max("taken")
    )
    assert rows(per_source) == [
        (0, 0, 0, 0),
        (10, 30, 30, 30),
        (190, 570, 570, 30),
        (800, 400, 400, 10),
    ]


def test_source_mix_follows_schedules_at_every_position(corpus, schedules, as_if_large):
    random = Random(11)
    docs = corpus(
        {source: [random.randint(1, 9) for _ in range(400)] for source in "abcd"}
    )
    weights = {"a": [4.0, 0.0, 0.0], "b": [0.0, 0.0, 8.0], "c": [1.0, 3.0, 1.0]}
    ordered_df = training_order(plan_curriculum(docs, schedules(*weights.items())))
    assert "rangepartitioning(position" in physical_plan(ordered_df)
    stream = ordered_df.toPandas()
    assert stream.position.is_monotonic_increasing
    assert (stream.groupby("doc_id").cumcount() == stream.epoch).all()

    budget = sum(length for (length,) in rows(docs, "n_chars")) / 2
    grid = np.linspace(0, 2, 20_001)
    demand = {
        s: np.interp(grid, [0, 1, 2], schedule).cumsum()
        for s, schedule in weights.items()
    }
    scale = budget / sum(demand.values())[-1]
    cumulative_words = (stream.n_chars / 2).cumsum()
    assert np.abs(cumulative_words - stream.position).max() < 20
    assert set(stream.source) == set(weights)
    for source, source_demand in demand.items():
        expected = np.interp(
            stream.position, sum(demand.values()) * scale, source_demand * scale
        )
        actual = (stream.n_chars / 2 * (stream.source == source)).cumsum()
        assert np.abs(actual - expected).max() < 6


def test_training_order_is_deterministic_regardless_of_partitioning(
    corpus, schedules, settings
):
    docs = corpus({"a": range(60), "b": range(20)})
    docs = docs.union(docs.limit(5))

    def collect_order(df, seed: int = 0) -> list[tuple]:
        uniform = schedules(("a", [1.0, 1.0]), ("b", [1.0, 1.0]))
        return rows(
            training_order(plan_curriculum(df, uniform, seed=seed)),
            "position",
            "doc_id",
        )

    baseline = collect_order(docs)
    settings({"spark.sql.shuffle.partitions": "3"})
    assert collect_order(docs.repartition(7)) == baseline != collect_order(docs, seed=1)
    assert max(Counter(doc_id for _, doc_id in baseline).values()) == 3


def test_source_mix_does_not_shuffle_text(spark, tmp_path, monkeypatch):
    # Skip the initial repartition, which only applies to inputs too small to use all cores.
    monkeypatch.setattr("tickhouse.llm.curriculum.on_all_cores", lambda docs: docs)
    texts = [random_text(Random(seed), 2_000) for seed in range(100)]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    stages = collect_stage_metrics(
        spark, lambda: rows(queries.source_mix(spark, str(tmp_path)))
    )
    assert (
        sum(stage.shuffleWriteBytes() for stage in stages) < sum(map(len, texts)) / 20
    )


def test_column_pruning_does_not_change_curriculum_for_edge_case_rows(spark, schedules):
    sources = [None, "", "a"] * (len(EDGE_CASE_TEXTS) // 3)
    docs = documents(
        spark,
        EDGE_CASE_TEXTS,
        ids=[None, 1, 1, 2] * (len(EDGE_CASE_TEXTS) // 4),
        sources=sources,
    )
    schedules_df = schedules((None, [1.0, 1.0]), ("", [1.0, 3.0]), ("a", [2.0, 0.0]))
    plan_cols = "row.doc_id", "size", "source_size", "target", "positions"
    for df in (docs.union(docs), docs.limit(0)):
        full_df, pruned_df = (
            plan_curriculum(df, schedules_df, columns=cols)
            for cols in (None, ["doc_id"])
        )
        assert full_df.select("row.*").columns == docs.columns
        assert pruned_df.select("row.*").columns == ["doc_id"]
        pruned_rows = rows(pruned_df, *plan_cols)
        assert (
            pruned_rows == rows(full_df, *plan_cols) and len(pruned_rows) == df.count()
        )


@pytest.mark.parametrize(
    "records",
    [[("a", [1.0])], [("a", [1.0, -1.0])], [("a", None)], [("a", [1.0, 1.0])] * 2],
    ids=["one knot", "negative", "null", "twice"],
)
def test_rejects_invalid_schedules(corpus, schedules, records):
    with pytest.raises(ValueError, match="one schedule"):
        plan_curriculum(corpus({"a": [1]}), schedules(*records))
