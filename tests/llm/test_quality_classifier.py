"""Tests for the classifier's kernel approximation, fitting, calibration and held-out accuracy."""

from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import make_frame, rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text
from tickhouse.llm import quality_classifier as quality
from tickhouse.llm import queries
from tickhouse.llm.documents import is_held_out

LABELS_SCHEMA = "doc_id long, quality int"


def _make_model(dimensions: int, bandwidth: float) -> quality.QualityModel:
    rng = np.random.default_rng(0)
    frequencies = rng.normal(0, 1 / bandwidth, (3, dimensions))
    phases = rng.uniform(0, 2 * np.pi, dimensions)
    return quality.QualityModel(np.zeros(3), np.ones(3), frequencies, phases)


def test_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(1).uniform(-2, 2, (20, 3))
    fourier_features = _make_model(20_000, bandwidth=2.0).features(points)[:, :-1]
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 8)
    assert np.abs(fourier_features @ fourier_features.T - kernel).max() < 0.04


def test_distributed_ridge_fit_matches_local_solution(spark):
    rng = np.random.default_rng(2)
    model = _make_model(16, bandwidth=1.0)
    points = rng.normal(size=(5_000, 3))
    labels = (points[:, 0] * points[:, 1] > 0).astype(float)
    examples = make_frame(
        spark,
        "statistics array<double>, label double",
        list(zip(points.tolist(), labels)),
    )
    features = model.features(points)
    prior = np.append(np.zeros(16), 0.5)
    expected = np.linalg.solve(
        features.T @ features + np.eye(17), features.T @ labels + prior
    )
    assert quality._fit_ridge_weights(
        examples.repartition(5), model, 1.0
    ) == pytest.approx(expected)


@given(st.lists(st.tuples(st.floats(0, 1), st.integers(1, 9)), min_size=1, max_size=8))
def test_isotonic_fit_matches_max_min_formula(points):
    values, weights = map(np.array, zip(*points))
    count = len(values)
    expected = [
        max(
            min(
                np.average(values[a:b], weights=weights[a:b])
                for b in range(n + 1, count + 1)
            )
            for a in range(n + 1)
        )
        for n in range(count)
    ]
    assert quality.isotonic_fit(values, weights) == pytest.approx(expected)


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels = queries.read_corpus_table(spark, sample_dir, "labels")
    scored = queries.quality_scores(spark, sample_dir).toPandas().sort_values("doc_id")
    held_out = scored[scored.held_out].merge(labels.toPandas())
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.9
    assert ((held_out.score - held_out.quality) ** 2).mean() < 0.03
    assert (scored.predicted == (scored.score >= 0.3)).all()

    flipped_label = F.when(is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels.withColumn("quality", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs = queries.read_corpus_table(spark, sample_dir, "documents")
    docs.select("doc_id", "text").write.parquet(str(tmp_path / "documents.parquet"))
    rescored = rows(queries.quality_scores(spark, str(tmp_path)), "doc_id", "score")
    assert [score for _, score in rescored] == pytest.approx(
        scored.score.tolist(), abs=1e-6
    )


@pytest.mark.parametrize(
    "labels, kept",
    [
        ([], 20),
        ([(0, 1), (0, 0), (0, None), (99, 0), (None, 0)], 20),
        ([(n, 0) for n in range(20)], 0),
    ],
    ids=["no labels", "conflicting and stray labels", "only bad labels"],
)
def test_degenerate_labels(spark, labels, kept):
    rng = Random(4)
    docs = documents(spark, [random_text(rng, 100) for _ in range(20)])
    model = quality.fit_quality_model(
        docs, make_frame(spark, LABELS_SCHEMA, labels), dimensions=32
    )
    assert quality.filter_by_quality(docs, model).count() == kept
    scores = rows(
        quality.score_quality(documents(spark, EDGE_CASE_TEXTS), model), "score"
    )
    assert len(scores) == len(EDGE_CASE_TEXTS) and all(
        0 <= score <= 1 for (score,) in scores
    )
