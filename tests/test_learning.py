"""ML models: held-out accuracy, data leakage and degenerate inputs."""

import datetime as dt
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_same_rows,
    at,
    data_folder,
    day,
    make_table,
    rows,
    run_sql,
    sql_rows,
)
from tickhouse.operators.classifiers import (
    classify_regulations,
    score_suspicious_events,
)
from tickhouse.operators.events import deduplicate_events
from tickhouse.operators.forecast import product_sales_forecast
from tickhouse.operators.segments import customer_segments
from tickhouse.queries import learning
from tickhouse.sources.tables import read_table

SCORING_START = at("2026-02-23")
FORECAST_START = day("2026-02-15")


def test_segments_converge_and_explain_most_variance(spark, data_dir):
    customers = rows(learning.customer_segments(spark, data_dir))
    totals = """SELECT customer_id, count(DISTINCT transaction_id), coalesce(sum(total_price), 0)
                FROM sales_transactions WHERE customer_id IS NOT NULL GROUP BY ALL"""
    assert [row[:3] for row in customers] == sql_rows(totals, data_dir)

    points = np.log1p(
        [(count, max(float(revenue), 0)) for _, count, revenue, _ in customers]
    )
    segments = np.array([row[3] for row in customers]) - 1
    assert set(segments) == {0, 1, 2, 3}
    centroids = np.array([points[segments == n].mean(axis=0) for n in range(4)])
    nearest = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
    assert (nearest == segments).mean() >= 0.99
    assert ((points - centroids[segments]) ** 2).sum() <= 0.35 * (
        (points - points.mean(0)) ** 2
    ).sum()


@pytest.mark.parametrize(
    "revenues, expected",
    [
        ([], 0),
        (["5", "5"], 1),
        (["-3", "0", "500.00", "500.01"], 3),
        (["500.00", "500.01", "500.02", "500.03", "500.04", "500.04"], 4),
    ],
)
def test_segmentation_handles_few_or_nearly_identical_customers(
    spark, revenues, expected
):
    records = [
        {"customer_id": n, "total_price": Decimal(text)}
        for n, text in enumerate(revenues)
    ]
    sales = make_table(spark, "sales_transactions", records, transaction_id=1)
    actual = rows(customer_segments(sales), "total_revenue", "segment")
    assert {segment for _, segment in actual} == set(range(1, expected + 1))
    assert len({(max(revenue, 0), s) for revenue, s in actual}) == len(
        {max(r, 0) for r, _ in actual}
    )


def test_suspicion_scores_meet_held_out_auc_threshold(spark, sample_dir):
    scored = learning.suspicious_event_classifier(spark, sample_dir).toPandas().dropna()
    flagged = scored.flag_suspicious.astype(bool)
    u_statistic = (
        scored.suspicion.rank()[flagged].sum() - flagged.sum() * (flagged.sum() + 1) / 2
    )
    assert u_statistic / flagged.sum() / (~flagged).sum() >= 0.75


def test_all_new_events_are_scored_without_label_leakage(spark, awkward_dir):
    events = deduplicate_events(read_table(spark, awkward_dir, "trading_events"))
    is_new = F.col("timestamp_utc") >= SCORING_START
    unlabelled = events.withColumn(
        "flag_suspicious", F.when(~is_new, F.col("flag_suspicious"))
    )
    scores = rows(
        score_suspicious_events(events, SCORING_START), "event_id", "suspicion"
    )
    assert [row[:1] for row in scores] == rows(events.where(is_new), "event_id")
    assert all(0 <= suspicion <= 1 for _, suspicion in scores)
    assert_same_rows(
        rows(
            score_suspicious_events(unlabelled, SCORING_START), "event_id", "suspicion"
        ),
        scores,
    )


@pytest.mark.parametrize(
    "labels, expected", [([], 0.0), ([None, False], 0.0), ([True, True], 1.0)]
)
def test_suspicion_falls_back_to_base_rate_without_both_classes(
    spark, labels, expected
):
    training = [
        {"timestamp_utc": at("2026-02-01"), "flag_suspicious": label}
        for label in labels
    ]
    events = make_table(
        spark, "trading_events", [*training, {"timestamp_utc": SCORING_START}]
    )
    assert rows(score_suspicious_events(events, SCORING_START), "suspicion") == [
        (expected,)
    ]


def test_regulation_classifier_meets_held_out_accuracy_threshold(spark, sample_dir):
    predictions = rows(learning.regulation_classifier(spark, sample_dir))
    is_correct = [
        label == predicted
        for _, label, split, predicted in predictions
        if split == "test"
    ]
    assert np.mean(is_correct) >= 0.8
    training_labels = {label for _, label, split, _ in predictions if split == "train"}
    assert {row[3] for row in predictions} <= training_labels

    # Predictions must not depend on held-out labels or text casing.
    label = F.when(F.col("doc_id") % 5 != 0, F.col("regulation")).otherwise("other")
    docs = read_table(spark, sample_dir, "compliance_docs")
    altered = classify_regulations(
        docs.withColumns({"regulation": label, "doc_text": F.upper("doc_text")})
    )
    assert rows(altered, "doc_id", "predicted_regulation") == [
        (r[0], r[3]) for r in predictions
    ]


@pytest.mark.parametrize(
    "labels, expected", [([], None), (["AML"], "AML"), (["AML", "SOX", "SOX"], "SOX")]
)
def test_predicts_majority_class_without_informative_words(spark, labels, expected):
    training = [
        {"doc_id": n, "regulation": label} for n, label in enumerate(labels, start=1)
    ]
    unseen = [
        {"doc_id": -5, "regulation": "GDPR"},
        {"doc_id": 10, "doc_text": "new words"},
    ]
    predictions = classify_regulations(
        make_table(spark, "compliance_docs", training + unseen)
    )
    splits = ["test", *["train"] * len(labels), "unlabelled"]
    assert [row[2:] for row in rows(predictions)] == [
        (split, expected) for split in splits
    ]


def test_vocabulary_and_label_set_are_not_truncated(spark):
    texts = {
        label: " ".join(f"{label}{n}" for n in range(6_000)) for label in ("aml", "sox")
    }
    training = [(label, f"{text} " * 9) for label, text in texts.items()] + [
        ("aml", "")
    ]
    training += [("sox", "faintest " * 6)]
    rare_labels = [(f"rule{n}", f"word{n} " * 5) for n in range(1_200)]
    for examples, text, expected in (
        (training, "faintest", "sox"),
        (rare_labels, "word1199", "rule1199"),
    ):
        records = [
            {"doc_id": 5 * n + 1, "regulation": label, "doc_text": words}
            for n, (label, words) in enumerate([*examples, (None, text)])
        ]
        predictions = classify_regulations(
            make_table(spark, "compliance_docs", records)
        )
        assert rows(predictions)[-1][2:] == ("unlabelled", expected)


def test_suspicion_scores_distinguish_rare_venues(spark):
    labels = [(f"common{n}", k < 5) for n in range(20) for k in range(50)]
    labels += [("shady", True), ("quiet", False)] * 20
    training = [{"venue": venue, "flag_suspicious": flag} for venue, flag in labels]
    unseen = [
        {"event_id": v, "venue": v, "timestamp_utc": SCORING_START}
        for v in ("quiet", "new", "shady")
    ]
    events = make_table(
        spark, "trading_events", training + unseen, timestamp_utc=at("2026-02-01")
    )
    scores = dict(
        rows(score_suspicious_events(events, SCORING_START), "event_id", "suspicion")
    )
    assert scores["quiet"] < scores["new"] < 0.3 < 0.7 < scores["shady"]


def test_segmentation_raises_on_non_convergence(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr("tickhouse.operators.segments.MAX_PASSES", 1)
    monkeypatch.setattr("tickhouse.operators.segments.SETTLED_SHARE", -1)
    with pytest.raises(RuntimeError, match="not settled"):
        learning.customer_segments(spark, awkward_dir)


@pytest.mark.parametrize("size, most_error", [("sf0.01", 1.3), ("sf0.1", 0.8)])
def test_forecast_covers_known_products_and_beats_mean_baseline_with_enough_data(
    spark, size, most_error
):
    sample_dir = data_folder(size)
    daily_sales_sql = """
        SELECT product, date_time::DATE AS sale_day, coalesce(sum(quantity), 0)::BIGINT AS sold
        FROM sales_transactions WHERE product IS NOT NULL AND date_time IS NOT NULL GROUP BY ALL"""
    sales = run_sql(daily_sales_sql, sample_dir).to_pandas()
    training = sales[sales.sale_day < FORECAST_START]
    training_days = (FORECAST_START - training.sale_day.min()).days
    baseline = training.groupby("product").sold.sum() / training_days

    forecast = pd.merge(
        learning.product_sales_forecast(spark, sample_dir).toPandas(), sales, "left"
    )
    assert len(forecast) == 14 * len(baseline)
    assert (forecast.actual_quantity == forecast.sold.fillna(0)).all()
    error = ((forecast.actual_quantity - forecast.forecast_quantity) ** 2).sum()
    baseline_error = (
        (forecast.actual_quantity - forecast["product"].map(baseline)) ** 2
    ).sum()
    assert error <= most_error * baseline_error


def test_forecast_learns_weekly_seasonality_without_lookahead(spark):
    def seasonal_quantity(date: dt.date) -> int:
        return 30 if date.weekday() >= 5 else 10

    timestamps = [at("2026-02-15T12:00") + dt.timedelta(days=n) for n in range(-30, 0)]
    records = [
        {"date_time": ts, "quantity": seasonal_quantity(ts)} for ts in timestamps
    ]
    records += [{"date_time": at("2026-02-15"), "quantity": 9_000}]
    records += [
        {"date_time": at("2026-02-16"), "quantity": 1, "product": "launched later"}
    ]
    sales = make_table(spark, "sales_transactions", records, product="rye")
    forecast = rows(product_sales_forecast(sales, FORECAST_START))
    assert [row[2] for row in forecast] == [9_000] + [0] * 13
    assert [row[3] for row in forecast] == pytest.approx(
        [seasonal_quantity(row[1]) for row in forecast]
    )


def test_refunds_and_missing_quantities_forecast_zero(spark):
    records = [{"product": "refunded", "quantity": -5}, {"product": "uncounted"}]
    sales = make_table(spark, "sales_transactions", records, date_time=at("2026-01-01"))
    assert (
        rows(product_sales_forecast(sales, FORECAST_START), "forecast_quantity")
        == [(0.0,)] * 28
    )
