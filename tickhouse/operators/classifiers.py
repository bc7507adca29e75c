"""Supervised classifiers for suspicious events and document regulations."""

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickhouse.functions.text import folded_tokens
from tickhouse.operators.skew import salted_join
from tickhouse.session import materialize
from tickhouse.sizing import repartition_small_input

# Participant identity is deliberately excluded from the features.
EVENT_CATEGORIES = ("venue", "order_type", "side", "order_status")
EVENT_AMOUNTS = ("quantity", "latency_ms")
# Pseudo-count for smoothing each category value's flag rate towards the overall rate.
PRIOR_EVENTS = 20

# Keep words whose chi-squared statistic exceeds this multiple of the value expected by chance.
MIN_CHI_SQUARED_RATIO = 4


def score_suspicious_events(
    events: DataFrame, training_cutoff: dt.datetime
) -> DataFrame:
    """Predict the probability of being flagged for each event at or after ``training_cutoff``.

    Trains a logistic regression on all earlier labelled events. Every category value, however rare,
    is target-encoded as a log-odds offset, and unseen values are encoded as zero. Amounts are
    log-transformed and rounded to the nearest 0.25. Events with the same features and label are
    pre-aggregated, so fitting iterates over a small weighted table. ``events`` must be
    deduplicated.
    """
    log_amounts = [(F.round(4 * F.log(name)) / 4).alias(name) for name in EVENT_AMOUNTS]
    is_scored = F.col("timestamp_utc") >= training_cutoff
    # Build training and scoring rows in one pass. Only scoring rows keep their id, so they never merge.
    event_groups = materialize(
        events.filter(is_scored | (~is_scored & F.col("flag_suspicious").isNotNull()))
        .withColumns(
            {"is_scored": is_scored, "event_id": F.when(is_scored, F.col("event_id"))}
        )
        .groupBy(
            "is_scored", "event_id", "flag_suspicious", *EVENT_CATEGORIES, *log_amounts
        )
        .count(),
        "event-kinds",
    )
    event_groups = event_groups.withColumn(
        "label", F.col("flag_suspicious").cast("double")
    )
    base_rate = (
        event_groups.filter("NOT is_scored")
        .agg(_flagged_count() / F.sum("count"))
        .first()[0]
    )
    if base_rate in (None, 0.0, 1.0):
        probability = F.lit(base_rate or 0.0)
    else:
        event_groups = materialize(
            _encode_log_odds(event_groups, base_rate), "event-features"
        )
        probability = _fit_logistic_regression(event_groups.filter("NOT is_scored"))
    scoring_rows = event_groups.filter("is_scored")
    return scoring_rows.select(
        "event_id", "flag_suspicious", probability.alias("suspicion")
    )


def _flagged_count() -> Column:
    return F.sum(F.col("label") * F.col("count"))


def _encode_log_odds(event_groups: DataFrame, base_rate: float) -> DataFrame:
    """Encode each category value as its smoothed training log odds minus the overall log odds."""
    positives = _flagged_count() + PRIOR_EVENTS * base_rate
    negatives = F.sum("count") + PRIOR_EVENTS - positives
    log_odds_offset = F.log(positives / negatives * (1 - base_rate) / base_rate).alias(
        "shift"
    )
    training_rows = event_groups.filter("NOT is_scored")
    for name in EVENT_CATEGORIES:
        # Build a non-null join key so that null is encoded as its own category.
        join_key = F.concat_ws("=", F.lit(name), name).alias("key")
        encodings = training_rows.groupBy(join_key).agg(log_odds_offset)
        joined = salted_join(
            event_groups.select("*", join_key), encodings, ["key"], "left"
        )
        event_groups = joined.withColumn(name, F.zeroifnull("shift")).drop(
            "key", "shift"
        )
    return event_groups


def _fit_logistic_regression(training_rows: DataFrame) -> Column:
    """Fit the model and return its predicted probability as a column expression."""
    amount_features = [*map(F.isnull, EVENT_AMOUNTS), *map(F.zeroifnull, EVENT_AMOUNTS)]
    features = [
        feature.cast("double")
        for feature in (*map(F.col, EVENT_CATEGORIES), *amount_features)
    ]

    estimator = LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-3)
    model = estimator.fit(
        training_rows.withColumn("features", array_to_vector(F.array(*features)))
    )
    weights = model.coefficients.toArray().tolist()
    terms = (weight * feature for weight, feature in zip(weights, features))
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def classify_regulations(docs: DataFrame, test_every: int = 5) -> DataFrame:
    """Predict each document's regulation from its full text using naive Bayes.

    Labelled documents whose id is divisible by ``test_every`` are held out for evaluation;
    ``doc_role`` records the split. The model is a table of informative words and their labels,
    with no limit on vocabulary size. Each document gets the most likely label among those seen with
    any of its informative words, or the majority label if it has no such words.
    """
    role = (
        F.when(F.col("regulation").isNull(), "unlabelled")
        .when(F.col("doc_id") % test_every == 0, "test")
        .otherwise("train")
    )
    docs = docs.select("doc_id", "regulation", role.alias("doc_role"), "doc_text")
    tokens = repartition_small_input(docs, "doc_id").withColumn(
        "word", F.explode(folded_tokens("doc_text"))
    )
    is_training = F.col("doc_role") == "train"
    word_counts = tokens.filter(is_training).groupBy("word", "regulation").count()
    word_counts = materialize(word_counts, "label-words")
    docs_per_label = (
        docs.filter(is_training)
        .groupBy("regulation")
        .agg(F.count("*").alias("documents"))
    )
    words_per_label = word_counts.groupBy("regulation").agg(
        F.sum("count").alias("words")
    )
    label_stats = materialize(
        docs_per_label.join(words_per_label, "regulation", "left"), "labels"
    )
    label_count, total_words, majority_label = label_stats.agg(
        F.count("words"), F.sum("words"), _argmax("regulation", by=F.col("documents"))
    ).first()

    word_weights = materialize(
        _select_informative_words(
            word_counts, label_stats, label_count, total_words or 1
        ),
        "evidence",
    )
    predictions = docs.join(
        _predict_labels(tokens, word_weights, label_stats), "doc_id", "left"
    )
    predicted_label = F.coalesce("likeliest", F.lit(majority_label)).alias(
        "predicted_regulation"
    )
    return predictions.select("doc_id", "regulation", "doc_role", predicted_label)


def _predict_labels(
    tokens: DataFrame, word_weights: DataFrame, label_stats: DataFrame
) -> DataFrame:
    """Predict the most likely label for each document.

    Unseen word-label pairs all have the same smoothed count, so only observed pairs are joined.
    """
    label_scores = (
        salted_join(tokens.select("doc_id", "word"), word_weights, ["word"])
        .groupBy("doc_id", "regulation")
        .agg(F.sum("gain").alias("gain"), F.sum("part").alias("parts"))
        .withColumn(
            "length", F.round(F.sum("parts").over(Window.partitionBy("doc_id")))
        )
    )
    smoothed_word_count = (
        F.col("words") + word_weights.select("word").distinct().count()
    )
    joint_log_likelihood = (
        F.log("documents")
        + F.col("gain")
        - F.col("length") * F.log(smoothed_word_count)
    )
    candidates = salted_join(label_scores, label_stats, ["regulation"])
    return candidates.groupBy("doc_id").agg(
        _argmax("regulation", by=joint_log_likelihood).alias("likeliest")
    )


def _argmax(column: str, by: Column) -> Column:
    """Return ``column`` from the row with the largest ``by``, taking the smallest value on ties."""
    return F.min(F.struct((-by).alias("less"), column))[column]


def _select_informative_words(
    word_counts: DataFrame, label_stats: DataFrame, label_count: int, total_words: int
) -> DataFrame:
    """Select words by chi-squared statistic, returning one row per observed word-label pair.

    ``gain`` is the word's contribution to the label's log likelihood, as a decimal so that sums are
    exact. ``part`` sums to 1 across each word's rows.
    """
    count = F.col("count").cast("double")
    total = F.sum("count")
    chi_squared = F.sum(count * count * total_words / F.col("words")) / total - total
    informative_words = (
        salted_join(word_counts, label_stats, ["regulation"])
        .groupBy("word")
        .agg(
            F.round(chi_squared, 6).alias("chi_squared"),
            (1 / F.count("*")).alias("part"),
        )
        .filter(F.col("chi_squared") > MIN_CHI_SQUARED_RATIO * (label_count - 1))
    )
    gain = F.log1p("count").cast("decimal(8,6)").alias("gain")
    return word_counts.join(informative_words, "word").select(
        "word", "regulation", gain, "part"
    )
