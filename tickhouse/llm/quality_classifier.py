"""A quality classifier: kernel ridge regression on text features, followed by calibration.

The Gaussian kernel is approximated as in Rahimi and Recht, "Random Features for Large-Scale Kernel
Machines" (2007), so fitting needs only aggregates whose size is independent of the corpus size.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickhouse.llm import repetition
from tickhouse.llm.arrays import find_runs, share
from tickhouse.llm.documents import apply_text_udf, on_all_cores
from tickhouse.llm.sparse_joins import bloom_prefilter
from tickhouse.llm.words import TokenizedTexts
from tickhouse.session import materialize
from tickhouse.sizing import coalesce_large_input

THRESHOLD = 0.3

# The fraction of a text's bytes in each of these classes is a feature.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "stops_and_commas": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@\\^_`{|}~",
    "spaces": b" \t",
    "beyond_ascii": bytes(range(0x80, 0x100)),
}
_REPETITION_SHARES = (
    "dup_line_char_share",
    "top_2gram_char_share",
    "dup_5gram_char_share",
)
FEATURE_NAMES = (
    "log_words",
    "log_words_per_line",
    "log_word_length",
    "short_words",
    "distinct_words",
    "commonest_word",
    "repeated_words",
    *_REPETITION_SHARES,
    *_BYTE_CLASSES,
)

# Labelled documents are split into this many folds, one of which is held out for calibration.
_CALIBRATION_FOLDS = 4
# Bin width for raw scores during calibration; scores are clipped to [-1, 2] first.
_CALIBRATION_STEP = 0.005
# Features are clipped to this many standard deviations from their mean.
_MAX_Z_SCORE = 4.0
_BATCH_SIZE = 2_048


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier with a few thousand parameters, regardless of training set size."""

    mean: np.ndarray
    deviation: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray | None = None
    raw_knots: tuple[float, ...] = (0.0, 1.0)
    score_knots: tuple[float, ...] = (0.0, 1.0)

    def features(self, text_features: np.ndarray) -> np.ndarray:
        """Return random Fourier features that approximate the kernel, plus an intercept column."""
        z_scores = np.clip(
            (text_features - self.mean) / self.deviation, -_MAX_Z_SCORE, _MAX_Z_SCORE
        )
        fourier = np.cos(z_scores @ self.frequencies + self.phases) * np.sqrt(
            2 / len(self.phases)
        )
        return np.column_stack([fourier, np.ones(len(fourier))])

    def raw_scores(self, text_features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated ridge regression predictions."""
        return self.features(text_features) @ self.weights

    def score(self) -> Column:
        """Return the probability of label 1 for the ``text`` column. Null is treated as empty."""

        def score_texts(texts: pa.Array) -> pa.Array:
            raw = self.raw_scores(extract_text_features(texts))
            return pa.array(
                np.interp(raw, self.raw_knots, self.score_knots).clip(0, 1).round(9)
            )

        return apply_text_udf(score_texts, "double")


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    dimensions: int = 256,
    bandwidth: float = 5.0,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on all documents with a ``quality`` of 0 or 1 in ``labels``, without sampling.

    ``bandwidth`` is the kernel width in standard deviations of the features in ``FEATURE_NAMES``.
    Each task accumulates the normal equations for its partition; the partial sums are then merged
    and solved for the ridge weights. A quarter of the documents is held out to calibrate raw scores
    to probabilities with isotonic regression.

    Multiple labels for a ``doc_id`` are averaged. Other values, and labels with no matching
    document, are ignored. If there are no labels, every text scores 0.5.
    """
    avg_labels = (
        labels.select("doc_id", F.col("quality").cast("double"))
        .filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    text_features = apply_text_udf(
        lambda texts: _to_list_array(extract_text_features(texts)), "array<double>"
    )
    # Duplicates have identical features, so they cannot leak across the train/calibration split.
    is_calibration = F.pmod(F.xxhash64("statistics"), F.lit(_CALIBRATION_FOLDS)) == 0
    # Prefilter to skip feature extraction for unlabelled texts. The join shuffles features, not texts.
    examples = materialize(
        bloom_prefilter(
            on_all_cores(docs.select("doc_id", "text")), avg_labels, "doc_id"
        )
        .select("doc_id", text_features.alias("statistics"))
        .join(avg_labels, "doc_id")
        .select("statistics", "label", is_calibration.alias("calibrates")),
        "quality-examples",
    )

    rng = np.random.default_rng(seed)
    model = QualityModel(
        *_mean_and_stddev(examples),
        frequencies=rng.normal(0, 1 / bandwidth, (len(FEATURE_NAMES), dimensions)),
        phases=rng.uniform(0, 2 * np.pi, dimensions),
    )
    model = replace(
        model,
        weights=_fit_ridge_weights(examples.filter("NOT calibrates"), model, ridge),
    )
    return _calibrate(model, examples.filter("calibrates"))


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` in [0, 1] and ``predicted`` (``score >= threshold`` as 0 or 1).

    The score depends only on the text. Null and empty texts are scored as all-zero features.
    """
    texts = on_all_cores(docs.select("doc_id", "text"))
    scored = texts.select("doc_id", model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``threshold``."""
    return docs.filter(model.score() >= threshold)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Compute ``FEATURE_NAMES`` for each text. All are language-agnostic and need no word list."""
    words = TokenizedTexts(texts)
    metrics = repetition.compute_repetition_metrics(words)
    byte_counts = words.byte_counts()
    n_words = words.counts

    # Pack the text index and word hash into one key, so one sort finds each text's distinct words.
    keys = np.sort(
        words.text_no << 40 | (words.hashes >> np.uint64(24)).astype(np.int64)
    )
    run_starts, run_lengths = find_runs(keys)
    text_idx = keys[run_starts] >> 40
    max_word_freq = np.ones(len(n_words), np.int64)
    np.maximum.at(max_word_freq, text_idx, run_lengths)

    features = {
        "log_words": np.log1p(n_words),
        "log_words_per_line": np.log1p(n_words / byte_counts[:, 0x0A]),
        "log_word_length": np.log1p(share(metrics["word_chars"], n_words)),
        "short_words": share(words.per_text(words.ends - words.starts <= 3), n_words),
        "distinct_words": share(np.bincount(text_idx, minlength=len(n_words)), n_words),
        "commonest_word": share(max_word_freq - 1, n_words),
        "repeated_words": share(metrics["n_repeat_words"], n_words),
    }
    for name, byte_values in _BYTE_CLASSES.items():
        features[name] = byte_counts[:, list(byte_values)].sum(axis=1) / np.diff(
            words.text_bounds
        )
    return np.column_stack([(metrics | features)[name] for name in FEATURE_NAMES])


def isotonic_fit(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Fit a non-decreasing sequence to ``values`` with the pool adjacent violators algorithm."""
    pools: list[tuple[float, float, int]] = []
    for total, weight in zip(values * weights, weights):
        size = 1
        while pools and pools[-1][0] * weight >= total * pools[-1][1]:
            total, weight, size = (
                a + b for a, b in zip(pools.pop(), (total, weight, size))
            )
        pools.append((total, weight, size))
    return np.repeat(
        [total / weight for total, weight, _ in pools], [size for *_, size in pools]
    )


def _mean_and_stddev(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    means = np.zeros(len(FEATURE_NAMES))
    stddevs = np.ones(len(FEATURE_NAMES))
    values = examples.select(F.posexplode("statistics").alias("number", "value"))
    moments = values.groupBy("number").agg(F.avg("value"), F.stddev_pop("value"))
    for feature_idx, mean, stddev in moments.collect():
        # Floor the standard deviation so near-constant features do not amplify small differences.
        means[feature_idx], stddevs[feature_idx] = mean, max(stddev, 0.02)
    return means, stddevs


def _fit_ridge_weights(
    examples: DataFrame, model: QualityModel, ridge: float
) -> np.ndarray:
    n_weights = len(model.phases) + 1

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_weights, n_weights + 1))
        for text_features, labels in _iter_feature_batches(batches):
            design_matrix = model.features(text_features)
            sums += design_matrix.T @ np.column_stack([design_matrix, labels])
        if sums.any():
            yield pa.record_batch(
                {"equation": np.arange(n_weights), "terms": _to_list_array(sums)}
            )

    def merge_partial_sums(group: pa.Table) -> pa.Table:
        total = _to_matrix(group["terms"].combine_chunks()).sum(axis=0, keepdims=True)
        return pa.table(
            {"equation": group["equation"][:1], "terms": _to_list_array(total)}
        )

    schema = "equation long, terms array<double>"
    partial_sums = coalesce_large_input(
        examples.select("statistics", "label")
    ).mapInArrow(sum_partition, schema)
    equations = np.zeros((n_weights, n_weights + 1))
    for idx, terms in (
        partial_sums.groupBy("equation")
        .applyInArrow(merge_partial_sums, schema)
        .collect()
    ):
        equations[idx] = terms
    # Regularization shrinks the intercept towards a neutral 0.5 and all other weights towards 0.
    equations[-1, -1] += ridge * 0.5
    return np.linalg.solve(
        equations[:, :-1] + ridge * np.eye(n_weights), equations[:, -1]
    )


def _calibrate(model: QualityModel, examples: DataFrame) -> QualityModel:
    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text_features, labels in _iter_feature_batches(batches):
            raw_scores = model.raw_scores(text_features).clip(-1, 2)
            yield pa.record_batch({"raw": raw_scores, "label": labels})

    bins = (
        examples.select("statistics", "label")
        .mapInArrow(score_partition, "raw double, label double")
        .groupBy(F.round(F.col("raw") / _CALIBRATION_STEP))
        .agg(F.avg("raw"), F.avg("label"), F.count("*"))
        .collect()
    )
    _, raw_scores, labels, counts = np.array(sorted(bins)).reshape(-1, 4).T
    scores = isotonic_fit(labels, counts)
    if len(set(scores)) < 2:
        # Skip a degenerate calibration, which would map every prediction to the same score.
        return model
    return replace(model, raw_knots=tuple(raw_scores), score_knots=tuple(scores))


def _iter_feature_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), _BATCH_SIZE):
            rows = batch.slice(start, _BATCH_SIZE)
            yield _to_matrix(rows["statistics"]), rows["label"].to_numpy()


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)
