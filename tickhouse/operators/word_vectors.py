"""Word and text embeddings, trained on a corpus by latent semantic analysis.

Words that occur in similar passages get similar vectors (Deerwester et al., 1990). The leading
singular vectors of the passage-by-word matrix are found by subspace iteration, with each matrix
product computed as a join and a sum. Word pairs and passage pairs are never generated.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickhouse.operators.retrieval import as_matrix
from tickhouse.operators.skew import salted_join
from tickhouse.session import materialize
from tickhouse.sizing import coalesce_large_input

DIMENSIONS = 24
ITERATIONS = 2


def train_word_vectors(
    texts: DataFrame, key: str, iterations: int = ITERATIONS
) -> DataFrame:
    """Train a ``vector`` for each ``word`` in ``texts``, which has ``words`` and a unique ``key``.

    Vectors include the inverse document frequency (IDF) weight, so a text's vector is their sum.
    """
    occurrences = texts.select(F.explode(F.array_distinct("words")).alias("word"))
    idf = F.log((texts.count() + 1) / F.count("*")).alias("rarity")
    signs = _build_vector(lambda dim: f"double(sign(xxhash64(word, {dim})))")
    vectors = materialize(
        occurrences.groupBy("word").agg(idf, signs.alias("vector")), "word-vectors"
    )
    idf_weights = vectors.drop("vector")
    for remaining in reversed(range(iterations)):
        sums = (
            _build_context_vectors(texts, key, vectors)
            .groupBy("word")
            .agg(_sum_vectors())
        )
        # Normalise all components while iterating; the last pass gives dominant ones more weight.
        sums = materialize(sums.join(idf_weights, "word"), "word-sums")
        vectors = _orthogonalise(sums, evenness=1.0 if remaining else 0.5)
    return vectors


def embed_texts(texts: DataFrame, key: str, vectors: DataFrame) -> DataFrame:
    """Return each text's ``key`` and unit ``vector``, dropping texts with no known ``words``."""
    occurrences = texts.select(key, F.explode("words").alias("word"))
    token_vectors = salted_join(occurrences, vectors.select("word", "vector"), ["word"])
    norm = F.expr(
        f"sqrt({' + '.join(f'vector[{dim}] * vector[{dim}]' for dim in range(DIMENSIONS))})"
    )
    return (
        token_vectors.groupBy(key)
        .agg(_sum_vectors())
        .select(key, "vector", F.explode(F.array(norm)).alias("norm"))
        .filter(F.col("norm") > 1e-12)
        .select(key, _build_vector(lambda dim: f"vector[{dim}] / norm").alias("vector"))
    )


def add_oov_vectors(vectors: DataFrame, texts: DataFrame, key: str) -> DataFrame:
    """Add a vector for each out-of-vocabulary word: the mean embedding of the texts containing it.

    These vectors are scaled down, so they dominate only in texts with no in-vocabulary word.
    """
    scaled_mean = _build_vector(lambda dim: f"avg(vector[{dim}]) * 1e-3").alias(
        "vector"
    )
    means = _build_context_vectors(texts, key, vectors).groupBy("word").agg(scaled_mean)
    return vectors.select("word", "vector").union(
        means.join(vectors, "word", "left_anti")
    )


def _orthogonalise(sums: DataFrame, evenness: float) -> DataFrame:
    """Rotate the vectors, weighted by IDF (``rarity``), so that their dimensions are orthogonal.

    Each dimension is divided by its norm raised to the power of ``evenness``.
    """

    def apply_idf(vectors: pa.Array, idf: pa.Array) -> np.ndarray:
        return as_matrix(vectors) * idf.to_numpy()[:, None]

    def compute_gram_matrix(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((DIMENSIONS, DIMENSIONS))
        for batch in batches:
            matrix = apply_idf(batch["vector"], batch["rarity"])
            gram += matrix.T @ matrix
        yield pa.record_batch({"cell": np.arange(gram.size), "product": gram.ravel()})

    partial_grams = coalesce_large_input(sums.drop("word")).mapInArrow(
        compute_gram_matrix, "cell long, product double"
    )
    gram_entries = sorted(partial_grams.groupBy("cell").sum("product").collect())
    eigvals, eigvecs = np.linalg.eigh(
        np.reshape([value for _, value in gram_entries], (DIMENSIONS, -1))
    )
    # A small corpus can be rank-deficient; the unused dimensions stay zero.
    projection = eigvecs / np.where(eigvals > 1e-10 * eigvals[-1], eigvals, np.inf) ** (
        evenness / 2
    )

    def project_vectors(vectors: pa.Array, idf: pa.Array) -> pa.Array:
        matrix = apply_idf(vectors, idf) @ projection * idf.to_numpy()[:, None]
        offsets = np.arange(0, matrix.size + 1, DIMENSIONS, dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, matrix.ravel())

    vector = F.arrow_udf(project_vectors, "array<double>")("vector", "rarity")
    return materialize(sums.select("word", vector.alias("vector")), "word-vectors")


def _build_context_vectors(texts: DataFrame, key: str, vectors: DataFrame) -> DataFrame:
    """Pair each ``word`` occurrence with the ``vector`` of the text that contains it."""
    embedded = embed_texts(texts, key, vectors).join(texts, key)
    return embedded.select(F.explode("words").alias("word"), "vector")


def _sum_vectors() -> Column:
    return _build_vector(lambda dim: f"sum(vector[{dim}])").alias("vector")


def _build_vector(component_sql: Callable[[int], str]) -> Column:
    """Build an array from one SQL expression per dimension, so Spark can use code generation."""
    return F.expr(f"array({', '.join(map(component_sql, range(DIMENSIONS)))})")
