"""Exact top-k retrieval for batches of questions over a sharded document corpus.

Joining questions to documents on a term would make a common word a hot key, and pair each question
that has it with most of the corpus. Instead the questions are broadcast, and each bounded-size shard
scores its own documents and emits only its top ``k`` per question. Documents are hash-partitioned
by ID, so no term, question or scope can overload a task.

Both searches return ``question``, ``doc_id``, ``score`` and ``hit_rank``. A question is only scored
against documents in the same ``scope``.
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickhouse.operators.ranking import top_n_per_group

# Scores are compared to this many decimal places, with ties broken by ascending document ID.
SCORE_DECIMALS = 9
# Target number of document rows per shard and of question rows per broadcast batch. Additional
# questions are processed in further batches, so neither setting affects the result.
SHARD_ROWS = 500_000
QUESTION_ROWS = 200_000

# Takes questions and a shard, and yields (question, candidate document IDs, scores) tuples.
Scorer = Callable[[pa.Table, pa.Table], Iterator[tuple[int, np.ndarray, np.ndarray]]]


def top_k_by_terms(
    question_terms: DataFrame, postings: DataFrame, count: int, k: int
) -> DataFrame:
    """Return each question's top ``k`` documents among those that share a term with it.

    ``question_terms`` has ``scope``, ``question``, ``term`` and a positive ``weight``. ``postings``
    has about ``count`` rows, with ``scope``, ``doc_id``, ``term`` and a positive ``strength``. The
    score is the sum of ``weight * strength`` over the shared terms.
    """
    return _top_k_across_shards(
        question_terms.select("scope", "question", "term", "weight"),
        postings.select("scope", "doc_id", "term", "strength"),
        _score_by_terms,
        count,
        k,
    )


def top_k_by_similarity(
    questions: DataFrame, documents: DataFrame, count: int, k: int
) -> DataFrame:
    """Return each question's top ``k`` of about ``count`` documents by ``vector`` dot product."""
    return _top_k_across_shards(
        questions.select("scope", "question", "vector"),
        documents.select("scope", "doc_id", "vector"),
        _score_by_dot_product,
        # A vector takes several times the memory of a posting.
        8 * count,
        k,
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a NumPy matrix with one row per list."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def _top_k_across_shards(
    questions: DataFrame, documents: DataFrame, score: Scorer, count: int, k: int
) -> DataFrame:
    sc = documents.sparkSession.sparkContext
    num_shards = max(math.ceil(count / SHARD_ROWS), 1)
    num_batches = max(math.ceil(questions.count() / QUESTION_ROWS), 1)
    sharded_docs = documents.withColumn(
        "shard", F.pmod(F.xxhash64("doc_id"), F.lit(num_shards))
    )

    def search_batch(batch_id: int) -> DataFrame:
        batch = questions.filter(
            F.pmod(F.xxhash64("question"), F.lit(num_batches)) == batch_id
        )
        broadcast_questions = sc.broadcast(batch.toArrow())

        def search_shard(shard: pa.Table) -> pa.Table:
            hits = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
            for question, doc_ids, scores in score(broadcast_questions.value, shard):
                indices = _top_k_indices(scores, k)
                hits.append(
                    (np.full(len(indices), question), doc_ids[indices], scores[indices])
                )
            return pa.table(
                list(map(np.concatenate, zip(*hits))), ["question", "doc_id", "score"]
            )

        schema = "question long, doc_id long, score double"
        return sharded_docs.groupBy("shard").applyInArrow(search_shard, schema)

    candidates = reduce(DataFrame.union, map(search_batch, range(num_batches)))
    order = [F.round("score", SCORE_DECIMALS).desc(), "doc_id"]
    return top_n_per_group(candidates, ["question"], order, k, "hit_rank")


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the top ``k`` scores. Ties go to the lower index (smaller doc ID)."""
    if len(scores) <= k:
        return np.arange(len(scores))
    rounded = scores.round(SCORE_DECIMALS)
    cutoff = np.partition(rounded, -k)[-k]
    return np.concatenate(
        [np.flatnonzero(rounded > cutoff), np.flatnonzero(rounded == cutoff)]
    )[:k]


def _score_by_terms(questions: pa.Table, postings: pa.Table) -> Iterator[tuple]:
    doc_ids, doc_indices = np.unique(postings["doc_id"].to_numpy(), return_inverse=True)
    strengths = postings["strength"].to_numpy()
    term_groups = _iter_group_indices(postings, "scope", "term")
    inverted_index = {
        key: (doc_indices[rows], strengths[rows]) for key, rows in term_groups
    }
    terms = list(
        zip(*(questions[name].to_pylist() for name in ("scope", "term", "weight")))
    )
    for (question,), rows in _iter_group_indices(questions, "question"):
        scores = np.zeros(len(doc_ids))
        # Sum terms in a fixed order so duplicate documents get identical floating-point scores.
        for scope, term, weight in sorted(terms[row] for row in rows):
            if (scope, term) in inverted_index:
                term_doc_indices, term_strengths = inverted_index[scope, term]
                scores[term_doc_indices] += weight * term_strengths
        matched_indices = np.flatnonzero(scores)
        yield question, doc_ids[matched_indices], scores[matched_indices]


def _score_by_dot_product(questions: pa.Table, documents: pa.Table) -> Iterator[tuple]:
    documents = documents.sort_by("doc_id")
    question_rows = dict(_iter_group_indices(questions, "scope"))
    for scope, doc_rows in _iter_group_indices(documents, "scope"):
        if scope in question_rows:
            scope_docs = documents.take(doc_rows)
            batch = questions.take(question_rows[scope])
            doc_ids = scope_docs["doc_id"].to_numpy()
            vectors = as_matrix(scope_docs["vector"])
            for question, vector in zip(
                batch["question"].to_pylist(), as_matrix(batch["vector"])
            ):
                yield question, doc_ids, vectors @ vector


def _iter_group_indices(
    table: pa.Table, *keys: str
) -> Iterator[tuple[tuple, np.ndarray]]:
    """Iterate over each distinct combination of ``keys`` with its ascending row indices."""
    indexed = table.select(keys).append_column("row", pa.array(np.arange(len(table))))
    groups = indexed.group_by(keys, use_threads=False).aggregate([("row", "list")])
    key_values = zip(*(groups[key].to_pylist() for key in keys))
    return zip(key_values, (rows.values.to_numpy() for rows in groups["row_list"]))
