"""Semantic passage search, using embeddings trained on the corpus itself."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickhouse.functions.text import folded_tokens, passages
from tickhouse.operators import search
from tickhouse.operators.retrieval import top_k_by_similarity
from tickhouse.operators.skew import prefilter_by_key, salted_join
from tickhouse.operators.word_vectors import (
    train_word_vectors,
    embed_texts,
    add_oov_vectors,
)
from tickhouse.session import materialize
from tickhouse.sizing import get_shuffle_partitions

PASSAGE_WORDS = 100


def semantic_search(docs: DataFrame, requests: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most similar passages per request, within its regulation if it has one.

    ``score`` is the cosine similarity, so a passage can match without containing any query word;
    ``shared_words`` counts the overlap. Matching ignores case and accents. An out-of-vocabulary
    word gets its vector from the words it co-occurs with across all requests. A query in which no
    word has a vector returns no results.
    """
    texts = split_into_passages(docs)
    queries = search.get_distinct_queries(requests)
    passage_words = texts.select("passage_id", "words")
    query_tokens = F.array_distinct(folded_tokens(F.array_join("terms", " ")))
    query_words = queries.select("question", query_tokens.alias("words"))

    vectors = train_word_vectors(passage_words, "passage_id")
    vectors_with_oov = add_oov_vectors(vectors, query_words, "question")
    query_vectors = embed_texts(query_words, "question", vectors_with_oov).join(
        queries, "question"
    )
    regulations = texts.select("passage_id", "regulation")
    passage_vectors = embed_texts(passage_words, "passage_id", vectors).join(
        regulations, "passage_id"
    )
    ranked = top_k_by_similarity(
        materialize(query_vectors, "question-vectors"),
        search.explode_scopes(
            passage_vectors.withColumnRenamed("passage_id", "doc_id")
        ),
        2 * texts.count(),
        k,
    )

    hits = ranked.withColumnRenamed("doc_id", "passage_id").join(queries, "question")
    hits = materialize(hits, "hits")
    shared_words = F.size(F.array_intersect(query_tokens, "words")).alias(
        "shared_words"
    )
    with_text = salted_join(
        hits, prefilter_by_key(texts, hits, "passage_id"), ["passage_id"]
    )
    results = with_text.select(
        "scope",
        "terms",
        "hit_rank",
        "doc_id",
        "passage_no",
        "score",
        shared_words,
        "passage",
    )
    return search.join_results_to_requests(requests, results)


def split_into_passages(docs: DataFrame) -> DataFrame:
    """Split documents into one row per ``passage``, with its tokens in ``words``.

    ``passage_id`` increases with ``doc_id`` and ``passage_no``, so it breaks ties deterministically.
    """
    indexed_passages = F.posexplode(passages("doc_text", PASSAGE_WORDS)).alias(
        "place", "passage"
    )
    partitioned = docs.repartitionByRange(get_shuffle_partitions(docs), "doc_id")
    exploded = partitioned.sortWithinPartitions("doc_id").select(
        "doc_id", "regulation", indexed_passages
    )
    derived_columns = {
        "passage_id": F.monotonically_increasing_id(),
        "passage_no": F.col("place") + 1,
        "words": folded_tokens("passage"),
    }
    return materialize(exploded.withColumns(derived_columns).drop("place"), "passages")
