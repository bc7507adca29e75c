"""Keyword search over compliance documents, ranked by BM25 (Robertson and Zaragoza, 2009)."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickhouse.functions.columns import evaluate_once
from tickhouse.functions.text import gaps, tokens, words
from tickhouse.operators.retrieval import top_k_by_terms
from tickhouse.operators.skew import prefilter_by_key, salted_join
from tickhouse.session import materialize
from tickhouse.sizing import get_shuffle_partitions

K1, B = 1.2, 0.75
EXCERPT_LENGTH, EXCERPT_LEAD = 200, 100

# Common terms, popular queries and documents that match many queries are all hot keys.
_skew_join = partial(salted_join, min_hot_rows=100)


class SearchIndex(NamedTuple):
    """An inverted index: :func:`build_term_postings`, :func:`compute_corpus_sizes` and texts."""

    postings: DataFrame
    sizes: DataFrame
    texts: DataFrame


def build_term_postings(docs: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """Compute the frequency and first offset (in code points) of each term in each document.

    If ``only`` is given, terms missing from it may be omitted. Each document then also gets an
    empty sentinel term, so exactly one of its rows has the ``opens`` flag that
    :func:`compute_corpus_sizes` relies on.
    """
    # Repartition the texts before tokenising to avoid shuffling the much larger token rows.
    partitioned = docs.repartition(get_shuffle_partitions(docs), "doc_id")
    tokenised = partitioned.select(
        "doc_id",
        "regulation",
        evaluate_once(word=words("doc_text"), gap=gaps("doc_text")),
    )
    indexed_tokens = F.posexplode(F.arrays_zip("gap", "word")).alias("place", "piece")
    window = (
        Window.partitionBy("doc_id")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    occurrences = (
        tokenised.withColumn("doc_length", F.size("word").cast("bigint"))
        .select("doc_id", "regulation", "doc_length", indexed_tokens)
        .filter(F.col("place") < F.col("doc_length"))
        .withColumns({"term": F.lower("piece.word"), "width": F.length("piece.word")})
        .withColumn("step", F.length("piece.gap") + F.col("width"))
        .withColumn("offset", F.sum("step").over(window) - F.col("width"))
    )
    is_doc_marker = F.min("place") == 0
    if only is not None:
        terms = F.when(F.col("place") == 0, F.array("term", F.lit(""))).otherwise(
            F.array("term")
        )
        required_terms = only.select("term").union(
            docs.sparkSession.range(1).select(F.lit(""))
        )
        occurrences = prefilter_by_key(
            occurrences.withColumn("term", F.explode(terms)), required_terms, "term"
        )
        is_doc_marker = F.col("term") == ""
    return occurrences.groupBy("term", "doc_id", "regulation").agg(
        F.count("*").alias("term_count"),
        F.max("doc_length").alias("doc_length"),
        F.min("offset").alias("first_offset"),
        is_doc_marker.alias("opens"),
    )


def build_term_index(docs: DataFrame) -> DataFrame:
    """Return the output of :func:`build_term_postings` with each term's document frequency."""
    postings = materialize(build_term_postings(docs), "postings")
    frequencies = postings.groupBy("term").agg(F.count("*").alias("doc_frequency"))
    return _skew_join(postings, materialize(frequencies, "vocabulary"), ["term"])


def compute_corpus_sizes(postings: DataFrame) -> DataFrame:
    """Count documents and tokens per regulation. The counts are additive across document sets."""
    return (
        postings.filter("opens")
        .groupBy("regulation")
        .agg(F.count("*").alias("documents"), F.sum("doc_length").alias("tokens"))
    )


def search_documents(docs: DataFrame, requests: DataFrame, k: int = 10) -> DataFrame:
    """Search unindexed documents as :func:`search_index` would, indexing only the query terms."""
    queries = get_distinct_queries(requests)
    postings = materialize(
        build_term_postings(docs, only=_explode_query_terms(queries)), "postings"
    )
    index = SearchIndex(postings, compute_corpus_sizes(postings), docs)
    return join_results_to_requests(requests, _retrieve_results(index, queries, k))


def search_index(index: SearchIndex, requests: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` documents per request, each with an excerpt around its first match.

    A request has a ``call_id``, a ``query_text`` and a ``regulation`` to search within, or null for
    all. BM25 statistics cover only the documents in scope. Duplicate queries are evaluated once,
    and document texts are used only to build excerpts for the hits.
    """
    queries = get_distinct_queries(requests)
    postings = prefilter_by_key(index.postings, _explode_query_terms(queries), "term")
    return join_results_to_requests(
        requests, _retrieve_results(index._replace(postings=postings), queries, k)
    )


def get_distinct_queries(requests: DataFrame) -> DataFrame:
    """Deduplicate requests by ``scope`` and ``terms``, and give each query a ``question`` ID."""
    queries = _parse_queries(requests).drop("call_id").distinct()
    return materialize(
        queries.withColumn("question", F.monotonically_increasing_id()), "questions"
    )


def join_results_to_requests(requests: DataFrame, results: DataFrame) -> DataFrame:
    """Join each request to the ``results`` of its query on ``scope`` and ``terms``."""
    join_keys = ["scope", "terms"]
    return _skew_join(_parse_queries(requests), results, join_keys).drop(*join_keys)


def explode_scopes(df: DataFrame) -> DataFrame:
    """Emit each row once per search scope: the whole corpus and its own regulation, if any."""
    scopes = F.array(_global_scope(), _regulation_scope())
    return df.withColumn("scope", F.explode(scopes)).filter(F.col("scope").isNotNull())


def _retrieve_results(index: SearchIndex, queries: DataFrame, k: int) -> DataFrame:
    frequencies = index.postings.groupBy("regulation", "term").agg(
        F.count("*").alias("holders")
    )
    doc_count = F.col("documents")
    doc_freq = F.col("holders")
    vocabulary = _skew_join(
        _sum_by_scope(frequencies, "term"), _sum_by_scope(index.sizes), ["scope"]
    )
    weighted_terms = materialize(
        _skew_join(
            _explode_query_terms(queries), vocabulary, ["scope", "term"]
        ).withColumns(
            {
                "weight": (K1 + 1)
                * F.log(1 + (doc_count - doc_freq + 0.5) / (doc_freq + 0.5)),
                "mean_length": F.col("tokens") / doc_count,
            }
        ),
        "question-terms",
    )

    term_stats = weighted_terms.select(
        "scope", "term", "holders", "mean_length"
    ).distinct()
    term_freq = F.col("term_count")
    relative_length = F.col("doc_length") / F.col("mean_length")
    scored = _skew_join(
        explode_scopes(index.postings), term_stats, ["scope", "term"]
    ).withColumn(
        "strength", term_freq / (term_freq + K1 * (1 - B + B * relative_length))
    )
    ranked = top_k_by_terms(
        weighted_terms, scored, term_stats.agg(F.sum(doc_freq)).first()[0] or 0, k
    )
    hits = materialize(ranked.join(queries, "question"), "hits")

    offsets = prefilter_by_key(
        index.postings.select("doc_id", "term", "first_offset"), hits, "doc_id"
    )
    first_matches = (
        _skew_join(
            hits.withColumn("term", F.explode("terms")), offsets, ["doc_id", "term"]
        )
        .groupBy(*hits.columns)
        .agg(F.min("first_offset").alias("first_offset"))
    )
    start = F.greatest(F.col("first_offset") - EXCERPT_LEAD, F.lit(0)).cast("int")
    excerpt = F.substring("doc_text", start + 1, EXCERPT_LENGTH).alias("excerpt")
    texts = prefilter_by_key(index.texts.select("doc_id", "doc_text"), hits, "doc_id")
    with_text = _skew_join(first_matches, texts, ["doc_id"])
    return with_text.select("scope", "terms", "hit_rank", "doc_id", "score", excerpt)


def _explode_query_terms(queries: DataFrame) -> DataFrame:
    return queries.select("scope", "question", F.explode("terms").alias("term"))


def _parse_queries(requests: DataFrame) -> DataFrame:
    terms = F.sort_array(F.array_distinct(tokens("query_text")))
    scope = F.coalesce(_regulation_scope(), _global_scope())
    return requests.select("call_id", evaluate_once(scope=scope, terms=terms))


def _sum_by_scope(counts: DataFrame, *keys: str) -> DataFrame:
    """Roll up counts per regulation and ``keys`` into counts per scope and ``keys``."""
    sums = [
        F.sum(name).alias(name)
        for name in counts.columns
        if name not in ("regulation", *keys)
    ]
    return explode_scopes(counts).groupBy("scope", *keys).agg(*sums)


def _global_scope() -> Column:
    return F.lit("all")


def _regulation_scope() -> Column:
    return F.concat(F.lit("only "), "regulation")
