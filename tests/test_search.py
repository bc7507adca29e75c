"""Tests for keyword search, pruned top-k retrieval and semantic search."""

import re
from collections import defaultdict
from operator import mul
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    collect_stage_metrics,
    make_frame,
    make_table,
    rows,
)
from tickhouse.operators import retrieval, search
from tickhouse.operators.semantic_search import semantic_search
from tickhouse.plans import knowledge_base
from tickhouse.plans.search_index import refresh_search_index
from tickhouse.queries import compliance
from tickhouse.sources.tables import read_table


@pytest.mark.parametrize(
    "rows_at_a_time", [100, 10**6], ids=["shards and passes", "all at once"]
)
def test_top_k_by_terms_matches_brute_force(spark, monkeypatch, rows_at_a_time):
    monkeypatch.setattr(retrieval, "SHARD_ROWS", rows_at_a_time)
    monkeypatch.setattr(retrieval, "QUESTION_ROWS", rows_at_a_time)
    rng, k = Random(5), 3
    doc_freqs = {"the": 0.95, "a": 0.5, "b": 0.4, "c": 0.2, "d": 0.05, "rare": 0.003}
    documents = {
        doc_id: {
            t: rng.randint(1, 40) / 41
            for t, freq in doc_freqs.items()
            if rng.random() < freq
        }
        for doc_id in range(1500)
    }
    documents |= {doc_id: {"a": 0.9, "b": 0.9} for doc_id in range(0, 1500, 3)}
    scopes = {"all": list(documents), "few": list(documents)[:5]}
    queries = {
        n: (rng.choice(["all", "all", "few"]), rng.sample(list(doc_freqs), n % 5 + 1))
        for n in range(60)
    }
    weights = {term: 1 - freq for term, freq in doc_freqs.items()}

    expected = []
    for query_id, (scope, terms) in queries.items():
        scores = {
            d: sum(weights[t] * documents[d].get(t, 0) for t in terms)
            for d in scopes[scope]
        }
        top_k = sorted(
            (d for d in scores if scores[d]), key=lambda d: (-round(scores[d], 9), d)
        )[:k]
        expected += [
            (query_id, d, scores[d], rank) for rank, d in enumerate(top_k, start=1)
        ]

    query_terms = [
        (scope, q, t, weights[t])
        for q, (scope, terms) in queries.items()
        for t in terms
    ]
    postings = [
        (s, d, *entry)
        for s, ids in scopes.items()
        for d in ids
        for entry in documents[d].items()
    ]
    actual = retrieval.top_k_by_terms(
        make_frame(
            spark,
            "scope string, question long, term string, weight double",
            query_terms,
        ),
        make_frame(
            spark, "scope string, doc_id long, term string, strength double", postings
        ),
        len(postings),
        k,
    )
    assert_same_rows(rows(actual), expected)


def test_top_k_by_similarity_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(retrieval, "SHARD_ROWS", 300)
    rng = Random(6)
    queries, documents = (
        [
            (rng.choice("ab"), n, rng.choices([-1.0, 0.0, 2.0], k=3))
            for n in range(count)
        ]
        for count in (20, 300)
    )
    expected = []
    for scope, query_id, query_vector in queries:
        candidates = [
            (-sum(map(mul, query_vector, v)), d) for s, d, v in documents if s == scope
        ]
        expected += [
            (query_id, d, -neg_score, n)
            for n, (neg_score, d) in enumerate(sorted(candidates)[:4], 1)
        ]
    actual = retrieval.top_k_by_similarity(
        make_frame(spark, "scope string, question long, vector array<double>", queries),
        make_frame(spark, "scope string, doc_id long, vector array<double>", documents),
        len(documents),
        k=4,
    )
    assert_same_rows(rows(actual), expected)


def test_stored_index_search_matches_sql(spark, warehouse, awkward_dir):
    docs = read_table(spark, awkward_dir, "compliance_docs")
    requests = read_table(spark, awkward_dir, "tool_calls").filter(
        "tool_name = 'search'"
    )
    postings = refresh_search_index(warehouse, docs)
    index = search.SearchIndex(postings, search.compute_corpus_sizes(postings), docs)
    results = search.search_index(index, requests)
    assert_matches_sql(results, compliance.COMPLIANCE_SEARCH_REQUESTS_SQL, awkward_dir)


def test_term_shared_by_many_queries_does_not_skew_tasks(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(retrieval, "SHARD_ROWS", 1_000)
    text = F.format_string("the w%d", "id")
    null_col = F.lit(None).cast("string")
    docs = (
        spark.range(30_000)
        .select("id", null_col, text)
        .toDF("doc_id", "regulation", "doc_text")
    )
    calls = (
        spark.range(5_000)
        .select("id", null_col, text)
        .toDF("call_id", "regulation", "query_text")
    )
    stages = collect_stage_metrics(
        spark, lambda: search.search_documents(docs, calls).toArrow()
    )

    status_store = spark.sparkContext._jsc.sc().statusStore()
    large_stages = [stage for stage in stages if stage.shuffleReadRecords() >= 5_000]
    assert large_stages
    for stage in large_stages:
        tasks = status_store.taskList(stage.stageId(), 0, 100)
        metrics = (tasks.apply(n).taskMetrics().get() for n in range(tasks.size()))
        max_task_records = max(
            task.shuffleReadMetrics().recordsRead() for task in metrics
        )
        assert 3 * max_task_records < stage.shuffleReadRecords()


def test_knowledge_base_retries_are_idempotent_and_preserve_earlier_results(
    spark, warehouse, crash_after
):
    def add_docs(*ids: int):
        records = [{"doc_id": doc_id, "doc_text": "Cash " * doc_id} for doc_id in ids]
        return knowledge_base.add_documents(
            make_table(spark, "compliance_docs", records), location
        )

    def run_searches(*ids: int):
        calls = make_table(
            spark, "search_log", [{"call_id": n} for n in ids], query_text="cash"
        )
        return knowledge_base.answer_searches(calls, location)

    location = warehouse.location
    with pytest.raises(FileNotFoundError, match="no index"):
        run_searches(1)
    add_docs(1)
    crash_after(knowledge_base.POSTINGS)
    with pytest.raises(ConnectionError):
        add_docs(1, 2)
    crash_after(knowledge_base.ANSWERS)
    with pytest.raises(ConnectionError):
        run_searches(1)
    assert rows(add_docs(2)) == [(None, 2, 3)]
    assert rows(run_searches(1, 2), "call_id", "hit_rank", "doc_id") == [
        (1, 1, 1),
        (2, 1, 2),
        (2, 2, 1),
    ]
    assert warehouse.stored(knowledge_base.POSTINGS).read().count() == 2


def test_semantic_search_outperforms_keyword_search_when_keywords_are_removed(
    spark, sample_dir
):
    """Remove the query keywords from documents with even IDs and search only those documents."""
    keywords = [
        "laundering",
        "execution",
        "consent",
        "identity",
        "erasure",
        "venue",
        "passport",
    ]
    docs = read_table(spark, sample_dir, "compliance_docs")
    original_texts = dict(rows(docs, "doc_id", "doc_text"))
    is_target = F.col("doc_id") % 2 == 0
    redacted_text = F.regexp_replace("doc_text", f"(?i){'|'.join(keywords)}", "")
    docs = docs.withColumns(
        {
            "doc_text": F.when(is_target, redacted_text).otherwise(F.col("doc_text")),
            "regulation": F.when(is_target, "targets"),
        }
    )
    calls = [
        {"call_id": n, "query_text": f"Who must review {word}?"}
        for n, word in enumerate(keywords)
    ]
    requests = make_table(spark, "tool_calls", calls, regulation="targets")

    def compute_precision(results) -> float:
        hits = rows(results, "call_id", "doc_id")
        assert len(hits) == 10 * len(keywords)
        return sum(
            keywords[call] in original_texts[doc].lower() for call, doc in hits
        ) / len(hits)

    semantic_precision = compute_precision(semantic_search(docs, requests))
    assert semantic_precision > max(
        0.6, compute_precision(search.search_documents(docs, requests)) + 0.25
    )


def test_semantic_search_handles_accents_and_out_of_vocabulary_terms(spark):
    texts = (
        ["laundering smurfing cash"] * 3
        + ["consent données privacy"] * 30
        + [None, "?!"]
    )
    records = [
        {"doc_id": doc_id, "doc_text": text} for doc_id, text in enumerate(texts)
    ]
    docs = make_table(spark, "compliance_docs", records, regulation="AML")
    queries = [
        "DONNEES?",
        "blanchiment",
        "blanchiment or laundering",
        "xylophone",
        None,
    ]
    calls = [{"call_id": n, "query_text": text} for n, text in enumerate(queries)]
    calls.append({"call_id": 9, "query_text": "laundering", "regulation": "SOX"})
    results = semantic_search(docs, make_table(spark, "tool_calls", calls), k=1)
    assert rows(results, "call_id", "doc_id", "shared_words") == [
        (0, 3, 1),
        (1, 0, 0),
        (2, 0, 1),
    ]


def test_semantic_search_returns_passages_from_relevant_regulation(spark, sample_dir):
    """Unfiltered search ignores regulation labels, so they give an independent relevance check."""
    docs = {
        row[0]: row[1:]
        for row in rows(read_table(spark, sample_dir, "compliance_docs"))
    }
    calls = read_table(spark, sample_dir, "tool_calls").filter("regulation IS NULL")
    queries = dict(rows(calls, "call_id", "query_text"))
    term_freqs = defaultdict(lambda: defaultdict(float))
    for label, _, text in docs.values():
        words = re.findall(r"\w+", (text or "").lower())
        for word in words if label else []:
            term_freqs[label][word] += 1 / len(words)

    label_matches = []
    results = compliance.compliance_semantic_search(spark, sample_dir)
    for call_id, doc_id, passage in rows(results, "call_id", "doc_id", "passage"):
        label, _, text = docs[doc_id]
        assert passage in text
        if label and call_id in queries:
            words = re.findall(r"\w+", queries[call_id].lower())
            scores = {
                r: sum(term_freqs[r][w] for w in words) / sum(term_freqs[r].values())
                for r in term_freqs
            }
            label_matches.append(label == max(scores, key=scores.get))
    assert sum(label_matches) / len(label_matches) > 2.5 / len(term_freqs)
