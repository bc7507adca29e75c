"""Tests for the end-to-end pipeline, and for each query and stage on edge-case and empty tables.

The documents, including their addresses and the benchmark item, are synthetic.
"""

from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.helpers import make_frame, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_near_duplicate,
    random_text,
)
from tickhouse.llm import queries
from tickhouse.session import materialize

BENCHMARK_ITEM = "Which fictional baker crossed the river Velmar before dawn? It was Orla of the salt market."
DOCUMENT_QUERIES = [
    queries.language_id,
    queries.jaccard_components,
    queries.personal_data,
    queries.quality_scores,
    queries.source_mix,
    queries.substring_dedup,
    queries.license_notices,
    queries.repetition_rules,
    queries.benchmark_contamination,
]
# Column names that the operators use internally or that require quoting.
CONFLICTING_COLUMNS = "row key size score label quality spans slice weight target host shard a.b c`d".split()


def _write(spark, data_dir, docs, labels: list, benchmark_items: list) -> str:
    tables = {
        "documents": docs,
        "pages": docs.selectExpr(
            "doc_id AS page_id", "source AS url", "text AS html", "1 AS text"
        ),
        "labels": make_frame(spark, "doc_id long, quality int", labels).selectExpr(
            "*", "1 text"
        ),
        "benchmark": make_frame(spark, "item_id long, text string", benchmark_items),
    }
    for name, table in tables.items():
        extra_columns = [
            F.lit("extra").alias(column)
            for column in CONFLICTING_COLUMNS
            if column not in table.columns
        ]
        table.select("*", *extra_columns).coalesce(1).write.parquet(
            str(data_dir / f"{name}.parquet")
        )
    return str(data_dir)


@pytest.fixture(scope="module", params=["odd", "empty"])
def strange_dir(spark, tmp_path_factory, request):
    data_dir = tmp_path_factory.mktemp(request.param)
    if request.param == "empty":
        return _write(spark, data_dir, documents(spark, []), [], [])
    rng = Random(13)
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 120_000),
        BENCHMARK_ITEM,
        "a@example.org",
    ]
    ids = [None, -(2**63), 2**63 - 1, 1, 1, *range(2, len(texts) - 3)]
    metadata_values = [rng.choices([None, "", "en"], k=len(texts)) for _ in range(2)]
    docs = documents(spark, texts, ids, *metadata_values)
    # Deliberately corrupt one record with invalid UTF-8 bytes.
    corrupt_df = docs.limit(1).withColumn(
        "text", F.lit(b"bad \xff\x80 bytes 1.2.3.4").cast("string")
    )
    labels = [(None, 1), (1, None), (2, 1), (2, 1), (3, 7), (5, 1)]
    benchmark_items = [(None, None), (1, ""), (2, BENCHMARK_ITEM), (2, BENCHMARK_ITEM)]
    return _write(
        spark, data_dir, docs.union(docs).union(corrupt_df), labels, benchmark_items
    )


@pytest.mark.parametrize("query", [*DOCUMENT_QUERIES, queries.html_main_text])
def test_query_returns_one_row_per_input_row(spark, strange_dir, query):
    ids = rows(queries.read_corpus_table(spark, strange_dir, "documents"), "doc_id")
    assert [row[:1] for row in rows(query(spark, strange_dir))] == ids


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_preserves_input_columns(spark, strange_dir, name, stage):
    docs = queries.read_corpus_table(spark, strange_dir, "documents")
    result = materialize(stage(spark, docs, strange_dir), name)
    assert result.drop("position", "epoch").dtypes == docs.dtypes
    extra_values = {
        row[-len(CONFLICTING_COLUMNS) :] for row in result.drop("text").collect()
    }
    assert extra_values == {("extra",) * len(CONFLICTING_COLUMNS) for _ in docs.take(1)}


def test_pipeline_applies_each_stage_and_retains_clean_documents(spark, tmp_path):
    rng = Random(14)
    clean_texts = [random_text(rng, rng.randint(150, 200)) for _ in range(80)]
    low_quality_texts = [
        random_text(rng, 150).upper().replace(" ", "$$$ ") for _ in range(40)
    ]
    injected_texts = [
        f"{random_text(rng, 170)} ana@example.org",
        clean_texts[0],
        make_near_duplicate(rng, clean_texts[1], 1),
        f"{random_text(rng, 170)} {BENCHMARK_ITEM}",
    ]
    texts = [*clean_texts, *injected_texts, *low_quality_texts]
    labels = [(n, 1) for n in range(70)] + [(n, 0) for n in range(90, len(texts))]
    data_dir = _write(
        spark, tmp_path, documents(spark, texts), labels, [(0, BENCHMARK_ITEM)]
    )

    result = corpus_pipeline.run(spark, data_dir)
    expected_texts = [
        *clean_texts,
        injected_texts[0].replace("ana@example.org", "[EMAIL]"),
    ]
    assert rows(result, "doc_id", "text", "n_chars") == [
        (n, t, len(t)) for n, t in enumerate(expected_texts)
    ]
