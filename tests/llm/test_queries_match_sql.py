"""Tests that corpus queries fully expressible in SQL match their reference SQL in DuckDB."""

from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_same_rows, rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_near_duplicate, random_text
from tickhouse.llm import queries

SQL_BY_QUERY = {
    queries.jaccard_components: queries.JACCARD_COMPONENTS_SQL,
    queries.substring_dedup: queries.SUBSTRING_DEDUP_SQL,
}


@pytest.fixture(scope="module")
def corpus_dir(sample_dir, tmp_path_factory):
    """Write the sample documents plus synthetic edge-case texts, duplicate rows and null IDs."""
    sample_docs = pq.read_table(
        f"{sample_dir}/documents.parquet", columns=["doc_id", "text"]
    )
    rng = Random(6)
    original = random_text(rng, 200)
    edge_cases = [
        {"doc_id": -n, "text": text}
        for n, text in enumerate([*EDGE_CASE_TEXTS, original])
    ] * 2
    edge_cases += [
        {"doc_id": None, "text": text}
        for text in (make_near_duplicate(rng, original, 1), "alone")
    ]
    data_dir = tmp_path_factory.mktemp("corpus")
    pq.write_table(
        pa.Table.from_pylist(sample_docs.to_pylist() + edge_cases),
        data_dir / "documents.parquet",
    )
    return str(data_dir)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, corpus_dir, query):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(SQL_BY_QUERY[query])
        actual = query(spark, corpus_dir)
        assert actual.columns == expected.columns
        assert_same_rows(rows(actual), expected.fetchall())
