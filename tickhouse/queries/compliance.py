"""Search queries over the compliance knowledge base."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickhouse.functions.dates import utc_midnight
from tickhouse.operators.search import search_documents
from tickhouse.operators.semantic_search import semantic_search
from tickhouse.plans import knowledge_base
from tickhouse.plans.search_index import refresh_search_index
from tickhouse.session import new_scratch_path
from tickhouse.sources.tables import read_table
from tickhouse.sources.warehouse import Warehouse
from tickhouse.streaming.replay import deliveries

# One row per document token, with its zero-based offset in code points.
_TOKENS = r"""(
    SELECT doc_id, regulation, regexp_extract(piece, '[\pL\pN]+') AS word, lower(word) AS term,
           sum(length(piece)) OVER (PARTITION BY doc_id ORDER BY token_no) - length(word) AS start
    FROM (
        SELECT doc_id, regulation, unnest(pieces) AS piece,
               generate_subscripts(pieces, 1) AS token_no
        FROM (SELECT *, regexp_extract_all(doc_text, '[^\pL\pN]*[\pL\pN]+') AS pieces
              FROM compliance_docs)))"""


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "compliance_docs")


def _read_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tool_calls").filter(
        F.col("tool_name") == "search"
    )


def compliance_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the inverted index of all documents."""
    index = refresh_search_index(
        Warehouse.in_scratch(spark), _read_documents(spark, data_dir)
    )
    return index.drop("first_offset", "opens")


COMPLIANCE_SEARCH_INDEX_SQL = f"""
SELECT term, doc_id, regulation, count(*) AS term_count,
       (sum(count(*)) OVER (PARTITION BY doc_id))::BIGINT AS doc_length,
       count(*) OVER (PARTITION BY term) AS doc_frequency
FROM {_TOKENS} GROUP BY term, doc_id, regulation
"""


def compliance_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return excerpts of the top ten documents by BM25 score for each search request."""
    return search_documents(
        _read_documents(spark, data_dir), _read_search_requests(spark, data_dir)
    )


COMPLIANCE_SEARCH_REQUESTS_SQL = rf"""
WITH postings AS (
    SELECT term, doc_id, regulation, count(*) AS tf, min(start)::BIGINT AS start,
           sum(count(*)) OVER (PARTITION BY doc_id) AS doc_length
    FROM {_TOKENS} GROUP BY term, doc_id, regulation
), calls AS (
    SELECT call_id, query_text, asked.regulation AS scope,
           count(*) AS n, avg(doc_length) AS mean_length
    FROM tool_calls asked
    JOIN (SELECT DISTINCT doc_id, regulation, doc_length FROM postings) searched
        ON asked.regulation IS NULL OR asked.regulation = searched.regulation
    WHERE tool_name = 'search' GROUP BY ALL
), matches AS (
    SELECT *, count(*) OVER (PARTITION BY call_id, term) AS df
    FROM (SELECT DISTINCT *, lower(unnest(regexp_extract_all(query_text, '[\pL\pN]+'))) AS term
          FROM calls)
    JOIN postings USING (term) WHERE scope IS NULL OR scope = regulation
), hits AS (
    SELECT call_id, doc_id, min(start) AS start,
           sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * tf * 2.2
               / (tf + 1.2 * (0.25 + 0.75 * doc_length / mean_length))) AS score,
           row_number() OVER (PARTITION BY call_id ORDER BY round(score, 9) DESC, doc_id) AS place
    FROM matches GROUP BY call_id, doc_id QUALIFY place <= 10)
SELECT call_id, place::INTEGER AS hit_rank, doc_id, score,
       substring(doc_text, greatest(start - 100, 0) + 1, 200) AS excerpt
FROM hits JOIN compliance_docs USING (doc_id)
"""


def knowledge_base_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all logged searches against a persistent index, adding GDPR documents in February."""
    location = new_scratch_path(spark, "knowledge-base")
    docs = _read_documents(spark, data_dir)
    requests = read_table(spark, data_dir, "search_log")
    cutoff = utc_midnight(dt.date(2026, 2, 1))
    is_gdpr = F.col("regulation").eqNullSafe("GDPR")
    for doc_filter, request_batch in zip(
        (~is_gdpr, is_gdpr), deliveries(requests, "called_at", cutoff)
    ):
        knowledge_base.add_documents(docs.filter(doc_filter), location)
        results = knowledge_base.answer_searches(request_batch, location)
    return results


KNOWLEDGE_BASE_SEARCH_JOB_SQL = f"""
WITH all_docs AS (FROM compliance_docs), log AS (
    SELECT *, 'search' AS tool_name, called_at < TIMESTAMPTZ '2026-02-01 00:00:00+00' AS is_early
    FROM search_log)
FROM (WITH compliance_docs AS (FROM all_docs WHERE regulation IS DISTINCT FROM 'GDPR'),
           tool_calls AS (FROM log WHERE is_early)
      FROM ({COMPLIANCE_SEARCH_REQUESTS_SQL}))
UNION ALL
FROM (WITH tool_calls AS (FROM log WHERE NOT is_early) FROM ({COMPLIANCE_SEARCH_REQUESTS_SQL}))
"""


def compliance_semantic_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most semantically similar passages for each search request."""
    return semantic_search(
        _read_documents(spark, data_dir), _read_search_requests(spark, data_dir)
    )
