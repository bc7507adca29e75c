"""A persistent, incrementally updated search index and its stored search results.

Each job appends its new input rows first, then updates the derived tables version by version.
Runs are therefore idempotent, and an interrupted run is completed by the next one.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tickhouse.operators import search
from tickhouse.operators.skew import build_key_prefilter
from tickhouse.sources.stored_table import StoredTable
from tickhouse.sources.warehouse import Warehouse

TEXTS = "indexed_documents"
POSTINGS = "index_postings"
SIZES = "index_sizes"
CALLS, ANSWERS = "search_calls", "search_answers"


def add_documents(docs: DataFrame, location: str) -> DataFrame:
    """Add the ``docs`` with new IDs to the index at ``location`` and return the corpus sizes.

    Existing documents are not rewritten, because no corpus-wide statistics are stored with them.
    """
    warehouse = Warehouse(docs.sparkSession, location)
    texts, postings, sizes = map(warehouse.stored, (TEXTS, POSTINGS, SIZES))
    _append_new_rows(texts, docs.select("doc_id", "regulation", "doc_text"), "doc_id")
    _sync_derived_table(
        postings,
        texts,
        lambda new_docs: search.build_term_postings(new_docs).sortWithinPartitions(
            "term"
        ),
    )
    _sync_derived_table(sizes, postings, search.compute_corpus_sizes)
    return sizes.read().groupBy("regulation").sum().toDF(*sizes.commit().schema.names)


def answer_searches(requests: DataFrame, location: str, k: int = 10) -> DataFrame:
    """Run new search requests against the current index and return all stored results."""
    warehouse = Warehouse(requests.sparkSession, location)
    index = open_index(warehouse)
    request_table = warehouse.stored(CALLS)
    result_table = warehouse.stored(ANSWERS)
    _append_new_rows(
        request_table, requests.select("call_id", "query_text", "regulation"), "call_id"
    )
    _sync_derived_table(
        result_table,
        request_table,
        lambda new_requests: search.search_index(index, new_requests, k),
    )
    return result_table.read()


def open_index(warehouse: Warehouse) -> search.SearchIndex:
    """Return the latest fully committed version of the index."""
    version = warehouse.stored(SIZES).next_version() - 1
    if version < 0:
        raise FileNotFoundError(
            f"{warehouse.location} has no index yet; add documents first"
        )
    index_tables = (
        warehouse.stored(name).read(version) for name in (POSTINGS, SIZES, TEXTS)
    )
    return search.SearchIndex(*index_tables)


def _append_new_rows(table: StoredTable, df: DataFrame, key: str) -> None:
    if table.next_version():
        df = df.join(
            table.read(where=build_key_prefilter(df, key)).select(key), key, "left_anti"
        )
    table.append(df)


def _sync_derived_table(
    target: StoredTable,
    source: StoredTable,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    for version in range(target.next_version(), source.next_version()):
        target.append(transform(source.appended_by(version)), version)
