"""The persisted inverted index of the compliance documents."""

from pyspark.sql import DataFrame

from tickhouse.operators import search
from tickhouse.sources.warehouse import Warehouse


def refresh_search_index(warehouse: Warehouse, docs: DataFrame) -> DataFrame:
    """Rebuild and return the index, which can be used as the postings of a ``SearchIndex``.

    Rows are sorted by term, so a lookup reads few files. The secondary sort by document lets the
    postings of a frequent term span multiple files.
    """
    index = search.build_term_index(docs).orderBy("term", "doc_id")
    return warehouse.materialize_view(
        index, "search_index", "Which documents hold each term, and how often."
    )
