"""Exact Jaccard self-join on word shingles, using T-occurrence search over inverted lists.

1. Count all shingles. A document can match only if at least T of its shingles occur elsewhere,
   where T is the threshold times its shingle count. Identical shingle sets are deduplicated.
2. Apply prefix filtering: two matching sets share an inverted list that is not among the T - 1
   longest of either. Such lists with the same first member form a block (``neighbourhood``), so
   every matching pair falls within a block.
3. Split blocks into slices of bounded size and run DivideSkip on each slice.

Connected components need only a spanning subset of the matches. Each slice is therefore searched
independently first, and only sets left outside the largest component of their block are compared
with its other slices. This keeps the cost of a near-duplicate cluster linear in its size without
losing connectivity.
"""

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tickhouse.functions.columns import evaluate_once
from tickhouse.llm.arrays import sizes_to_offsets, distinct, mix64, expand_ranges
from tickhouse.llm.census import (
    FAN_OUT,
    SHARD_BYTES,
    DistributedHashCounter,
    Shards,
    pack,
    unpack,
)
from tickhouse.llm.components import connected_components
from tickhouse.llm.divide_skip import divide_skip, inverted_lists
from tickhouse.llm.documents import (
    document_key,
    spread_join,
    stored,
    text_or_empty,
    row_as_struct,
)
from tickhouse.llm.sparse_joins import bloom_prefilter, sparse_join
from tickhouse.llm.words import TokenizedTexts
from tickhouse.sizing import get_shuffle_partitions

# Target shingles per slice. Each set adds a fixed overhead, which caps the sets per slice.
SLICE_SHINGLES = 200_000
_SET_SHINGLES = 1_000


@dataclass(frozen=True)
class JaccardJoin:
    """Shingle sets of a corpus, prepared for similarity search by :func:`jaccard_join`."""

    documents: DataFrame
    sets: DataFrame
    members: DataFrame
    percent: int

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each input row.

        ``component_id`` is the smallest ``doc_id`` in the document's connected component, and is
        null only if all of the component's IDs are null. A document with no words matches nothing.
        """
        return self._grouped().select(
            "doc_id", "n_shingles", F.col("group_first.doc_id").alias("component_id")
        )

    def keep_first(self, docs: DataFrame) -> DataFrame:
        """Deduplicate the join's input ``docs``, keeping the smallest ``doc_id`` per component.

        Rows with the same ``doc_id`` and text are kept once. Almost all other retained rows avoid
        a shuffle.
        """
        is_first = F.col("group_first.row_no") == F.col("row_no")
        duplicates = stored(
            self._grouped()
            .groupBy("key")
            .agg(
                F.bool_and(is_first).alias("all_stay"),
                F.bool_or(is_first).alias("one_stays"),
            )
            .filter("NOT all_stay")
            .select("key", "one_stays"),
            "surplus-documents",
        )
        keyed_docs = docs.select(row_as_struct(docs), evaluate_once(key=document_key()))
        result = sparse_join(keyed_docs, duplicates.select("key"), "key", "left_anti")
        repeated_keys = duplicates.filter("one_stays").select("key")
        if not repeated_keys.isEmpty():
            deduplicated = bloom_prefilter(
                keyed_docs, repeated_keys, "key"
            ).dropDuplicates(["key"])
            result = result.unionByName(
                deduplicated.join(repeated_keys, "key", "left_semi")
            )
        return result.select("row.*")

    def links(self) -> DataFrame:
        """Return all matching pairs of distinct sets: ``doc_id``, ``other_id`` and ``similarity``.

        Documents with the same set are represented by their smallest ``doc_id``; see
        :meth:`copies`. Unlike :meth:`components`, the output is quadratic in the size of a
        near-duplicate cluster.
        """
        percent = self.percent

        def find_cell_pairs(cell: pa.Table) -> pa.Table:
            rows = [
                (min(a, b), max(a, b), jaccard)
                for a, b, jaccard in _search_cell(cell, percent)
            ]
            columns = np.array(
                rows, [("set_id", "i8"), ("other_set", "i8"), ("similarity", "f8")]
            )
            return pa.table({name: columns[name] for name in columns.dtype.names})

        members = self.members.withColumn("label", F.col("set_id"))
        pairs = self._cells(_build_search_cells(members, members)).applyInArrow(
            find_cell_pairs, "set_id long, other_set long, similarity double"
        )
        ids = self.sets.select("set_id", "first.doc_id")
        doc_pairs = (
            pairs.distinct()
            .join(ids, "set_id")
            .join(ids.toDF("other_set", "b"), "other_set")
        )
        return doc_pairs.select(
            F.least("doc_id", "b").alias("doc_id"),
            F.greatest("doc_id", "b").alias("other_id"),
            "similarity",
        )

    def copies(self) -> DataFrame:
        """Return each input row's ``doc_id`` and ``copy_of``, the smallest ID with the same set."""
        joined = spread_join(
            self._rows(), self.sets.select("digest", "first"), "digest", "left"
        )
        return joined.select(
            "doc_id", F.coalesce("first.doc_id", "doc_id").alias("copy_of")
        )

    def _rows(self) -> DataFrame:
        return self.documents.drop("shared", "rarest")

    def _grouped(self) -> DataFrame:
        labelled = stored(
            _with_component_labels(
                self.sets.select("set_id", "digest", "first"), self._roots()
            ),
            "set-groups",
        )
        representatives = labelled.groupBy("label").agg(
            F.min("first").alias("group_first")
        )
        groups = spread_join(labelled, representatives, "label").select(
            "digest", "group_first"
        )
        grouped = spread_join(self._rows(), groups, "digest", "left")
        return grouped.withColumn(
            "group_first", F.coalesce("group_first", _doc_sort_key())
        )

    def _roots(self) -> DataFrame:
        # Replicate a sample of sets (about 1/8 of a slice) to all of a block's slices to link them.
        is_replicated = F.pmod(F.hash("set_id"), 8 * F.col("slices")) == 0
        target_slices = F.when(is_replicated, _all_slices()).otherwise(F.array("slice"))
        local_assignments = self.members.select(
            "neighbourhood",
            "set_id",
            F.col("set_id").alias("label"),
            F.explode(target_slices).alias("slice"),
            F.lit(0).alias("visitors"),
            F.lit(True).alias("asks"),
            F.lit(True).alias("listed"),
        )
        roots = connected_components(self._merges(local_assignments))

        sliced = stored(
            _with_component_labels(self.members.filter("slices > 1"), roots),
            "sliced-neighbourhoods",
        )
        largest_components = (
            sliced.groupBy("neighbourhood", "label")
            .count()
            .groupBy("neighbourhood")
            .agg(F.max(F.struct("count", "label"))["label"].alias("largest"))
        )
        probes = stored(
            spread_join(sliced, largest_components, "neighbourhood").filter(
                "label != largest"
            ),
            "outsiders",
        )
        if probes.isEmpty():
            return roots
        return connected_components(
            roots.union(self._merges(_build_search_cells(probes, sliced)))
        )

    def _merges(self, assignments: DataFrame) -> DataFrame:
        """Return edges from each ``label`` to the smallest label connected to it within a cell."""
        percent = self.percent

        def merge_cell_labels(cell: pa.Table) -> pa.Table:
            root_by_label: dict[int, int] = {}
            for a, b, _ in reversed(list(_search_cell(cell, percent, merge=True))):
                root_by_label[max(a, b)] = root_by_label.get(min(a, b), min(a, b))
            nodes, roots = (
                np.array(list(root_by_label.items()), np.int64).reshape(-1, 2).T
            )
            return pa.table({"node": nodes, "root": roots})

        return self._cells(assignments).applyInArrow(
            merge_cell_labels, "node long, root long"
        )

    def _cells(self, assignments: DataFrame) -> GroupedData:
        """Group sets by search cell: an indexed ``slice`` and a probe slice (``visitors``)."""
        cell_keys = ["neighbourhood", "slice", "visitors"]
        joined = assignments.join(
            self.sets.select("set_id", "n_shingles", "shared"), "set_id"
        )
        # The search is expensive for its input size, so fix the partition count to stop coalescing.
        return joined.repartition(get_shuffle_partitions(joined), *cell_keys).groupBy(
            *cell_keys
        )


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    shard_bytes: int = SHARD_BYTES,
    slice_shingles: int = SLICE_SHINGLES,
    fan_out: int = FAN_OUT,
) -> JaccardJoin:
    """Prepare a self-join in which documents match if 100 x intersection >= ``percent`` x union.

    Text is split on ASCII whitespace and A-Z is lowercased. Each document is represented by its
    set of shingles of ``shingle_words`` words, compared as 64-bit hashes. A shorter text forms a
    single shingle, and a null or wordless text has none. ``shard_bytes`` and ``slice_shingles``
    bound per-task memory, and ``fan_out`` bounds the number of batches each task sends; none of
    them affects the result.
    """
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError("shingle_words must be at least 1, and percent from 1 to 100")
    shards = Shards.deal(
        docs.select("doc_id", document_key().alias("key"), text_or_empty()), shard_bytes
    )
    counter = DistributedHashCounter(shards.count, fan_out=fan_out)
    requests = shards.ask(
        lambda rows: counter.parcels(
            rows, np.concatenate(_shingle_sets(rows, shingle_words))
        )
    )
    summaries = shards.meet(
        counter.answers(requests),
        lambda rows, responses: _summarise_shingle_sets(
            rows, responses, counter, shingle_words, percent
        ),
        f"doc_id {dict(shards.rows.dtypes)['doc_id']}, key string, row_no long, n_shingles long, "
        "digest binary, shared binary, rarest array<long>",
    )
    documents = stored(summaries, "shingled-documents")

    sets = stored(
        documents.filter(F.size("rarest") > 0)
        .groupBy("digest")
        .agg(
            F.min("row_no").alias("set_id"),
            F.min(_doc_sort_key()).alias("first"),
            *(
                F.any_value(name).alias(name)
                for name in ("n_shingles", "shared", "rarest")
            ),
        ),
        "shingle-sets",
    )
    return JaccardJoin(documents, sets, _assign_blocks(sets, slice_shingles), percent)


def _doc_sort_key() -> Column:
    """Return a sort key that orders by ``doc_id``, nulls last, breaking ties by ``row_no``."""
    return F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row_no")


def _assign_blocks(sets: DataFrame, slice_shingles: int) -> DataFrame:
    """Assign sets to blocks, returning one row per set and block (``neighbourhood``).

    ``bulk`` is the set's weight as a fraction of a slice, ``slice`` is its slice index, and
    ``slices`` is the block's slice count.
    """
    weight = ((F.col("n_shingles") + _SET_SHINGLES) / slice_shingles).alias("bulk")
    postings = sets.select("set_id", weight, F.explode("rarest").alias("shingle"))
    blocks = (
        postings.groupBy("shingle")
        .agg(F.min("set_id").alias("neighbourhood"), F.count("*").alias("length"))
        .filter("length > 1")
    )
    members = spread_join(postings, blocks, "shingle").select(
        "neighbourhood", "set_id", "bulk"
    )
    return _assign_slices(stored(members.distinct(), "neighbourhoods"))


def _slice_counts(members: DataFrame) -> DataFrame:
    return members.groupBy("neighbourhood").agg(
        F.ceil(F.sum(F.least("bulk", F.lit(0.5)).cast("decimal(12,9)")))
        .cast("int")
        .alias("slices")
    )


def _assign_slices(members: DataFrame) -> DataFrame:
    with_counts = spread_join(members, _slice_counts(members), "neighbourhood")
    return with_counts.withColumn(
        "slice", F.pmod(F.xxhash64("set_id"), "slices").cast("int")
    )


def _all_slices() -> Column:
    return F.sequence(F.lit(0), F.col("slices") - 1)


def _with_component_labels(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
    return joined.select(*df.columns, F.coalesce("root", "set_id").alias("label"))


def _build_search_cells(probes: DataFrame, members: DataFrame) -> DataFrame:
    """Build search cells pairing each slice of ``probes`` with every slice in the same block."""
    id_cols = ["neighbourhood", "set_id", "label"]
    probes = probes.select(*id_cols, "bulk", _all_slices().alias("visited"))
    probe_side = _assign_slices(probes).select(
        *id_cols, F.explode("visited").alias("slice"), F.col("slice").alias("visitors")
    )
    with_counts = spread_join(
        members.drop("slices"), _slice_counts(probes), "neighbourhood"
    )
    index_side = with_counts.select(
        *id_cols, "slice", F.explode(_all_slices()).alias("visitors")
    )
    assignments = probe_side.withColumn("asks", F.lit(True)).union(
        index_side.withColumn("asks", F.lit(False))
    )
    return assignments.withColumn("listed", ~F.col("asks"))


def _shingle_sets(rows: pa.Table, shingle_words: int) -> list[np.ndarray]:
    words = TokenizedTexts(pc.ascii_lower(rows["text"]))
    width = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(width > 0, words.counts - width + 1, 0)
    text_idx, starts = expand_ranges(words.bounds[:-1], shingle_counts)
    hashes = words.hash_words(starts, width[text_idx])
    return [
        distinct(doc_hashes)
        for doc_hashes in np.split(hashes, sizes_to_offsets(shingle_counts)[1:-1])
    ]


def _summarise_shingle_sets(
    rows: pa.Table,
    responses: pa.Table,
    counter: DistributedHashCounter,
    shingle_words: int,
    percent: int,
) -> pa.Table:
    """Return each set's size, 128-bit digest and, if it can match, shared and rarest shingles."""
    sets = _shingle_sets(rows, shingle_words)
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    offsets = sizes_to_offsets(sizes)
    shingles = np.concatenate(sets)
    sums = np.zeros((len(shingles) + 1, 2), np.uint64)
    np.cumsum(np.column_stack([shingles, mix64(shingles)]), axis=0, out=sums[1:])

    frequencies = counter.counts(responses, shingles)
    slack = (
        np.diff(sizes_to_offsets(frequencies > 0)[offsets])
        - (percent * sizes + 99) // 100
    )
    shared = [None] * len(sets)
    rarest = [[]] * len(sets)
    for doc_idx in np.flatnonzero((slack >= 0) & (sizes > 0)):
        counts = frequencies[offsets[doc_idx] : offsets[doc_idx + 1]]
        shared_shingles = sets[doc_idx][counts > 0]
        shared[doc_idx] = shared_shingles.tobytes()
        prefix_idx = np.argsort(counts[counts > 0], kind="stable")[: slack[doc_idx] + 1]
        rarest[doc_idx] = shared_shingles[prefix_idx].view(np.int64)
    return pa.table(
        {name: rows[name] for name in ("doc_id", "key", "row_no")}
        | {
            "n_shingles": sizes,
            "digest": pack(
                np.diff(sums[offsets], axis=0).ravel(), np.full(len(sets), 2)
            ),
            "shared": pa.array(shared, pa.binary()),
            "rarest": pa.array(rarest, pa.list_(pa.int64())),
        }
    )


def _search_cell(
    cell: pa.Table, percent: int, merge: bool = False
) -> Iterator[tuple[int, int, float]]:
    """Yield the labels and similarity of each match between a probe set and an indexed set.

    ``asks`` flags probe sets and ``listed`` flags indexed sets. Sets with the same ``label`` are
    not compared. With ``merge``, each match merges the two components under the smaller label, so
    only pairs that are not yet connected are searched.
    """
    cell = cell.sort_by([("n_shingles", "ascending"), ("set_id", "ascending")])
    sizes, is_probe, is_indexed = (
        cell[name].to_numpy() for name in ("n_shingles", "asks", "listed")
    )
    labels = cell["label"].to_numpy().copy()
    shared_sizes = pc.binary_length(cell["shared"]).to_numpy() // 8
    lists_by_set = inverted_lists(unpack(cell["shared"], np.uint64), shared_sizes)
    # Length filter: the query is the larger set of a pair; sets before this index are too small.
    first_candidate = np.searchsorted(100 * sizes, percent * sizes)
    candidates: list[int] = []

    def next_candidate(start: int) -> int | None:
        index = bisect_left(candidates, start)
        return candidates[index] if index < len(candidates) else None

    for query, size in enumerate(sizes.tolist()):
        eligible = np.arange(first_candidate[query], query)
        eligible = eligible[
            is_probe[query] & is_indexed[eligible]
            | is_indexed[query] & is_probe[eligible]
        ]
        candidates[:] = eligible[labels[eligible] != labels[query]].tolist()
        if not candidates:
            continue
        min_overlap = -(
            -percent * (size + int(sizes[candidates[0]])) // (100 + percent)
        )
        for candidate, overlap in divide_skip(
            lists_by_set[query], min_overlap, next_candidate
        ):
            union = size + int(sizes[candidate]) - overlap
            if 100 * overlap >= percent * union:
                pair = int(labels[query]), int(labels[candidate])
                yield *pair, overlap / union
                if merge:
                    labels[labels == max(pair)] = min(pair)
                    candidates[:] = eligible[labels[eligible] != labels[query]].tolist()
