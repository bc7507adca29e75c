"""Substring deduplication: remove passages repeated in a corpus using fixed-size anchor blocks."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickhouse.llm.arrays import sizes_to_offsets, coverage_mask, mix64
from tickhouse.llm.census import (
    FAN_OUT,
    MESSAGE_SCHEMA,
    SHARD_BYTES,
    DistributedHashCounter,
    Shards,
)
from tickhouse.llm.documents import text_or_empty
from tickhouse.llm.words import TokenizedTexts, is_non_whitespace


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    shard_bytes: int = SHARD_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove every passage of at least ``min_words`` words that occurs at more than one position.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are
    removed, including those within one document. Duplicates are detected on the original input.

    1. Split each text into blocks of half that many words, so every such passage contains a full
       block, and index these blocks as anchors.
    2. Probe the index with every block-sized sliding window.
    3. Extend each hit left and right to all ``min_words``-word windows that contain it. An
       extension is confirmed if another hit has the same one, and confirmed extensions are merged
       into maximal repeats. Extensions are grouped by fingerprints of over 64 bits instead of
       compared pairwise, so the cost is linear rather than quadratic in the number of occurrences.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, ``text`` (the remaining
    words, joined by single spaces) and ``removed`` (the ``start`` and exclusive ``end`` of each
    removed span, as zero-based word offsets). Null or blank texts yield zero counts and empty text.
    Duplicate rows are treated like any other duplicate. ``shard_bytes`` limits each task's memory
    and ``fan_out`` limits the messages it sends; neither affects the result.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    shards = Shards.deal(docs.select("doc_id", text_or_empty()), shard_bytes)
    probe_counter = DistributedHashCounter(shards.count, fan_out=fan_out)
    search = _AnchorSearch(min_words, probe_counter, replace(probe_counter, exact=True))

    hits = search.probes.answers(shards.ask(lambda shard: search.probe(shard)))
    extended = shards.meet(
        hits, lambda shard, responses: search.extend(shard, responses), MESSAGE_SCHEMA
    )
    return shards.meet(
        search.extensions.answers(extended),
        lambda shard, responses: search.cut(shard, responses),
        f"doc_id {dict(shards.rows.dtypes)['doc_id']}, n_words long, n_removed long, text string, "
        "removed array<struct<start: long, end: long>>",
    )


@dataclass(frozen=True)
class _AnchorSearch:
    """Per-shard logic for each stage of the anchor search."""

    min_words: int
    probes: DistributedHashCounter
    extensions: DistributedHashCounter

    @property
    def block(self) -> int:
        return (self.min_words + 1) // 2

    def probe(self, shard: pa.Table) -> pa.Table:
        words = TokenizedTexts(shard["text"])
        starts = words.windows(self.block)
        is_anchor = (starts - words.bounds[words.text_no[starts]]) % self.block == 0
        return self.probes.parcels(
            shard, words.hash_words(starts, self.block), indexed=is_anchor
        )

    def extend(self, shard: pa.Table, responses: pa.Table) -> pa.Table:
        words = TokenizedTexts(shard["text"])
        probes = words.windows(self.block)
        hits = probes[
            self.probes.counts(responses, words.hash_words(probes, self.block)) > 0
        ]

        # A passage contains a hit if it starts at the hit or up to this many words before it.
        max_offset = self.min_words - self.block
        starts = words.windows(self.min_words)
        starts = starts[
            coverage_mask(hits, max_offset + 1, len(words.hashes))[starts + max_offset]
        ]
        prefix_hashes, suffix_hashes = words.hash_words(
            np.stack([starts, starts + max_offset]), self.block
        )
        passage_hashes = words.hash_words(starts, self.min_words)
        return self.extensions.parcels(
            shard, passage_hashes, routes=mix64(prefix_hashes + mix64(suffix_hashes))
        )

    def cut(self, shard: pa.Table, responses: pa.Table) -> pa.Table:
        words = TokenizedTexts(shard["text"])
        starts = words.windows(self.min_words)
        is_repeated = (
            self.extensions.counts(responses, words.hash_words(starts, self.min_words))
            > 0
        )
        is_removed = coverage_mask(
            starts[is_repeated], self.min_words, len(words.hashes)
        )
        return pa.table(
            {
                "doc_id": shard["doc_id"],
                "n_words": words.counts,
                "n_removed": words.per_text(is_removed),
                "text": _join_kept_words(words, ~is_removed),
                "removed": _marked_spans(words, is_removed),
            }
        )


def _join_kept_words(words: TokenizedTexts, keep_mask: np.ndarray) -> pa.Array:
    """Rebuild each text by joining the words selected by ``keep_mask`` with single spaces."""
    offsets = pa.py_buffer(sizes_to_offsets(words.ends - words.starts).astype(np.int32))
    content = pa.py_buffer(words.data[is_non_whitespace(words.data)])
    kept_words = pa.StringArray.from_buffers(len(keep_mask), offsets, content).filter(
        keep_mask
    )
    per_text = pa.ListArray.from_arrays(
        sizes_to_offsets(words.per_text(keep_mask)).astype(np.int32), kept_words
    )
    return pc.binary_join(per_text, " ")


def _marked_spans(words: TokenizedTexts, mask: np.ndarray) -> pa.Array:
    """Return each text's maximal spans of consecutive words selected by ``mask``."""
    # Insert a False sentinel after each text so that runs cannot cross text boundaries.
    edges = np.flatnonzero(
        np.diff(np.insert(mask, words.bounds[1:], False), prepend=False)
    )
    text_bounds = words.bounds + np.arange(len(words.bounds))
    run_bounds = np.searchsorted(edges[0::2], text_bounds)
    text_starts = np.repeat(text_bounds[:-1], np.diff(run_bounds))
    starts = edges[0::2] - text_starts
    ends = edges[1::2] - text_starts
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return pa.ListArray.from_arrays(run_bounds.astype(np.int32), spans)
