"""Benchmark decontamination: find training documents containing benchmark questions or answers."""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickhouse.functions.columns import evaluate_once
from tickhouse.llm.arrays import GOLDEN_GAMMA, sizes_to_offsets, coverage_mask, distinct
from tickhouse.llm.block_max_wand import BlockMaxIndex
from tickhouse.llm.documents import (
    document_key,
    apply_text_udf,
    on_all_cores,
    pieces,
    spread_join,
    stored,
    text_or_empty,
    row_as_struct,
)
from tickhouse.llm.sparse_joins import sparse_join
from tickhouse.llm.words import TokenizedTexts, is_alphanumeric

K1, B = 1.2, 0.75
# Maximum words per indexed segment of an item. Passages are twice as long and overlap by half, so
# a copied segment is always fully contained in one passage.
SEGMENT_WORDS = 32
# The index is broadcast in shards of about this many words, roughly 30 MB each.
INDEX_SHARD_WORDS = 1_000_000
# A verbatim match of this many consecutive words is a leak, regardless of item length.
VERBATIM_WORDS = 13
# Rare words are long. Short phrases with fewer bytes than this, like "Yes? No", match by chance.
PHRASE_BYTES = 16

_FULL_SCORE = 1 << 20
_OVERLAP_NGRAM_SIZE = 3
# Non-ASCII spaces and punctuation: Latin-1, general, CJK and full-width.
_UNICODE_PUNCTUATION = (
    r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}"
    r"\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}\x{FF3B}-\x{FF40}\x{FF5B}-\x{FF65}]"
)
# Chinese and Japanese are written without spaces.
_CJK_PATTERN = r"[\p{Han}\p{Hiragana}\p{Katakana}]"


@dataclass(frozen=True)
class BenchmarkIndex:
    """A materialized row per item with its words and BM25 postings, in ``volumes`` shards."""

    items: DataFrame
    volumes: int
    min_words: int


def split_question_answer(benchmark: DataFrame) -> DataFrame:
    """Split each item's ``text`` into a ``question`` and an ``answer`` (the last sentence)."""
    prefix = F.regexp_extract(text_or_empty(), r"(?s)^(.*[.?!:])\s+\S", 1)
    question = F.coalesce(F.nullif(prefix, F.lit("")), text_or_empty())
    answer = F.substr(text_or_empty(), F.length(question) + 1)
    return benchmark.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def index_benchmark(
    benchmark: DataFrame, min_words: int = 7, volume_words: int = INDEX_SHARD_WORDS
) -> BenchmarkIndex:
    """Build the BM25 index of items with an ``item_id``, a ``question`` and an ``answer``.

    Words are case-insensitive alphanumeric sequences or single Chinese or Japanese characters, and
    null is treated as empty. Items with fewer than ``min_words`` words are matched as exact
    phrases, or dropped as prone to false positives if their words total under ``PHRASE_BYTES``
    bytes. Items are not deduplicated.
    """
    words = F.concat("question", "answer")
    num_bytes = (_word_bytes("question") + _word_bytes("answer")).alias("bytes")
    items = stored(
        benchmark.select(
            "item_id", _word_hashes("question"), _word_hashes("answer"), num_bytes
        )
        .withColumn("item_no", F.monotonically_increasing_id())
        .filter((F.size(words) >= max(min_words, 1)) | (F.col("bytes") >= PHRASE_BYTES))
        .drop("bytes"),
        "benchmark-items",
    )
    num_segments = F.ceil(F.size(words) / SEGMENT_WORDS)
    totals = items.agg(F.sum(F.size(words)), F.sum(num_segments)).first()
    total_words, total_segments = (total or 1 for total in totals)

    postings = (
        items.select(
            "item_no",
            (F.size(words) / num_segments).alias("length"),
            words.alias("words"),
        )
        .select("item_no", "length", F.posexplode("words").alias("place", "term"))
        .groupBy(
            "item_no", F.floor(F.col("place") / F.col("length")).alias("part"), "term"
        )
        .agg(F.count("*").alias("tf"), F.max("length").alias("length"))
    )
    tf, doc_freq = F.col("tf"), F.col("count")
    idf = F.log1p((total_segments - doc_freq + 0.5) / (doc_freq + 0.5))
    weight = (
        idf
        * tf
        * (K1 + 1)
        / (tf + K1 * (1 - B + B * F.col("length") * total_segments / total_words))
    )
    weighted_postings = (
        spread_join(postings, postings.groupBy("term").count(), "term")
        .withColumn("weight", weight)
        .groupBy("item_no")
        .agg(
            F.sort_array(F.collect_list(F.struct("part", "term", "weight"))).alias(
                "postings"
            )
        )
    )
    num_shards = math.ceil(total_words / volume_words)
    shard_id = F.pmod(F.xxhash64("item_no"), F.lit(num_shards))
    indexed_items = items.join(weighted_postings, "item_no").withColumn(
        "volume", shard_id
    )
    return BenchmarkIndex(
        stored(indexed_items, "benchmark-index"), num_shards, min_words
    )


def find_leaks(
    docs: DataFrame,
    index: BenchmarkIndex,
    min_score: float = 0.4,
    min_overlap: float = 0.5,
) -> DataFrame:
    """Return one row per (document, leaked benchmark item) pair.

    Each passage of each text is used as a query. It retrieves all segments for which its BM25 score
    is at least ``min_score`` times the segment's self-score. The item's trigrams are then matched
    against the context around those passages. An item is leaked if its question, its answer or both
    combined match on a fraction ``min_overlap`` of their words and at least the index's
    ``min_words``. It is also leaked if ``VERBATIM_WORDS`` consecutive words, or the whole item,
    appear verbatim.

    A passage whose context alone passes that test retrieves the item regardless of score, so
    ``min_score`` only controls which partial matches, far apart in a text, are counted together.

    Returns ``doc_id``, ``key`` (its :func:`document_key`), ``item_id``, ``score``,
    ``question_overlap`` and ``answer_overlap``. Texts are scanned once per index shard and never
    shuffled. Null and empty texts never match.
    """
    texts = on_all_cores(docs.select("doc_id", "text")).select(
        "doc_id", document_key().alias("key"), text_or_empty()
    )
    schema = (
        f"doc_id {dict(texts.dtypes)['doc_id']}, key string, "
        f"item_id {dict(index.items.dtypes)['item_id']}, "
        "score double, question_overlap double, answer_overlap double"
    )
    min_words = index.min_words

    def search_shard(shard_id: int) -> DataFrame:
        items = index.items.filter(F.col("volume") == shard_id).toArrow()
        broadcast_items = docs.sparkSession.sparkContext.broadcast(items)

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            searcher = _IndexShardSearcher(
                broadcast_items.value, min_score, min_overlap, min_words
            )
            for batch in batches:
                for chunk in pieces(batch["text"]):
                    yield from searcher.leaks(batch[chunk]).to_batches()

        return texts.mapInArrow(scan_partition, schema)

    return reduce(DataFrame.union, map(search_shard, range(index.volumes)))


def flag_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and each metric's maximum per input row.

    ``items`` is a sorted, comma-separated list of the distinct leaked item ids. Clean documents
    get zeros and an empty list.
    """
    metrics = ["score", "question_overlap", "answer_overlap"]
    leaks_by_doc = leaks.groupBy("key").agg(
        F.sort_array(F.collect_set("item_id")).alias("ids"),
        *(F.max(m).alias(m) for m in metrics),
    )
    keyed_docs = docs.select("doc_id", document_key().alias("key"))
    return spread_join(keyed_docs, stored(leaks_by_doc, "leaks"), "key", "left").select(
        "doc_id",
        F.isnotnull("ids").alias("contaminated"),
        F.coalesce(F.array_size("ids"), F.lit(0)).cast("long").alias("n_items"),
        F.concat_ws(",", F.col("ids").cast("array<string>")).alias("items"),
        *(F.coalesce(m, F.lit(0.0)).alias(m) for m in metrics),
    )


def remove_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return the uncontaminated rows of ``docs``, shuffling very few of them."""
    keyed_docs = docs.select(row_as_struct(docs), evaluate_once(key=document_key()))
    contaminated_keys = stored(leaks.select("key").distinct(), "leaks")
    return sparse_join(keyed_docs, contaminated_keys, "key", "left_anti").select(
        "row.*"
    )


class _BenchmarkItem:
    """An item's word hashes and the match thresholds at which it counts as leaked."""

    def __init__(
        self,
        question: np.ndarray,
        answer: np.ndarray,
        min_overlap: float,
        min_words: int,
    ):
        self.parts = (question, answer)
        self.words = np.concatenate([question, answer])
        self._needed = [
            max(min_words, min_overlap * len(words), 1)
            for words in (*self.parts, self.words)
        ]
        self._verbatim = min(VERBATIM_WORDS, len(self.words))
        # Any leak contains at least ``least_grams`` of the item's n-grams of ``gram_size`` words.
        # Parts shorter than an n-gram are assumed to match, unless they alone could be a leak.
        short_lengths = [
            len(part) if len(part) < _OVERLAP_NGRAM_SIZE else 0 for part in self.parts
        ]
        min_remaining = min(
            required - assumed
            for required, assumed in zip(
                self._needed, [*short_lengths, sum(short_lengths)]
            )
        )
        self.gram_size = (
            min(_OVERLAP_NGRAM_SIZE, len(self.words)) if min_remaining > 0 else 1
        )
        min_disjoint_ngrams = max(math.ceil(min_remaining / self.gram_size), 1)
        self.least_grams = min(min_disjoint_ngrams, self._verbatim - self.gram_size + 1)

    def is_leaked_by(self, text: np.ndarray) -> bool:
        matched = [_count_matched_words(part, text) for part in self.parts]
        if any(
            n >= required for n, required in zip([*matched, sum(matched)], self._needed)
        ):
            return True
        return np.isin(
            _ngram_hashes(self.words, self._verbatim),
            _ngram_hashes(text, self._verbatim),
        ).any()

    def overlaps(self, text: np.ndarray) -> list[float]:
        return [
            _count_matched_words(part, text) / max(len(part), 1) for part in self.parts
        ]

    def surroundings(
        self, text: np.ndarray, passage_starts: Iterable[int]
    ) -> np.ndarray:
        """Return the given passages of ``text``, with one item length of context on each side."""
        offsets = np.arange(-len(self.words), 2 * SEGMENT_WORDS + len(self.words))
        positions = distinct(
            np.concatenate([start + offsets for start in passage_starts])
        )
        return text[positions[(positions >= 0) & (positions < len(text))]]

    def leaking_passages(self, text: np.ndarray) -> Iterator[int]:
        """Yield the start of each passage of ``text`` whose context alone leaks the item."""
        size, length = self.gram_size, len(self.words)
        matches = np.flatnonzero(
            np.isin(_ngram_hashes(text, size), _ngram_hashes(self.words, size))
        )
        starts = np.arange(0, len(text), SEGMENT_WORDS)
        low, high = np.searchsorted(
            matches, [starts - length, starts + 2 * SEGMENT_WORDS + length]
        )
        for start in starts[low < high].tolist():
            if self.is_leaked_by(self.surroundings(text, [start])):
                yield start


class _IndexShardSearcher:
    """Searches one shard of the benchmark index within a task."""

    def __init__(
        self, items: pa.Table, min_score: float, min_overlap: float, min_words: int
    ):
        self._ids = items["item_id"]
        self._items = [
            _BenchmarkItem(
                *(part.values.to_numpy().view(np.uint64) for part in qa_pair),
                min_overlap,
                min_words,
            )
            for qa_pair in zip(items["question"], items["answer"])
        ]
        self._threshold = max(math.floor(min_score * _FULL_SCORE), 1)
        postings = items["postings"].combine_chunks()
        part, term, weight = (
            column.to_numpy() for column in postings.flatten().flatten()
        )
        item_idx = postings.value_parent_indices().to_numpy()
        segment_keys, segment_idx = np.unique(
            item_idx << 32 | part, return_inverse=True
        )
        self._item_of = segment_keys >> 32
        impacts = np.ceil(
            _FULL_SCORE * weight / np.bincount(segment_idx, weight)[segment_idx]
        )
        self._postings = term.view(np.uint64), segment_idx, impacts.astype(np.int64)
        self._posting_bounds = sizes_to_offsets(postings.value_lengths().to_numpy())
        self._index = BlockMaxIndex(*self._postings)
        ngram_sizes = {item.gram_size for item in self._items}
        self._gram_indexes = {size: self._index_grams(size) for size in ngram_sizes}

    def leaks(self, batch: pa.RecordBatch) -> pa.Table:
        words, matches = _tokenize(batch["text"]), []
        retrieved = self._retrieve(words)
        for text_no, item_no in self._suspects(words):
            item = self._items[item_no]
            hits = retrieved[text_no, item_no]
            text = words.hashes[words.bounds[text_no] : words.bounds[text_no + 1]]
            for start in item.leaking_passages(text):
                hits[start] = self._score(
                    item_no, text[start : start + 2 * SEGMENT_WORDS]
                )
            if not hits:
                continue
            # Hits in the same item-length window have nearly identical context.
            context = item.surroundings(text, _downsample_starts(hits, len(item.words)))
            if item.is_leaked_by(context):
                score = min(max(hits.values()) / _FULL_SCORE, 1.0)
                matches.append((text_no, item_no, score, *item.overlaps(context)))

        text_no, item, score, question_overlap, answer_overlap = (
            np.array(matches).reshape(-1, 5).T
        )
        contaminated_rows = batch.take(text_no.astype(np.int64))
        return pa.table(
            {
                "doc_id": contaminated_rows["doc_id"],
                "key": contaminated_rows["key"],
                "item_id": self._ids.take(item.astype(np.int64)),
                "score": score,
                "question_overlap": question_overlap,
                "answer_overlap": answer_overlap,
            }
        )

    def _retrieve(self, words: TokenizedTexts) -> dict[tuple[int, int], dict[int, int]]:
        """Return each matching passage's best score, keyed by (text, item), then passage start."""
        term_ids = self._index.term_numbers(words.hashes)
        positions = np.flatnonzero(term_ids >= 0)
        text_starts = words.bounds[words.text_no[positions]]
        aligned_starts = positions - (positions - text_starts) % SEGMENT_WORDS
        passage_starts = np.concatenate(
            [aligned_starts, np.maximum(aligned_starts - SEGMENT_WORDS, text_starts)]
        )
        hits = self._index.search(
            passage_starts, np.tile(term_ids[positions], 2), self._threshold
        )

        retrieved: dict[tuple[int, int], dict[int, int]] = defaultdict(dict)
        for start, segment, score in hits[np.argsort(hits[:, 2])].tolist():
            text_no = words.text_no[start]
            retrieved[text_no, self._item_of[segment]][
                start - words.bounds[text_no]
            ] = score
        return retrieved

    def _score(self, item_no: int, passage: np.ndarray) -> int:
        """Return the passage's highest BM25 score across the item's segments."""
        item_slice = slice(*self._posting_bounds[item_no : item_no + 2])
        term, segment, impact = (column[item_slice] for column in self._postings)
        return int(
            np.bincount(segment - segment[0], impact * np.isin(term, passage)).max()
        )

    def _index_grams(self, ngram_size: int) -> BlockMaxIndex:
        """Index item n-grams, weighted so that ``least_grams`` matches reach the full score."""
        postings = []
        for item_no, item in enumerate(self._items):
            if item.gram_size == ngram_size:
                ngrams, counts = np.unique(
                    _ngram_hashes(item.words, ngram_size), return_counts=True
                )
                impact = math.ceil(_FULL_SCORE / item.least_grams)
                postings.append(
                    (ngrams, np.full(len(ngrams), item_no), counts * impact)
                )
        return BlockMaxIndex(*map(np.concatenate, zip(*postings)))

    def _suspects(self, words: TokenizedTexts) -> Iterator[list[int]]:
        """Yield candidate (text, item) pairs sharing enough n-grams for a leak, at any position."""
        for size, index in self._gram_indexes.items():
            term_ids = index.term_numbers(_ngram_hashes(words.hashes, size))
            positions = np.flatnonzero(term_ids >= 0)
            hits = index.search(
                words.text_no[positions], term_ids[positions], _FULL_SCORE
            )
            yield from hits[:, :2].tolist()


def _downsample_starts(starts: dict[int, int], window_size: int) -> set[int]:
    """Keep the first and last of the ``starts`` in each window of ``window_size`` positions."""
    ordered = sorted(starts)
    bounds = [
        {start // window_size: start for start in order}.values()
        for order in (ordered, ordered[::-1])
    ]
    return {*bounds[0], *bounds[1]}


def _count_matched_words(part: np.ndarray, text: np.ndarray) -> int:
    """Count words of ``part`` covered by trigrams in ``text``. Shorter parts must match in full."""
    size = min(_OVERLAP_NGRAM_SIZE, len(part))
    if not 0 < size <= len(text):
        return 0
    starts = np.flatnonzero(
        np.isin(_ngram_hashes(part, size), _ngram_hashes(text, size))
    )
    return int(coverage_mask(starts, size, len(part)).sum())


def _ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each n-gram of ``size`` words."""
    num_ngrams = max(len(hashes) - size + 1, 0)
    shifted = (hashes[offset : offset + num_ngrams] for offset in range(size))
    return reduce(lambda acc, word_hash: acc * GOLDEN_GAMMA + word_hash, shifted)


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    lowercased = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
    spaced = pc.replace_substring_regex(lowercased, _CJK_PATTERN, r" \0 ")
    return TokenizedTexts(
        pc.replace_substring_regex(spaced, _UNICODE_PUNCTUATION, " "), is_alphanumeric
    )


def _word_hashes(column: str) -> Column:
    def hash_texts(texts: pa.Array) -> pa.Array:
        words = _tokenize(texts)
        return pa.ListArray.from_arrays(
            words.bounds.astype(np.int32), words.hashes.view(np.int64)
        )

    return apply_text_udf(hash_texts, "array<long>", column).alias(column)


def _word_bytes(column: str) -> Column:
    def count_word_bytes(texts: pa.Array) -> pa.Array:
        words = _tokenize(texts)
        return pa.array(words.per_text(words.ends - words.starts))

    return apply_text_udf(count_word_bytes, "long", column)
