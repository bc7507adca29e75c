"""Quality rules based on repetition within a document.

The metrics and thresholds follow Rae et al., "Scaling Language Models" (2021), table A1.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickhouse.functions.columns import all_of
from tickhouse.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    coverage_mask,
    mix64,
    share,
)
from tickhouse.llm.documents import apply_text_udf, on_all_cores
from tickhouse.llm.words import TokenizedTexts

SYMBOLS = b"#*$%&|<>"
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
LIMITS = {
    "dup_line_share": 0.30,
    "dup_line_char_share": 0.20,
    "top_2gram_char_share": 0.20,
    "top_3gram_char_share": 0.18,
    "top_4gram_char_share": 0.16,
    "dup_5gram_char_share": 0.15,
    "dup_6gram_char_share": 0.14,
    "dup_7gram_char_share": 0.13,
    "dup_8gram_char_share": 0.12,
    "dup_9gram_char_share": 0.11,
    "dup_10gram_char_share": 0.10,
}


def apply_repetition_rules(
    docs: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    limits: Mapping[str, float] = LIMITS,
) -> DataFrame:
    """Compute each document's repetition metrics and flag whether to keep it, without a shuffle.

    Words are split on ASCII whitespace and lines on line feeds. Returns ``doc_id`` and:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (count of ``SYMBOLS``);
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by a repeated trigram, including its first occurrence;
    - ``base_failed``: fewer than ``min_words`` words, or over ``max_repeat_percent`` are repeated;
    - ``kept``: not ``base_failed``, and no ratio exceeds its threshold in ``limits``;
    - the ratios named in ``LIMITS``. Character ratios are fractions of ``word_chars``: ``top_``
      covers all occurrences of the most frequent repeated n-gram (the longest in a tie), and
      ``dup_`` covers lines or n-grams that occurred earlier.

    Null or blank texts get all-zero metrics and are not kept. Duplicate rows are evaluated
    independently.
    """
    fields = [f"{name} long" for name in COUNT_COLUMNS] + [
        f"{name} double" for name in LIMITS
    ]

    def compute_metrics(texts: pa.Array) -> pa.Array:
        metrics = compute_repetition_metrics(TokenizedTexts(texts))
        names = [*COUNT_COLUMNS, *LIMITS]
        return pa.StructArray.from_arrays(
            [pa.array(metrics[name]) for name in names], names
        )

    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    base_failed = (n_words < min_words) | (
        100 * n_repeat_words > max_repeat_percent * n_words
    )
    passes_rules = ~base_failed & all_of(
        F.col(name) <= limit for name, limit in limits.items()
    )
    return (
        on_all_cores(docs.select("doc_id", "text"))
        .select(
            "doc_id",
            apply_text_udf(compute_metrics, ", ".join(fields)).alias("measures"),
        )
        .select("doc_id", "measures.*")
        .select(
            "doc_id",
            *COUNT_COLUMNS,
            base_failed.alias("base_failed"),
            passes_rules.alias("kept"),
            *LIMITS,
        )
    )


def compute_repetition_metrics(words: TokenizedTexts) -> dict[str, np.ndarray]:
    """Compute the counts in ``COUNT_COLUMNS`` and the ratios named in ``LIMITS`` for each text."""
    continuation_offsets = np.flatnonzero(words.data & 0xC0 == 0x80)
    word_idx = np.searchsorted(words.starts, continuation_offsets, "right") - 1
    lengths = (
        words.ends - words.starts - np.bincount(word_idx, minlength=len(words.starts))
    )
    char_offsets = sizes_to_offsets(lengths)
    word_chars = words.per_text(lengths)

    n_lines, n_dup_lines, dup_line_chars = _duplicate_line_stats(words, char_offsets)
    metrics = {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": words.byte_counts()[:, list(SYMBOLS)].sum(axis=1),
        "n_dup_lines": n_dup_lines,
        "dup_line_share": share(n_dup_lines, n_lines),
        "dup_line_char_share": share(dup_line_chars, word_chars),
    }
    for n, starts, counts, is_first in _repeated_ngrams(words, longest=10):
        if n == 3:
            metrics["n_repeat_words"] = words.per_text(
                coverage_mask(starts, n, len(lengths))
            )
        if n <= 4:
            text_idx = words.text_no[starts]
            ngram_chars = char_offsets[starts + n] - char_offsets[starts]
            is_top = (
                counts == _max_per_text(counts, text_idx, len(word_chars))[text_idx]
            )
            top_chars = _max_per_text(
                is_top * counts * ngram_chars, text_idx, len(word_chars)
            )
            metrics[f"top_{n}gram_char_share"] = np.minimum(
                share(top_chars, word_chars), 1.0
            )
        else:
            is_dup = coverage_mask(starts[~is_first], n, len(lengths))
            metrics[f"dup_{n}gram_char_share"] = share(
                words.per_text(is_dup * lengths), word_chars
            )
    return metrics


def _repeated_ngrams(
    words: TokenizedTexts, longest: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Find the n-grams that repeat within a text, for each n from 2 to ``longest``.

    Yields n, start word indices, occurrence counts and a first-occurrence mask. A repeated n-gram
    must have a repeated prefix, so each step extends only the remaining candidates' rolling hashes.
    """
    starts = np.arange(len(words.hashes))
    hashes = words.hashes + mix64(words.text_no)
    remaining_words = words.bounds[words.text_no + 1] - starts
    for n in range(2, longest + 1):
        in_bounds = remaining_words[starts] >= n
        starts = starts[in_bounds]
        hashes = hashes[in_bounds] * GOLDEN_GAMMA + words.hashes[starts + n - 1]
        _, ngram_ids, counts = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        is_repeated = counts[ngram_ids] > 1
        starts = starts[is_repeated]
        hashes = hashes[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
        first_starts = np.full(len(counts), len(words.hashes))
        np.minimum.at(first_starts, ngram_ids, starts)
        yield n, starts, counts[ngram_ids], starts == first_starts[ngram_ids]


def _duplicate_line_stats(
    words: TokenizedTexts, char_offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Count each text's non-blank lines, duplicate lines and word characters in duplicate lines."""
    line_bounds = np.concatenate([[0], np.flatnonzero(words.data == 0x0A) + 1])
    line_chars = np.diff(char_offsets[np.searchsorted(words.starts, line_bounds)])
    non_blank = np.flatnonzero(line_chars)
    starts = line_bounds[non_blank]
    ends = line_bounds[non_blank + 1]
    text_idx = np.searchsorted(words.text_bounds, starts, "right") - 1

    is_dup = np.ones(len(non_blank), bool)
    is_dup[
        np.unique(words.hash_bytes(starts, ends) + mix64(text_idx), return_index=True)[
            1
        ]
    ] = False
    n_texts = len(words.counts)
    return (
        np.bincount(text_idx, minlength=n_texts),
        np.bincount(text_idx[is_dup], minlength=n_texts),
        np.bincount(text_idx, is_dup * line_chars[non_blank], n_texts),
    )


def _max_per_text(values: np.ndarray, text_idx: np.ndarray, n_texts: int) -> np.ndarray:
    max_values = np.zeros(n_texts, np.int64)
    np.maximum.at(max_values, text_idx, values)
    return max_values
