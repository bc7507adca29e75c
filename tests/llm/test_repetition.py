"""Tests for repetition metrics against a pure-Python reference."""

from collections import Counter
from random import Random

import pytest

from tests.helpers import physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    random_text,
    split_words,
)
from tickhouse.llm.repetition import LIMITS, apply_repetition_rules


def _reference_repetition_metrics(text: str | None) -> dict:
    words = split_words(text)
    word_chars = sum(map(len, words))
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    duplicate_lines = [
        line for line, count in Counter(lines).items() for _ in range(count - 1)
    ]
    metrics = {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(duplicate_lines),
        "dup_line_share": len(duplicate_lines) / max(len(lines), 1),
        "dup_line_char_share": len("".join(split_words(" ".join(duplicate_lines))))
        / max(word_chars, 1),
    }
    for n in range(2, 11):
        ngrams = [
            tuple(words[start : start + n]) for start in range(len(words) - n + 1)
        ]
        ngram_counts = Counter(ngrams)
        first_offsets = {
            ngram: start for start, ngram in reversed([*enumerate(ngrams)])
        }
        if n == 3:
            repeated_starts = [
                start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
            ]
            metrics["n_repeat_words"] = len(
                {start + k for start in repeated_starts for k in range(n)}
            )
        if n <= 4:
            count, ngram_chars = max(
                ((c, len("".join(g))) for g, c in ngram_counts.items() if c > 1),
                default=(0, 0),
            )
            metrics[f"top_{n}gram_char_share"] = min(
                count * ngram_chars / max(word_chars, 1), 1
            )
        else:
            duplicate_offsets = {
                s + k
                for s, ngram in enumerate(ngrams)
                if first_offsets[ngram] < s
                for k in range(n)
            }
            metrics[f"dup_{n}gram_char_share"] = sum(
                len(words[w]) for w in duplicate_offsets
            ) / max(word_chars, 1)
    base_failed = len(words) < 50 or 100 * metrics["n_repeat_words"] > 50 * len(words)
    within_limits = all(metrics[name] <= limit for name, limit in LIMITS.items())
    return metrics | {
        "base_failed": base_failed,
        "kept": within_limits and not base_failed,
    }


def test_metrics_match_reference(spark):
    rng = Random(1)
    fragments = ["a", "bé", "😀", "#", "longer-than-eight", " ", " ", " ", "\n", "\r\n"]
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, random_text(rng, 40_000), "la " * 60]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(150)]
    for text, row in zip(
        texts,
        collect_sorted_by_id(apply_repetition_rules(documents(spark, texts))),
        strict=True,
    ):
        del row["doc_id"]
        assert row == pytest.approx(_reference_repetition_metrics(text))


def test_limits_reject_repetitive_text_that_passes_base_rules(spark):
    rng = Random(2)
    clean_text = random_text(rng, 200)
    repeated_line = random_text(rng, 12)
    texts = [
        clean_text,
        "\n".join([clean_text, *[repeated_line] * 8]),
        random_text(rng, 49),
        random_text(rng, 50),
    ]
    actual = collect_sorted_by_id(apply_repetition_rules(documents(spark, texts)))
    assert [row["base_failed"] for row in actual] == [False, False, True, False]
    assert [row["kept"] for row in actual] == [True, False, False, True]


def test_large_table_plan_has_no_shuffle(spark):
    large_df = spark.range(10**9).selectExpr("id AS doc_id", "string(id) AS text")
    assert "Exchange" not in physical_plan(apply_repetition_rules(large_df))
