"""Tests for rank-order n-gram profiles: agreement with a reference and held-out accuracy."""

import zlib
from collections import Counter
from random import Random
from unicodedata import category

import pytest
from pyspark.sql import functions as F

from tests.helpers import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    random_text,
)
from tickhouse.llm import queries
from tickhouse.llm.language_id import identify_languages, learn_profiles


def _reference_ngram_ranks(
    texts: list[str | None], profile_size: int
) -> dict[str, int]:
    counts = Counter()
    for text in filter(lambda text: any(map(str.isalpha, text or "")), texts):
        letters = "".join(c.lower()[0] if category(c)[0] in "LM" else " " for c in text)
        for word, frequency in Counter(letters.split()).items():
            padded = f" {word} "
            ngrams = [
                padded[s : s + n] for n in (1, 2, 3) for s in range(len(padded) - n + 1)
            ]
            counts.update(
                {
                    ngram: frequency * ngrams.count(ngram)
                    for ngram in ngrams
                    if ngram != " "
                }
            )
    top_ngrams = sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[
        :profile_size
    ]
    return {ngram: rank for rank, ngram in enumerate(top_ngrams)}


def test_distances_match_reference(spark):
    rng, profile_size = Random(3), 25
    training_texts = {
        "aa": [random_text(rng, 60_000), "ba be"],
        "el": ["Καλημέρα κόσμε, καλή χρονιά", None],
        "hi": ["नमस्ते दुनिया"],
        "twin": ["नमस्ते दुनिया"],
    }
    langs, texts = zip(
        *((lang, text) for lang, samples in training_texts.items() for text in samples)
    )
    profiles = learn_profiles(
        documents(spark, [*texts, "zz"], langs=[*langs, None]), profile_size
    )
    expected_profiles = {
        lang: _reference_ngram_ranks(samples, profile_size)
        for lang, samples in training_texts.items()
    }

    input_texts = [
        *EDGE_CASE_TEXTS,
        *texts,
        "ΚΌΣΜΕ",
        "12 34 !",
        "\u0301",
        random_text(rng, 30),
    ]
    predictions = collect_sorted_by_id(
        identify_languages(documents(spark, input_texts), profiles, profile_size)
    )
    for text, row in zip(input_texts, predictions, strict=True):
        doc_ranks = _reference_ngram_ranks([text], profile_size)
        distance, lang = min(
            (
                sum(
                    abs(rank - lang_ranks[g]) if g in lang_ranks else profile_size
                    for g, rank in doc_ranks.items()
                ),
                lang,
            )
            for lang, lang_ranks in expected_profiles.items()
        )
        expected = (
            (lang, pytest.approx(1 - distance / profile_size / len(doc_ranks)))
            if doc_ranks
            else ("und", 0)
        )
        assert (row["lang_pred"], row["score"]) == expected


def test_language_is_undetermined_without_profiles(spark):
    docs = documents(spark, ["some words"], langs=[None])
    assert rows(identify_languages(docs, learn_profiles(docs))) == [(0, "und", 0.0)]


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs = queries.read_corpus_table(spark, sample_dir, "documents")
    predictions = rows(queries.language_id(spark, sample_dir))
    true_langs = dict(rows(docs, "doc_id", "lang"))
    held_out_ids = [
        doc_id for doc_id in true_langs if zlib.crc32(str(doc_id).encode()) % 5 == 0
    ]
    assert [
        doc_id for doc_id, is_held_out, *_ in predictions if is_held_out
    ] == held_out_ids
    is_correct = [
        true_langs[doc_id] == lang
        for doc_id, is_held_out, lang, _ in predictions
        if is_held_out
    ]
    assert sum(is_correct) / len(is_correct) >= 0.98

    relabelled = F.when(F.col("doc_id").isin(held_out_ids), "xx").otherwise(
        F.col("lang")
    )
    docs.withColumn("lang", relabelled).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert rows(queries.language_id(spark, str(tmp_path))) == predictions
