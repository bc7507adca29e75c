"""Language identification using rank-order profiles of character n-grams.

Implements the method from Cavnar and Trenkle, "N-Gram-Based Text Categorization" (1994).
"""

import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickhouse.llm.arrays import expand_ranges, find_runs, share
from tickhouse.llm.documents import apply_text_udf, on_all_cores, pieces, text_or_empty
from tickhouse.operators.ranking import largest_first, top_n_per_group

UNDETERMINED = "und"
PROFILE_SIZE = 400

# An n-gram's code points are bit-packed into one 64-bit integer, which fits up to three.
_CODE_BITS = 21
_SPACE = 0x20
# Characters processed per chunk, to bound working memory on very long texts.
_CHUNK_SIZE = 1 << 18

NgramCounts = tuple[np.ndarray, np.ndarray]


def learn_profiles(docs: DataFrame, size: int = PROFILE_SIZE) -> DataFrame:
    """Compute the ``size`` most frequent n-grams per ``lang`` across all labelled documents.

    N-grams are one to three lowercase characters, with word separators normalised to a space.
    Returns ``lang``, ``gram`` and a 1-based ``rank``. Ties are broken by shorter n-gram, then by
    code point. Counts are pre-aggregated in each task, so a dominant language does not cause skew.
    """
    labelled = docs.where(F.isnotnull("lang")).select(
        F.col("lang").cast("string"), text_or_empty()
    )
    counts = (
        on_all_cores(labelled)
        .mapInArrow(_count_by_language, "lang string, gram long, count long")
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
    )
    ranked = top_n_per_group(
        counts, ["lang"], largest_first("count", "gram"), size, "rank"
    )
    return ranked.select("lang", "gram", "rank")


def identify_languages(
    docs: DataFrame, profiles: DataFrame, size: int = PROFILE_SIZE
) -> DataFrame:
    """Predict each document's language, returning ``doc_id``, ``lang_pred`` and ``score``.

    A document's ``size`` most frequent n-grams are ranked like a profile. Its distance to a
    language is the sum of absolute rank differences, with a penalty of ``size`` for each n-gram
    missing from the profile. The nearest language is chosen, with ties broken in code point order.
    ``score`` is 1 for an identical ranking and 0 if no n-grams are shared.

    Returns ``und`` with score 0 if the text is null or has no letters, or if there are no profiles.
    The broadcast model has at most ``size`` rows per language, regardless of corpus size.
    """
    table = (
        profiles.where(F.col("rank") <= size).select("lang", "gram", "rank").toArrow()
    )
    model = docs.sparkSession.sparkContext.broadcast(table.sort_by("gram"))
    prediction = apply_text_udf(
        lambda texts: _nearest_language(texts, model.value, size),
        "lang_pred string, score double",
    )
    return (
        on_all_cores(docs.select("doc_id", "text"))
        .select("doc_id", prediction.alias("nearest"))
        .select("doc_id", "nearest.*")
    )


def _nearest_language(texts: pa.Array, profiles: pa.Table, size: int) -> pa.Array:
    languages = sorted(profiles["lang"].unique().to_pylist()) or [UNDETERMINED]
    language_idx = pc.index_in(profiles["lang"], pa.array(languages)).to_numpy()
    profile_grams = profiles["gram"].to_numpy()
    profile_ranks = profiles["rank"].to_numpy()
    run_starts, run_lengths = find_runs(profile_grams)

    rankings = [
        _top_ngrams(_count_ngrams(codes), size) for codes in _to_code_points(texts)
    ]
    lengths = np.array([len(ranking) for ranking in rankings])
    text_idx, rank = expand_ranges(np.ones_like(lengths), lengths)
    gram_idx = pd.Index(profile_grams[run_starts]).get_indexer(np.concatenate(rankings))
    text_idx, rank, gram_idx = (
        column[gram_idx >= 0] for column in (text_idx, rank, gram_idx)
    )

    # Similarity is the maximum distance minus the actual one, so only shared n-grams contribute.
    match_idx, profile_idx = expand_ranges(run_starts[gram_idx], run_lengths[gram_idx])
    similarity = np.bincount(
        text_idx[match_idx] * len(languages) + language_idx[profile_idx],
        size - np.abs(rank[match_idx] - profile_ranks[profile_idx]),
        len(texts) * len(languages),
    ).reshape(len(texts), -1)
    labels = np.where(
        lengths > 0,
        np.array(languages, object)[similarity.argmax(axis=1)],
        UNDETERMINED,
    )
    scores = share(similarity.max(axis=1), lengths * size)
    return pa.StructArray.from_arrays(
        [pa.array(labels), pa.array(scores)], ["lang_pred", "score"]
    )


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            total = _merge_counts([])
            for chunk in pieces(texts):
                total = _merge_counts(
                    [
                        total,
                        _count_ngrams(np.concatenate(_to_code_points(texts[chunk]))),
                    ]
                )
            grams, counts = total
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(grams)),
                    "gram": grams,
                    "count": counts,
                }
            )


def _to_code_points(texts: pa.Array) -> list[np.ndarray]:
    """Convert texts to space-padded lowercase code points, with non-word characters as spaces."""
    padded = [f" {text} " for text in texts.to_pylist()]
    codes = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(np.int64)
    alphabet = np.flatnonzero(np.bincount(codes))
    normalised = np.full(alphabet[-1] + 1, _SPACE)
    is_letter = np.zeros(alphabet[-1] + 1, bool)
    for code in alphabet.tolist():
        category = unicodedata.category(chr(code))[0]
        if category in "LM":
            normalised[code], is_letter[code] = (
                ord(chr(code).lower()[0]),
                category == "L",
            )
    parts = np.split(codes, np.cumsum([len(text) for text in padded])[:-1])
    return [normalised[part if is_letter[part].any() else part[:0]] for part in parts]


def _count_ngrams(codes: np.ndarray) -> NgramCounts:
    """Return the sorted distinct n-grams of the space-padded words in ``codes``, with counts."""
    partial_counts = []
    for start in range(0, len(codes), _CHUNK_SIZE):
        unigrams = codes[start : start + _CHUNK_SIZE + 2]
        bigrams = unigrams[:-1] << _CODE_BITS | unigrams[1:]
        trigrams = bigrams[:-1] << _CODE_BITS | unigrams[2:]
        is_letter = unigrams != _SPACE
        # Each letter in the chunk emits its unigram, the bigram it ends and its centred trigram.
        starts = np.flatnonzero(is_letter[1:-1])
        word_ends = starts[~is_letter[starts + 2]]
        grams = np.concatenate(
            [
                unigrams[starts + 1],
                bigrams[starts],
                bigrams[word_ends + 1],
                trigrams[starts],
            ]
        )
        grams.sort()
        run_starts, counts = find_runs(grams)
        partial_counts.append((grams[run_starts], counts))
    return (
        partial_counts[0] if len(partial_counts) == 1 else _merge_counts(partial_counts)
    )


def _merge_counts(partial_counts: Iterable[NgramCounts]) -> NgramCounts:
    empty = np.zeros(0, np.int64)
    grams, counts = map(np.concatenate, zip((empty, empty), *partial_counts))
    grams, gram_idx = np.unique(grams, return_inverse=True)
    return grams, np.bincount(gram_idx, counts).astype(np.int64)


def _top_ngrams(ngram_counts: NgramCounts, size: int) -> np.ndarray:
    grams, counts = ngram_counts
    sort_keys = np.sort(np.arange(len(grams)) - counts * len(grams))[:size]
    return grams[sort_keys % max(len(grams), 1)]
