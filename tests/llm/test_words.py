"""Vectorized word tokenization and hashing."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import split_words
from tickhouse.llm.arrays import split_by_cost
from tickhouse.llm.words import TokenizedTexts, count_words

TEXTS = st.lists(st.text("ab\0é😀 \n\t\u00a0", max_size=40), min_size=1, max_size=6)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_ngram_hashes_match_iff_words_match(texts, size):
    # Use a slice, since real batches arrive as slices of larger arrays.
    batch = pa.array(["before", *texts])[1:]
    tokenized = TokenizedTexts(batch)
    expected_words = [split_words(text) for text in texts]
    assert (
        tokenized.counts.tolist()
        == count_words(batch).tolist()
        == list(map(len, expected_words))
    )

    ngrams = [
        tuple(words[n : n + size])
        for words in expected_words
        for n in range(len(words) - size + 1)
    ]
    hashes = tokenized.hash_words(tokenized.windows(size), size).tolist()
    assert len(hashes) == len(ngrams)
    assert len(set(zip(ngrams, hashes))) == len(set(ngrams)) == len(set(hashes))


def test_long_word_hash_depends_on_every_byte_and_position():
    variants = ["a" * position + "b" + "a" * (99 - position) for position in range(100)]
    assert len(set(TokenizedTexts(pa.array(variants)).hashes)) == 100


def test_split_by_cost_covers_all_items_and_splits_after_expensive_item():
    slices = split_by_cost(np.array([1, 1, 50, 1, 1, 1]), budget=10)
    assert [(part.start, part.stop) for part in slices] == [(0, 3), (3, 6)]
