"""Tests for the Jaccard similarity join against a brute-force pairwise reference."""

from bisect import bisect_left
from collections import Counter
from itertools import combinations
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_same_rows, collect_stage_metrics, make_frame, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    make_near_duplicate,
    random_text,
    split_words,
)
from tickhouse.llm.components import connected_components
from tickhouse.llm.divide_skip import divide_skip
from tickhouse.llm.jaccard_join import jaccard_join


def _reference_jaccard_join(
    texts: list[str | None], shingle_size: int, threshold_percent: int
):
    """Return the shingle sets, the similarity of each linked pair, and the component IDs."""
    shingle_sets = []
    for words in (split_words(ascii_lower(text)) for text in texts):
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    links, component_ids = {}, list(range(len(shingle_sets)))
    for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2):
        overlap = len(set_a & set_b)
        if overlap and 100 * overlap >= threshold_percent * len(set_a | set_b):
            links[a, b] = overlap / len(set_a | set_b)
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = [low if label == high else label for label in component_ids]
    return shingle_sets, links, component_ids


def _overlapping_texts(rng: Random) -> list[str | None]:
    footer = random_text(rng, 30)
    original = random_text(rng, 90)
    chain = [random_text(rng, 120)]
    for _ in range(25):
        chain.append(make_near_duplicate(rng, chain[-1], 1))
    texts = [make_near_duplicate(rng, original, n % 4) for n in range(150)]
    texts += [f"{random_text(rng, n % 9)} {footer}" for n in range(50)]
    texts += [random_text(rng, rng.randrange(12), vocabulary=3) for _ in range(60)]
    texts += [*chain, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    rng.shuffle(texts)
    return texts


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 12), min_size=1), st.integers(1, 9)),
        max_size=12,
    ),
    st.integers(1, 40),
    st.sets(st.integers(0, 12)),
)
def test_divide_skip_matches_brute_force_counts(entries, threshold, excluded_ids):
    posting_lists = sorted(
        ((sorted(members), w) for members, w in entries), key=lambda e: -len(e[0])
    )
    candidate_ids = [n for n in range(13) if n not in excluded_ids]
    totals = Counter(
        member for members, weight in posting_lists for member in members * weight
    )
    actual = divide_skip(
        posting_lists,
        threshold,
        lambda n: [*candidate_ids, None][bisect_left(candidate_ids, n)],
    )
    assert list(actual) == [
        (n, totals[n]) for n in candidate_ids if totals[n] >= threshold
    ]


@pytest.mark.parametrize(
    "size, percent, slice_shingles, fan_out",
    [(4, 85, 8_000, 100), (5, 80, 10**6, 100), (1, 50, 20_000, 100), (4, 85, 10**6, 4)],
    ids=["sliced crowds", "whole crowds", "single words", "counted over hops"],
)
def test_components_and_links_match_pairwise_reference(
    spark, size, percent, slice_shingles, fan_out
):
    texts = _overlapping_texts(Random(size))
    shingle_sets, links, component_ids = _reference_jaccard_join(texts, size, percent)
    joined = jaccard_join(
        documents(spark, texts), size, percent, 20_000, slice_shingles, fan_out
    )
    assert rows(joined.components()) == [
        (n, len(s), component_ids[n]) for n, s in enumerate(shingle_sets)
    ]

    canonical_ids = [
        shingle_sets.index(shingles) if shingles else n
        for n, shingles in enumerate(shingle_sets)
    ]
    assert rows(joined.copies()) == list(enumerate(canonical_ids))
    canonical_links = [
        (*pair, j)
        for pair, j in links.items()
        if all(canonical_ids[n] == n for n in pair)
    ]
    assert_same_rows(rows(joined.links()), canonical_links)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark, as_if_large):
    def make_numbered_text(prefix: str, count: int) -> str:
        return " ".join(f"{prefix}{n}" for n in range(count))

    long_text = make_numbered_text("w", 50_000)
    texts = [
        make_numbered_text("a", 23),
        make_numbered_text("a", 20),
        make_numbered_text("b", 23),
        make_numbered_text("b", 19),
    ]
    texts += [
        long_text,
        f"{long_text} {make_numbered_text('x', 8_000)}",
        f"{long_text} {make_numbered_text('y', 9_000)}",
    ]
    actual = rows(jaccard_join(documents(spark, texts), 4, 85).components())
    assert [component_id for *_, component_id in actual] == [0, 0, 2, 3, 4, 4, 6]


def test_keeps_one_row_per_component_with_duplicate_and_null_ids(spark):
    records = [
        (7, "a b"),
        (7, "a b"),
        (None, "A B"),
        (7, "c"),
        (None, "d"),
        (None, "D"),
    ]
    records += [(8, ""), (9, None)]
    ids, texts = map(list, zip(*records))
    docs = documents(spark, texts, ids)
    joined = jaccard_join(docs)
    components = [
        (None, None),
        (None, None),
        (None, 7),
        (7, 7),
        (7, 7),
        (7, 7),
        (8, 8),
        (9, 9),
    ]
    assert rows(joined.components(), "doc_id", "component_id") == components
    deduplicated_rows = rows(
        joined.keep_first(docs).selectExpr("doc_id", "lower(text)")
    )
    assert deduplicated_rows == [(None, "d"), (7, "a b"), (7, "c"), (8, ""), (9, None)]


def test_retained_documents_are_not_shuffled(spark, as_if_large):
    rng = Random(9)
    texts = [random_text(rng, 20) for _ in range(100)]
    docs = documents(spark, [*texts, texts[0], texts[1]], [*range(101), 1])
    payload_expr = (
        "transform(sequence(1, 1000), n -> xxhash64(doc_id, n)) AS attachment"
    )
    deduplicated_df = jaccard_join(docs).keep_first(docs.selectExpr("*", payload_expr))
    stages = collect_stage_metrics(
        spark, lambda: deduplicated_df.write.save(format="noop", mode="append")
    )
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 10 * 8_000
    assert rows(deduplicated_df, "doc_id") == [(n,) for n in range(100)]


def test_long_chain_and_star_graph_each_form_one_component(spark):
    nodes = Random(6).sample(range(300), 300)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])]
    edges += [(999, leaf) for leaf in range(500, 999)]
    actual = rows(
        connected_components(make_frame(spark, "node long, root long", edges))
    )
    assert actual == [(n, 0) for n in range(1, 300)] + [
        (n, 500) for n in range(501, 1_000)
    ]
