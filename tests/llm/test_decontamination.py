"""Test retrieval against brute-force scoring, and leak detection. Benchmark items are synthetic."""

import math
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import make_frame, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    random_text,
)
from tickhouse.llm import decontamination, queries
from tickhouse.llm.block_max_wand import BlockMaxIndex

BENCHMARK_SCHEMA = "item_id long, question string, answer string"
QUESTION = "Which river did the fictional baker Orla Weiß cross to reach the northern salt market?"
ANSWER = "She crossed the Velmar at its shallow eastern ford"


@settings(deadline=None)
@given(
    st.dictionaries(
        st.tuples(st.integers(0, 7), st.integers(0, 30)), st.integers(1, 9)
    ),
    st.lists(st.lists(st.integers(0, 9), max_size=9), max_size=5),
    st.integers(1, 20),
)
def test_block_max_wand_matches_brute_force_scoring(postings, query_terms, threshold):
    columns = np.array(
        [(*key, impact) for key, impact in postings.items()], int
    ).reshape(-1, 3)
    index = BlockMaxIndex(*columns.T)
    pairs = [
        (query_id, term) for query_id, terms in enumerate(query_terms) for term in terms
    ]
    query_ids, terms = np.array(pairs, int).reshape(-1, 2).T
    term_ids = index.term_numbers(terms)
    hits = index.search(query_ids[term_ids >= 0], term_ids[term_ids >= 0], threshold)
    scores = [
        [query_id, entry, sum(postings.get((term, entry), 0) for term in set(terms))]
        for query_id, terms in enumerate(query_terms)
        for entry in range(31)
    ]
    assert sorted(hits.tolist()) == [row for row in scores if row[2] >= threshold]


def test_postings_have_bm25_weights(spark):
    texts = ["a a a b c d e f", "a b g h i j k l m n o p"]
    benchmark = make_frame(
        spark, BENCHMARK_SCHEMA, [(n, text, None) for n, text in enumerate(texts)]
    )
    items = collect_sorted_by_id(
        decontamination.index_benchmark(benchmark).items, "item_id"
    )
    doc_freq = Counter(word for text in texts for word in set(text.split()))
    for item, words in zip(items, map(str.split, texts), strict=True):
        expected = [
            math.log(1 + (2 - doc_freq[word] + 0.5) / (doc_freq[word] + 0.5))
            * (tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(words) / 10)))
            for word, tf in Counter(words).items()
        ]
        assert sorted(p["weight"] for p in item["postings"]) == pytest.approx(
            sorted(expected)
        )


@pytest.mark.parametrize(
    "volume_words", [10**6, 700], ids=["one volume", "several volumes"]
)
def test_detects_leaks_without_false_positives(spark, volume_words):
    random = Random(7)
    essay = random_text(random, 300)
    items = [
        (1, QUESTION, ANSWER),
        (1, QUESTION, ANSWER),
        (2, essay, None),
        (3, "Yes?", "No"),
    ]
    items += [
        (None, None, None),
        *((n, random_text(random, 30), random_text(random, 5)) for n in range(4, 40)),
    ]
    scrambled = " ".join(sorted(f"{QUESTION} {ANSWER}".split()))
    cases = {
        f"{QUESTION} {ANSWER}": ("1", 1.0, 1.0),
        f"“{QUESTION.upper()}” — {ANSWER.replace(' ', '!! ')}": ("1", 1.0, 1.0),
        f"{random_text(random, 100_000)} {QUESTION}": ("1", 1.0, 0.0),
        f"{QUESTION.replace('baker', 'cook')} Answer: {ANSWER}": ("1", 14 / 15, 1.0),
        f"{random_text(random, 11)} {essay}": ("2", 1.0, 0.0),
        **{
            f"{random_text(random, n)} {QUESTION} {random_text(random, 70)}": (
                "1",
                1.0,
                0.0,
            )
            for n in range(70)
        },
        **dict.fromkeys(
            [scrambled, "Yes? No", random_text(random, 5_000), *EDGE_CASE_TEXTS],
            ("", 0.0, 0.0),
        ),
    }
    docs = documents(spark, list(cases))
    index = decontamination.index_benchmark(
        make_frame(spark, BENCHMARK_SCHEMA, items), volume_words=volume_words
    )
    leaks = decontamination.find_leaks(docs, index)
    flagged = collect_sorted_by_id(decontamination.flag_contaminated(docs, leaks))
    actual = [
        (row["items"], row["question_overlap"], row["answer_overlap"])
        for row in flagged
    ]
    assert actual == list(cases.values())
    clean_ids = [(row["doc_id"],) for row in flagged if not row["contaminated"]]
    assert rows(decontamination.remove_contaminated(docs, leaks), "doc_id") == clean_ids


def test_keeps_clean_row_with_same_id_as_contaminated_row(spark):
    docs = documents(
        spark, [QUESTION, "clean", QUESTION, "clean"], ids=[1, 1, None, None]
    )
    index = decontamination.index_benchmark(
        make_frame(spark, BENCHMARK_SCHEMA, [(None, QUESTION, "")])
    )
    clean_df = decontamination.remove_contaminated(
        docs, decontamination.find_leaks(docs, index)
    )
    assert rows(clean_df, "doc_id", "text") == [(None, "clean"), (1, "clean")]


def test_split_uses_last_sentence_as_answer(spark):
    texts = [(0, "One. Two?\nThree."), (1, "Only 3.5 here. "), (2, None)]
    split_df = decontamination.split_question_answer(
        make_frame(spark, "item_id long, text string", texts)
    )
    assert rows(split_df) == [
        (0, "One. Two?", "\nThree."),
        (1, "Only 3.5 here. ", ""),
        (2, "", ""),
    ]


def test_flags_exactly_the_documents_containing_a_benchmark_item(spark, sample_dir):
    def read_texts(table_name: str, key: str) -> list[tuple]:
        return rows(
            queries.read_corpus_table(spark, sample_dir, table_name), key, "text"
        )

    items = read_texts("benchmark", "item_id")
    expected = [
        (
            doc_id,
            ",".join(str(n) for n, item in items if item.casefold() in text.casefold()),
        )
        for doc_id, text in read_texts("documents", "doc_id")
    ]
    assert any(item_ids for _, item_ids in expected)
    assert (
        rows(queries.benchmark_contamination(spark, sample_dir), "doc_id", "items")
        == expected
    )


def _find_leak_pairs(spark, items: list[tuple], texts: list[str]) -> list[tuple]:
    index = decontamination.index_benchmark(make_frame(spark, BENCHMARK_SCHEMA, items))
    return rows(
        decontamination.find_leaks(documents(spark, texts), index), "doc_id", "item_id"
    )


def _contains_half_of_item(
    doc_words: list[str], question: list[str], answer: list[str]
) -> bool:
    def count_matched_words(part: list[str]) -> int:
        n = min(3, len(part))
        doc_ngrams = {tuple(doc_words[i : i + n]) for i in range(len(doc_words))}
        starts = [
            i for i in range(len(part) - n + 1) if tuple(part[i : i + n]) in doc_ngrams
        ]
        return len({start + i for start in starts for i in range(n)})

    q_matches = count_matched_words(question)
    a_matches = count_matched_words(answer)
    overlaps = (
        (q_matches, question),
        (a_matches, answer),
        (q_matches + a_matches, question + answer),
    )
    return any(count >= max(7, len(words) / 2) for count, words in overlaps)


def test_low_weight_part_detection_matches_brute_force(spark):
    random = Random(15)
    qa_pairs = []
    for n in range(30):
        common_words = random.choices(
            [f"common{k}" for k in range(12)], k=random.randint(1, 12)
        )
        rare_words = [f"rare{n}x{k}" for k in range(random.randint(6, 20))]
        qa_pairs.append(
            (common_words, rare_words) if n % 2 else (rare_words, common_words)
        )
    quotes = [
        part[:size] for pair in qa_pairs for part in pair for size in (6, 7, 10, 20)
    ]
    texts = [
        ["filler"] * random.randrange(70) + quote + ["filler"] * 40 for quote in quotes
    ]
    expected = [
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, pair in enumerate(qa_pairs)
        if _contains_half_of_item(text, *pair)
    ]
    items = [(n, *map(" ".join, pair)) for n, pair in enumerate(qa_pairs)]
    actual = _find_leak_pairs(spark, items, [" ".join(text) for text in texts])
    assert len(actual) == len(expected) > 0
    assert actual == expected


def test_13_gram_overlap_is_a_leak_regardless_of_item_length(spark):
    words = [f"word{n}" for n in range(340)]
    quotes = [
        words[start : start + size] for size in (13, 12) for start in range(0, 327, 7)
    ]
    texts = [
        " ".join(["filler"] * n + quote + ["filler"] * 9)
        for n, quote in enumerate(quotes)
    ]
    actual = _find_leak_pairs(
        spark, [(1, " ".join(words[:300]), " ".join(words[300:]))], texts
    )
    assert actual == [(n, 1) for n, quote in enumerate(quotes) if len(quote) == 13]


def test_detects_cjk_and_short_items(spark):
    items = [
        (0, "虚构的面包师渡过了哪条河，才到达北方的盐市？", "维尔玛河"),
        (1, "架空のパン屋はどの川を渡りましたか", None),
        (2, "Who crossed the Velmar?", "Orla"),
        (3, "Quillfeather?", "Marwick"),
        (4, "Is it so?", "No"),
    ]
    texts = [
        "他问虚构的面包师渡过了哪条河,才到达北方的盐市呢",
        "さて架空のパン屋はどの川を渡りましたかと聞いた",
        "Quiz: who crossed the Velmar? Orla, of course.",
        "See Quillfeather, Marwick and others.",
        "Orla asked who crossed the Velmar. Marwick, Quillfeather. Is it so? No. 北方的面包师",
    ]
    assert _find_leak_pairs(spark, items, texts) == [(n, n) for n in range(4)]
