"""Tests for license signature rules, prefiltering and suppression against brute-force matching."""

import re
from random import Random

from hypothesis import Phase, find, settings
from hypothesis import strategies as st

from tests.helpers import physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_sorted_by_id,
    documents,
)
from tickhouse.llm import queries
from tickhouse.llm.license_rules import RULES, Rule
from tickhouse.llm.license_scan import scan_licenses

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Er kommt mit dem Zug.": [],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by", "cc-by-nc-sa-4.0"],
    "CC BY 3.0": ["cc-by", "cc-by-3.0"],
    "see creativecommons.org/licenses/by-nd/2.5/": ["cc-by-nd-2.5"],
    "Creative Commons Attribution-ShareAlike License": ["cc-by-sa"],
    "the GNU General Public License, version 3.": ["gpl", "gpl-3.0"],
    "GNU Affero General Public Licence version 3": ["agpl-3.0"],
    "GNU General Public License as published by the Free Software Foundation; either version 2 "
    "of the License, or (at your option) any later version.": [
        "gpl",
        "gpl-2.0-or-later",
    ],
    "SPDX-License-Identifier: LGPL-2.1-or-later": ["lgpl-2.1-or-later"],
    "Dual: BSD-3-Clause or MPL-2.0": ["bsd-3-clause", "mpl-2.0"],
    "This is not licensed under the GPL.": [],
    "© 2031 Nobody. TOUS DROITS RÉSERVÉS.": ["copyright", "reserved"],
}


def _tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def test_notices_get_their_most_specific_label(spark):
    actual = collect_sorted_by_id(scan_licenses(documents(spark, list(NOTICES))))
    assert dict(zip(NOTICES, (row["labels"] for row in actual))) == NOTICES
    assert [row["score"] for row in actual[:3]] == [0.5, 0.0, 0.75]


def test_base_phrase_positions_match_reference(spark, tmp_path):
    rng = Random(9)
    fragments = [
        *PHRASES,
        "CC",
        "by",
        "GENERAL",
        "public",
        "license",
        "RİGHTS",
        "é",
        "4.0",
        "nc",
    ]
    texts = [*EDGE_CASE_TEXTS, *NOTICES, "cc by " * 20_000]
    for _ in range(200):
        sampled = rng.choices(fragments, k=rng.randrange(14))
        texts.append(
            "".join(
                word + rng.choice([" ", " ", "-", "_\n", "", "—"]) for word in sampled
            )
        )
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))

    for text, row in zip(
        texts,
        collect_sorted_by_id(queries.license_notices(spark, str(tmp_path))),
        strict=True,
    ):
        words = _tokenize(text)
        matches = [
            (start, label)
            for start in range(len(words))
            for phrase, label in PHRASES.items()
            if words[start : start + len(phrase.split())] == phrase.split()
        ]
        starts = [start for start, _ in matches] or [None]
        labels = {label for _, label in matches}
        assert (row["n_words"], row["n_base"]) == (len(words), len(matches))
        assert (row["first_word"], row["last_word"]) == (starts[0], starts[-1])
        assert row["base_labels"] == ",".join(sorted(labels))
        assert labels <= set(row["labels"].split(","))


def test_suppression_matches_pairwise_reference(spark):
    rng = Random(10)
    phrases = [" ".join(rng.choices("ab", k=rng.randint(1, 5))) for _ in range(14)]
    rules = [
        Rule(str(n), p[0], p, rng.randint(1, 3))
        for n, p in enumerate(phrases + phrases[:3])
    ]
    texts = [" ".join(rng.choices("aabbc", k=rng.randrange(25))) for _ in range(100)]

    for text, row in zip(
        texts,
        collect_sorted_by_id(scan_licenses(documents(spark, texts), rules)),
        strict=True,
    ):
        matches = sorted(
            (match.start() // 2, (match.end() + 1) // 2, rule_index, rule.priority)
            for rule_index, rule in enumerate(rules)
            for match in re.finditer(rule.pattern, text)
        )

        def is_suppressed(start: int, end: int, rule_index: int, priority: int) -> bool:
            higher_priority_spans = [(s, e) for s, e, _, p in matches if p > priority]
            enclosing_spans = [
                (s, -e, n)
                for s, e, n, p in matches
                if p == priority and s <= start < end <= e
            ]
            is_overlapped = any(s < end and start < e for s, e in higher_priority_spans)
            return is_overlapped or min(enclosing_spans) < (start, -end, rule_index)

        detections = [
            (d["start"], d["end"], d["number"], d["suppressed"])
            for d in row["detections"]
        ]
        assert detections == [(*match[:3], is_suppressed(*match)) for match in matches]


def test_prefilter_accepts_matching_example_for_each_rule():
    fast_settings = settings(phases=[Phase.generate], database=None, derandomize=True)
    assert len(RULES) >= 300
    for rule in RULES:
        # Strip lookaheads: they constrain the text after a match, which a standalone example lacks.
        pattern = re.sub(r"\(\?[=!] .*?\(\?!\[\^ \]\)\)", "", rule.pattern)
        example = find(
            st.from_regex(pattern, fullmatch=True), bool, settings=fast_settings
        )
        assert rule.keyword in example.split(" "), rule


def test_large_table_plan_has_no_shuffle_or_python_udf(spark):
    large_df = spark.range(10**9).selectExpr("id AS doc_id", "string(id) AS text")
    assert not re.search(
        "Exchange|EvalPython|InArrow|InPandas", physical_plan(scan_licenses(large_df))
    )
