"""Tests for PII detection against Python regexes and disclosure scores against hand calculations.

All addresses, numbers and names are synthetic.
"""

import hashlib
import math
import re
from random import Random

import pytest

from tests.helpers import make_frame, physical_plan, rows
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted_by_id, documents
from tickhouse.llm import pii, queries

CARD = "4111 1111-1111 1111"
REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_sum = sum(digits[0::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def _reference_matches(text: str | None) -> list[str]:
    matches = [
        (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
        for pattern_index, (kind, pattern) in enumerate(REFERENCE_PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if _is_valid(kind, match[0])
    ]
    return [span for *_, span in sorted(matches)]


@pytest.fixture
def no_scores(spark):
    return make_frame(spark, "term string, disclosure double", [])


def test_detected_identifiers_match_reference(spark, tmp_path):
    rng = Random(8)
    fragments = [
        CARD,
        "30569309025904",
        "a@b.c",
        "+1 (555) 010-9999",
        "10.0.0.255",
        "256",
        "0007",
    ]
    fragments += [*"@.+-_ \n1aé😀", ".", " ", "٣"]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c+d@e.f_g@h.i",
        f"+{CARD}",
        "+30569309025904",
        "1.2.3.4@5.6.7.8.9",
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(400)]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    for text, row in zip(
        texts,
        collect_sorted_by_id(queries.personal_data(spark, str(tmp_path))),
        strict=True,
    ):
        expected = _reference_matches(text)
        assert [
            s for s in row["spans"].split(",") if s.startswith(pii.KINDS)
        ] == expected, text
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        for kind in REFERENCE_PATTERNS:
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected)


def test_handles_very_long_words_numbers_and_email_lists(spark, no_scores):
    texts = [
        "a" * 300_000 + " 1",
        "1" * 300_000,
        "1 " * 100_000,
        "a@b" + ".c" * 100_000,
    ]
    texts += ["é a@b.c " * 30_000]
    redacted_df = pii.sanitise(
        pii.find_personal_data(documents(spark, texts), no_scores)
    )
    assert [row["text"] for row in collect_sorted_by_id(redacted_df)] == [
        *texts[:3],
        "[EMAIL]",
        "é [EMAIL] " * 30_000,
    ]


def test_fully_redacts_overlapping_identifiers(spark, no_scores):
    texts = [
        "😀 1.2.3.4@b.c\ufeff!",
        "+30569309025904 x",
        f"9.9.9.9 {CARD} {CARD}@x.y",
        None,
    ]
    redacted_rows = collect_sorted_by_id(
        pii.sanitise(pii.find_personal_data(documents(spark, texts), no_scores))
    )
    expected = ["😀 [EMAIL]\ufeff!", "[PHONE] x", "[IP][NUMBER][EMAIL]"]
    assert [row["text"] for row in redacted_rows] == [*expected, None]
    assert [row["n_chars"] for row in redacted_rows] == [*map(len, expected), None]


def test_redacts_adjacent_numeric_identifiers_and_preserves_other_numbers(
    spark, no_scores
):
    sensitive = [
        f"+1 (555) 010-9999 {suffix}"
        for suffix in (CARD, "4111111111111111", "10.20.30.40")
    ]
    sensitive += [f"{CARD} {CARD}", f"5555 {CARD} 12", "1 3056 930902 5904 77777"]
    non_sensitive = [
        "1990 1991 1992 1993 1994 1995",
        "4111 1111 1111 1112 12",
        "+1 23",
        "+" + "4" * 30,
    ]
    docs = documents(spark, [f"see {text} now" for text in sensitive + non_sensitive])
    redacted_texts = [
        row["text"]
        for row in collect_sorted_by_id(
            pii.sanitise(pii.find_personal_data(docs, no_scores))
        )
    ]
    assert redacted_texts == [
        f"see {text} now" for text in ["[NUMBER]"] * len(sensitive) + non_sensitive
    ]


def test_removes_or_generalises_terms_by_disclosure_score(spark, as_if_large):
    email = "ana@example.org"
    texts = [
        f"the Quillfeather of Marwick wrote {n} to {email}"
        for n in ("once", "twice", "often")
    ]
    texts += [f"{email.upper()}: the quillfeather left Marwick {'far ' * 30} distant"]
    texts += ["the Marwick harbour"] * 2 + ["the lone xylophone b@example.org"] * 4
    texts += ["the weather of today wrote to us"] * 90
    docs = documents(spark, texts)

    scores = pii.disclosure_scores(docs)
    entropy = math.log(100 / 4)
    assert dict(rows(scores)) == pytest.approx(
        {
            "quillfeather": 1,
            "marwick": math.log(4 / 6 * 25) / entropy,
            "the": 0,
            **dict.fromkeys(["of", "wrote", "to"], math.log(3 / 93 * 25) / entropy),
        }
    )
    docs = docs.union(documents(spark, ["Ask Quillfeather."], ids=[100]))
    detections_df = pii.find_personal_data(docs, scores)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", physical_plan(detections_df)
    )
    redacted_texts = [
        row["text"] for row in collect_sorted_by_id(pii.sanitise(detections_df))
    ]
    assert redacted_texts[0] == "the  of [NAME] wrote once to [EMAIL]"
    assert redacted_texts[4:7] == ["the Marwick harbour"] * 2 + [
        "the lone xylophone [EMAIL]"
    ]
    assert redacted_texts[10:] == [*texts[10:], "Ask ."]


def test_scores_names_regardless_of_distance_from_identifier(spark):
    def make_letter(index: int) -> str:
        near, far = ("Marwick", "") if index < 3 else ("", "Marwick")
        return f"Dear Quillfeather {far} {'and so on ' * 50} no{index} {near} ana@example.org"

    texts = [make_letter(n) for n in range(10)] + [make_letter(9)] * 5
    texts += [f"xylophone {'and so on ' * 50} b@example.org"] * 5 + [
        "dear and so on"
    ] * 80
    docs = documents(spark, texts)
    scores = pii.disclosure_scores(docs)
    scores_by_term = dict(rows(scores))
    assert (scores_by_term.get("quillfeather"), scores_by_term.get("marwick")) == (1, 1)
    assert scores_by_term["dear"] == pytest.approx(
        math.log(100 / 95) / math.log(100 / 15)
    )
    assert "xylophone" not in scores_by_term
    redacted_rows = collect_sorted_by_id(
        pii.sanitise(pii.find_personal_data(docs, scores))
    )
    assert not any(
        re.search("Quillfeather|Marwick", row["text"]) for row in redacted_rows
    )


def test_scores_every_name_in_republished_contact_directory(spark):
    directory = " ".join(f"name{n} user{n}@example.org" for n in range(3_000))
    texts = [f"issue{n} {directory}" for n in range(3)] + ["other"] * 7
    scores = pii.disclosure_scores(documents(spark, texts))
    assert dict(rows(scores)) == {f"name{n}": 1 for n in range(3_000)}
