"""Helpers for building small test corpora. All text is synthetic, some deliberately malformed."""

import re
from random import Random

from pyspark.sql import DataFrame, SparkSession

from tests.helpers import make_frame

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ONE",
    "two words",
    "no\u00a0break\u2003space\x1cor\x85line",
    "İstanbul STRASSE straße \u212aelvin",
    "😀 指数 é e\u0301 \0 nul\0",
    "a\r\na\r\n\n \n \na\nb",
    "x" * 9 + " " + "x" * 17 + " " + "x" * 5_000,
    "\ufeffmark #*$%&|<> 1 2 3",
]


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def random_text(random: Random, num_words: int, vocabulary: int = 5_000) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""

    def make_word() -> str:
        word_id = int(vocabulary ** random.random())
        return "".join(
            "bdfgklmnps"[int(digit)] + "aeiou"[word_id % 5] for digit in str(word_id)
        )

    return " ".join(
        make_word() + random.choice([""] * 10 + [",", "."]) for _ in range(num_words)
    )


def make_near_duplicate(random: Random, text: str, num_edits: int) -> str:
    """Return a near-duplicate of ``text`` with ``num_edits`` random word substitutions."""
    words = text.split()
    for _ in range(num_edits):
        words[random.randrange(len(words))] = f"edit{random.randrange(4)}"
    return " ".join(words)


def documents(
    spark: SparkSession, texts: list, ids=None, langs=None, sources=None
) -> DataFrame:
    """Build a documents DataFrame, with sequential IDs from 0 unless ``ids`` is given."""
    columns = (
        range(len(texts)) if ids is None else ids,
        texts,
        langs or ["en"] * len(texts),
        sources or ["web"] * len(texts),
        [None if text is None else len(text) for text in texts],
    )
    return make_frame(spark, DOCUMENTS_SCHEMA, list(zip(*columns)))


def collect_sorted_by_id(df: DataFrame, key: str = "doc_id") -> list[dict]:
    """Collect the rows as dictionaries sorted by ``key``, which must be unique and non-null."""
    return sorted(df.toArrow().to_pylist(), key=lambda row: row[key])
