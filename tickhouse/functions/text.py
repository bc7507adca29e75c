"""Text tokenization functions. A token is a maximal run of Unicode letters and numbers, lowercased."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickhouse.functions.columns import ColumnOrName

_WORD_PATTERN = r"[\p{L}\p{N}]++"
_SEPARATOR_PATTERN = r"[^\p{L}\p{N}]*+"
_ACCENT_FOLDING_MAP = {
    letter: plain
    for letter in map(chr, range(0xC0, 0x250))
    if letter.islower() and (plain := unicodedata.normalize("NFD", letter)[0]).isascii()
}


def words(text: ColumnOrName) -> Column:
    """Extract all tokens from the text, preserving order and original case."""
    return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)


def gaps(text: ColumnOrName) -> Column:
    """Return the separator before each token from :func:`words`, plus the trailing separator."""
    return F.split(text, _WORD_PATTERN)


def tokens(text: ColumnOrName) -> Column:
    """Extract lowercase tokens in order, without stemming, stop word removal or accent folding."""
    return F.transform(words(text), lambda word: F.lower(word))


def folded_tokens(text: ColumnOrName) -> Column:
    """Extract tokens with Latin accents removed and case folded (e.g. German sharp s becomes "ss")."""
    normalized_text = F.regexp_replace(
        F.lower(F.upper(F.lower(text))), r"[\x{300}-\x{36F}]+", ""
    )
    return words(
        F.translate(
            normalized_text,
            "".join(_ACCENT_FOLDING_MAP),
            "".join(_ACCENT_FOLDING_MAP.values()),
        )
    )


def passages(text: ColumnOrName, max_words: int) -> Column:
    """Split the entire text into consecutive passages of up to ``max_words`` words."""
    return F.regexp_extract_all(
        text,
        F.lit(
            rf"\G{_SEPARATOR_PATTERN}(?:{_WORD_PATTERN}{_SEPARATOR_PATTERN}){{1,{max_words}}}+"
        ),
        0,
    )
