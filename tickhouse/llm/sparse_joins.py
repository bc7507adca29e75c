"""Bloom filter joins that avoid shuffling unmatched rows when few corpus rows match a lookup table.

The lookup keys are stored in a Bloom filter, which is itself a table of at most ``FILTER_WORDS``
64-bit words and can therefore always be broadcast. Each key sets four bits in one word. The false
positive rate is about 1 in 30 at eight million keys and rises gradually beyond that, which affects
performance but never correctness. Only built-in functions are used.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickhouse.llm.documents import spread_join
from tickhouse.sizing import fits_broadcast

FILTER_WORDS = 1 << 20


def bloom_prefilter(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` is in ``lookup``, plus false positives, without shuffling ``df``."""
    return df.join(*_bloom_filter(df, lookup, key), "left_semi")


def sparse_join(df: DataFrame, lookup: DataFrame, key: str, how: str) -> DataFrame:
    """Perform a ``left`` or ``left_anti`` join, shuffling only the candidate matches."""
    if how not in ("left", "left_anti"):
        raise ValueError(f"a {how} join does not keep the rows without a match")
    if fits_broadcast(lookup):
        return df.join(lookup, key, how)
    bloom_df, might_match = _bloom_filter(df, lookup, key)
    joined = spread_join(df.join(bloom_df, might_match, "left_semi"), lookup, key, how)
    return joined.unionByName(
        df.join(bloom_df, might_match, "left_anti"), allowMissingColumns=True
    )


def _bloom_filter(
    df: DataFrame, lookup: DataFrame, key: str
) -> tuple[DataFrame, Column]:
    """Build a Bloom filter of the ``lookup`` keys and the join condition for ``df`` to probe it."""
    # Cast to the probe side's key type, since equal keys of different types hash differently.
    key_hash = F.xxhash64(F.col(key).try_cast(df.schema[key].dataType))
    word_idx = F.shiftrightunsigned(key_hash, 24) % FILTER_WORDS
    shifts = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int") for i in range(4)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), shift) for shift in shifts
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)

    bloom_df = lookup.groupBy(word_idx.alias("_place")).agg(
        F.bit_or(mask).alias("_word")
    )
    all_bits_set = F.col("_word").bitwiseAND(mask) == mask
    return F.broadcast(bloom_df), (word_idx == F.col("_place")) & all_bits_set
