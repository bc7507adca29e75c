"""Joins and aggregations that adapt to input size and key skew."""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickhouse.functions.columns import quoted
from tickhouse.sizing import (
    fits_broadcast,
    coalesce_large_input,
    get_shuffle_partitions,
)

# A key with fewer rows than this fits in one task, regardless of its share of the data.
MIN_HOT_ROWS = 10_000
# Above that minimum, a key is hot if it exceeds this fraction of an average task's rows.
HOT_SHARE_OF_TASK = 0.25
# Keys are counted in hash buckets. With enough buckets, few other keys collide with a hot key.
BUCKETS_PER_TASK, MIN_BUCKETS = 16, 1_024
# Maximum Bloom filter size in 64-bit words: 32 MiB, enough for about 20 million keys.
MAX_FILTER_WORDS = 1 << 22


def prefilter_by_key(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose non-null ``key`` occurs in ``keys_df``, allowing rare false positives.

    ``df`` is filtered without a shuffle at any size: by a semi join if Spark can broadcast the
    keys, and otherwise by the Bloom filter from :func:`build_key_prefilter`.
    """
    if fits_broadcast(keys_df.select(key)):
        return df.join(keys_df.select(key), key, "left_semi").select(
            *map(quoted, df.columns)
        )
    return df.filter(build_key_prefilter(keys_df, key))


def build_key_prefilter(keys_df: DataFrame, *keys: str) -> Column:
    """Build a Bloom filter predicate that matches every row whose ``keys`` occur in ``keys_df``.

    When a batch is matched against a large table, this prunes the table at scan time, so the next
    join or aggregation shuffles roughly the size of the batch. Each key sets four bits of one word.
    The false positive rate is about 1 in 10,000 and rises gradually once the filter reaches its
    maximum size. Matching is null-safe, and the keys must have the same types in both tables.
    """
    hash_sql = f"xxhash64({', '.join(map(quoted, keys))})"
    word_hash = F.expr(f"shiftrightunsigned({hash_sql}, 24)")
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(({hash_sql} >> {6 * i}) & 63))" for i in range(4)
        )
    )

    word_masks = (
        keys_df.groupBy(word_hash % MAX_FILTER_WORDS).agg(F.bit_or(bitmask)).toArrow()
    )
    words = np.zeros(
        min(2 << word_masks.num_rows.bit_length(), MAX_FILTER_WORDS), np.int64
    )
    np.bitwise_or.at(
        words, word_masks[0].to_numpy() % len(words), word_masks[1].to_numpy()
    )
    filter_table = pa.table({"words": pa.ListArray.from_arrays([0, len(words)], words)})
    word = keys_df.sparkSession.createDataFrame(filter_table).scalar()[
        (word_hash % len(words)).cast("int")
    ]
    return F.bitwise_not(word).bitwiseAND(bitmask) == 0


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    min_hot_rows: int = MIN_HOT_ROWS,
) -> DataFrame:
    """Run ``facts.join(lookup, keys, how)``, salting the hot keys of ``facts`` to avoid skew.

    Salting is skipped if Spark can broadcast one side. Otherwise the fact rows of hot keys are
    distributed over several salts, and only the corresponding lookup rows are replicated.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the repeated lookup rows")
    keys = list(keys)
    if facts.select(keys).dtypes != lookup.select(keys).dtypes:
        raise TypeError(f"{keys} must have the same types on both sides, to hash alike")
    can_broadcast = fits_broadcast(lookup) or (how == "inner" and fits_broadcast(facts))
    salt_count = (
        None if can_broadcast else estimate_salt_counts(facts, keys, min_hot_rows)
    )
    if salt_count is None:
        return facts.join(lookup, keys, how)

    salt_values = F.explode(F.sequence(F.lit(0), salt_count - 1))
    return (
        _add_salt(facts, salt_count)
        .join(lookup.withColumn("_salt", salt_values), [*keys, "_salt"], how)
        .drop("_salt")
    )


def repartition_with_salt(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys``, salting hot keys to spread them over several partitions."""
    salt_count = estimate_salt_counts(df, keys)
    if salt_count is None:
        return df.hint("rebalance", *keys)
    return _add_salt(df, salt_count).hint("rebalance", *keys, "_salt").drop("_salt")


def aggregate_with_distinct_counts(
    df: DataFrame,
    keys: Sequence[str],
    distinct_columns: Mapping[str, str],
    aggregates: Sequence[Column],
    salt_count: Column | None,
) -> DataFrame:
    """Compute ``aggregates`` and a distinct count for each of ``distinct_columns``, per group.

    For multiple distinct counts, Spark copies each row once per count and shuffles the copies twice.
    That spreads a hot group, but is wasteful for the small groups of a high-cardinality key, which
    are shuffled once and dense-ranked instead. ``salt_count`` identifies the hot groups; it is the
    result of :func:`estimate_salt_counts` for some or all of the ``keys``.
    """

    def distinct_rank(column: str) -> Column:
        window = Window.partitionBy(*keys).orderBy(F.asc_nulls_last(column))
        return F.when(F.isnotnull(column), F.dense_rank().over(window)).otherwise(0)

    small_groups = (
        (df if salt_count is None else df.filter(salt_count == 1))
        .withColumns(
            {name: distinct_rank(column) for name, column in distinct_columns.items()}
        )
        .groupBy(*keys)
        .agg(
            *(F.max(name).cast("bigint").alias(name) for name in distinct_columns),
            *aggregates,
        )
    )
    if salt_count is None:
        return small_groups
    counts = [
        F.count_distinct(column).alias(name)
        for name, column in distinct_columns.items()
    ]
    return small_groups.unionByName(
        df.filter(salt_count > 1).groupBy(*keys).agg(*counts, *aggregates)
    )


def estimate_salt_counts(
    df: DataFrame, keys: Sequence[str], min_hot_rows: int = MIN_HOT_ROWS
) -> Column | None:
    """Return the number of salts needed for each row's key, or None if no key is hot.

    Rows are counted per hash bucket in one pass. A bucket's count is an upper bound for each of its
    keys, so no hot key is missed, and the number of buckets scales with the cluster, not the data.
    """
    # Duplicates compress well, so it is only safe to skip the check for a tiny input.
    if fits_broadcast(df, times=10):
        return None
    num_partitions = get_shuffle_partitions(df)
    bucket = F.pmod(
        F.xxhash64(*keys), F.lit(max(MIN_BUCKETS, BUCKETS_PER_TASK * num_partitions))
    )
    bucket_sizes = dict(coalesce_large_input(df).groupBy(bucket).count().collect())
    threshold = max(
        min_hot_rows, HOT_SHARE_OF_TASK * sum(bucket_sizes.values()) / num_partitions
    )

    # Round up to powers of two to keep the number of branches small, however many buckets are hot.
    buckets_by_salt_count = defaultdict(list)
    for bucket_id, size in bucket_sizes.items():
        if size > threshold:
            buckets_by_salt_count[2 ** math.ceil(math.log2(size / threshold))].append(
                bucket_id
            )
    branches = [
        F.when(bucket.isin(ids), count) for count, ids in buckets_by_salt_count.items()
    ]
    return F.coalesce(*branches, F.lit(1)) if branches else None


def _add_salt(df: DataFrame, salt_count: Column) -> DataFrame:
    # Salt by row position so that duplicate rows are spread out too. Sort first so that a retried
    # task assigns the same salts.
    hashable = [
        quoted(f.name) for f in df.schema if "map<" not in f.dataType.simpleString()
    ]
    salt = F.pmod(F.hash(F.monotonically_increasing_id()), salt_count)
    return df.sortWithinPartitions(F.xxhash64(*hashable)).withColumn("_salt", salt)
