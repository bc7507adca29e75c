"""Size-based broadcast and partitioning helpers that do not trigger Spark jobs."""

from pyspark.sql import DataFrame


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` in bytes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame, times: int = 1) -> bool:
    """Whether ``df`` fits so many ``times`` into ``spark.sql.autoBroadcastJoinThreshold``."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return times * estimate_size_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def repartition_small_input(
    df: DataFrame, *unique_key: str, bytes_per_core: int = 32 << 20
) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    Large inputs already have enough splits and are not shuffled. If ``unique_key`` is given, rows
    are hash-partitioned by it, so later joins and aggregations on it can reuse the partitioning.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or estimate_size_bytes(df) > num_cores * bytes_per_core:
        return df
    return df.repartition(num_cores, *unique_key)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def coalesce_large_input(df: DataFrame) -> DataFrame:
    """Coalesce a very large input so each task reads many splits, without a shuffle.

    Each task emits a partial sketch or histogram that must be merged. Coalescing makes their
    number scale with cluster size rather than data volume.
    """
    return df.coalesce(
        max(get_shuffle_partitions(df), df.sparkSession.sparkContext.defaultParallelism)
    )
