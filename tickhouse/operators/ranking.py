"""Ranking and lag operations that avoid sorting a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickhouse.functions.columns import ColumnOrName
from tickhouse.session import materialize
from tickhouse.sizing import fits_broadcast


def largest_first(measure: str, *tie_breakers: str) -> list[ColumnOrName]:
    """Order by ``measure`` descending, then by ``tie_breakers`` ascending, nulls always last."""
    return [F.desc_nulls_last(measure), *map(F.asc_nulls_last, tie_breakers)]


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit before the shuffle too (``WindowGroupLimit``), so a group's task gets
    at most ``n`` rows from each input partition, however large the group is.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def top_n_overall(
    df: DataFrame, order: Sequence[ColumnOrName], n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows with ``rank_col`` prepended. Only those are ranked in one task."""
    row_number = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(n).select(row_number.alias(rank_col), "*")


def add_global_rank(
    df: DataFrame, order: Sequence[ColumnOrName], rank_col: str
) -> DataFrame:
    """Prepend ``rank_col`` with each row's global row number in ``order``.

    Each range partition numbers its own rows, offset by the row count of the preceding partitions.
    """
    sorted_df = _range_partition_and_sort(df, order)
    stats = sorted_df.groupBy("_slice").agg(
        F.count("*").alias("size"), F.max("_place").alias("last")
    )
    cumulative_count = F.sum("size").over(Window.orderBy("_slice"))
    offsets = stats.select(
        "_slice", (cumulative_count - F.col("last")).alias("_offset")
    )
    rank = (F.col("_place") + F.col("_offset")).cast("int")
    return sorted_df.join(F.broadcast(offsets), "_slice").select(
        rank.alias(rank_col), *df.columns
    )


def with_previous_value(
    df: DataFrame, key: str, order: Sequence[ColumnOrName], value_col: str, lag_col: str
) -> DataFrame:
    """Add the previous ``value_col`` per ``key``, like ``lag``. Both columns must be non-null.

    Unless the input is small, it is range-partitioned so that a hot key spans many partitions.
    The lag is computed per partition, and each first row uses the previous partition's last value
    if the key matches.
    """
    if fits_broadcast(df):
        return df.withColumn(
            lag_col, F.lag(value_col).over(Window.partitionBy(key).orderBy(*order))
        )

    sorted_df = _range_partition_and_sort(df, [key, *order])
    last_rows = sorted_df.groupBy("_slice").agg(
        F.max_by(key, "_place").alias(key),
        F.max_by(value_col, "_place").alias("_carried"),
    )
    boundary_rows = last_rows.withColumn(
        "_slice", F.lead("_slice").over(Window.orderBy("_slice"))
    )
    partition_lag = F.lag(value_col).over(
        Window.partitionBy("_slice", key).orderBy("_place")
    )
    return sorted_df.join(F.broadcast(boundary_rows), ["_slice", key], "left").select(
        *df.columns, F.coalesce(partition_lag, "_carried").alias(lag_col)
    )


def _range_partition_and_sort(
    df: DataFrame, order: Sequence[ColumnOrName]
) -> DataFrame:
    """Sort globally, adding a partition ID (``_slice``) and sequential IDs within it (``_place``).

    There is one ``_slice`` per shuffle partition, so a table with a row for each is safe to broadcast.
    The result is materialized because Spark resamples the range boundaries on every evaluation.
    """
    id_columns = {
        "_slice": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    return materialize(df.orderBy(*order).withColumns(id_columns), "sorted-slices")
