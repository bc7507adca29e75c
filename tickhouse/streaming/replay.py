"""Replay historical data through an incremental job, for example during a backfill."""

import datetime as dt
import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tickhouse.session import new_scratch_path
from tickhouse.sizing import estimate_size_bytes
from tickhouse.sources.tables import get_max_batch_bytes, build_file_stream_reader

MIN_FILE_ROWS = 1_000


def deliveries(
    df: DataFrame,
    arrival_column: str,
    cutoff: dt.datetime | None = None,
    count: int = 2,
) -> list[DataFrame]:
    """Split ``df`` on ``arrival_column``, at ``cutoff`` if given or into ``count`` equal-width ranges.

    ``arrival_column`` must be a timestamp or integer column; nulls go in the last chunk. All
    filters are pushed down to the scan.
    """
    chunks = []
    for split_point in (
        _compute_split_points(df, arrival_column, count) if cutoff is None else [cutoff]
    ):
        is_before_split = F.col(arrival_column) < split_point
        chunks.append(df.filter(is_before_split))
        df = df.filter(~is_before_split | F.col(arrival_column).isNull())
    return [*chunks, df]


def replay(
    df: DataFrame,
    arrival_column: str,
    cutoff: dt.datetime | None = None,
    folder: str | None = None,
) -> Iterator[DataFrame]:
    """Append two :func:`deliveries` to ``folder``, yielding a stream over it after each append.

    ``folder`` defaults to a new scratch path. A large delivery is read in multiple batches, with no
    guarantee of arrival order.
    """
    return _append_and_stream(
        df,
        deliveries(df, arrival_column, cutoff),
        build_file_stream_reader(df.sparkSession),
        folder,
    )


def replay_in_order(df: DataFrame, arrival_column: str) -> Iterator[DataFrame]:
    """Replay ``df`` with batches in arrival order, sizing each delivery to be a single batch."""
    spark = df.sparkSession
    count = max(2, math.ceil(estimate_size_bytes(df) / get_max_batch_bytes(spark)))
    return _append_and_stream(
        df, deliveries(df, arrival_column, count=count), spark.readStream
    )


def _append_and_stream(
    df: DataFrame,
    chunks: list[DataFrame],
    reader: DataStreamReader,
    folder: str | None = None,
) -> Iterator[DataFrame]:
    spark = df.sparkSession
    folder = folder or new_scratch_path(spark, "replay")
    # Cap rows per file so that all cores can read even a small chunk, without needing a shuffle.
    num_files = len(chunks) * spark.sparkContext.defaultParallelism
    rows_per_file = max(MIN_FILE_ROWS, math.ceil(df.count() / num_files))
    for chunk in chunks:
        chunk.write.option("maxRecordsPerFile", rows_per_file).parquet(
            folder, mode="append"
        )
        yield reader.schema(df.schema).parquet(folder)


def _compute_split_points(
    df: DataFrame, arrival_column: str, count: int
) -> list[Column]:
    bound_exprs = (
        F.zeroifnull(agg_fn(arrival_column).cast("bigint")) for agg_fn in (F.min, F.max)
    )
    min_value, max_value = df.agg(*bound_exprs).first()
    split_points = (
        min_value + (max_value + 1 - min_value) * i // count for i in range(1, count)
    )
    return [
        F.lit(point).cast(df.schema[arrival_column].dataType) for point in split_points
    ]
