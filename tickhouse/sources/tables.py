"""Batch and streaming readers for input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tickhouse.schemas import TABLE_SCHEMAS

BATCH_BYTES_PER_CORE = 256 << 20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of input table ``name``, either a Parquet file or a folder of them."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema to avoid inferring it from file footers."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an append-only input table as a stream."""
    # The streaming file source only accepts a single-file path if it is a glob pattern.
    return (
        build_file_stream_reader(spark)
        .schema(TABLE_SCHEMAS[name])
        .parquet(table_path(data_dir, f"{{{name}}}"))
    )


def build_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Build a file stream reader that processes a backlog in micro-batches sized to the cluster."""
    # By default, a stream ignores files more than a week older than the newest file it has seen.
    return spark.readStream.options(
        maxFileAge="36500d", maxBytesPerTrigger=get_max_batch_bytes(spark)
    )


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum input size of a micro-batch in bytes."""
    return BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def preview_rows(df: DataFrame, n: int = 10) -> DataFrame:
    """Return up to ``n`` arbitrary rows. The scan stops once the limit is reached."""
    return df.limit(n)
