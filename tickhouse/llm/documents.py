"""Column expressions and helpers shared by all corpus operators."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tickhouse.functions.columns import quoted
from tickhouse.llm.arrays import split_by_cost
from tickhouse.operators.skew import salted_join
from tickhouse.session import apply_default_settings, materialize
from tickhouse.sizing import repartition_small_input

# Bytes of text that NumPy processes at a time. This bounds task memory and is CPU cache friendly.
CHUNK_BYTES = 1 << 19
# Per-row overhead counted towards size limits, in addition to the text.
ROW_BYTES = 256


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to a valid UTF-8 string, with null as empty, keeping its name."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit(""))).alias(
        column
    )


def is_held_out(num_folds: int = 5) -> Column:
    """Return whether a document is in the holdout fold, which must be excluded from training.

    The fold depends only on ``doc_id``. Documents with a null ``doc_id`` are held out.
    """
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == 0, F.lit(True)
    )


def document_key() -> Column:
    """Build a non-null join key that rows share only if they have the same ``doc_id`` and text."""
    return F.concat_ws(
        ":", F.col("doc_id").cast("string"), F.hex(F.xxhash64(text_or_empty()))
    )


def row_as_struct(df: DataFrame) -> Column:
    """Nest all columns in a ``row`` struct to avoid name collisions with an operator's columns."""
    return F.struct(*map(quoted, df.columns)).alias("row")


def on_all_cores(df: DataFrame) -> DataFrame:
    """Repartition an input that is too small for Spark to read on every core."""
    return repartition_small_input(df, bytes_per_core=4 << 20)


def spread_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join, salting even keys with only a few hundred rows, since each may be a whole document."""
    return salted_join(df, lookup_df, [key], how, min_hot_rows=100)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` to shared storage and let Spark clean up its shuffle files immediately."""
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with apply_default_settings(df.sparkSession, cleanup_conf):
        return materialize(df, label)


def pieces(texts: pa.Array) -> Iterator[slice]:
    """Slice non-null texts into chunks of about ``CHUNK_BYTES``, without splitting any text."""
    return split_by_cost(pc.binary_length(texts).to_numpy() + ROW_BYTES, CHUNK_BYTES)


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: DataType | str,
    column: str = "text",
) -> Column:
    """Apply ``func`` to a text column in chunks, as an Arrow UDF returning ``return_type``."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[chunk]) for chunk in pieces(texts)])

    return F.arrow_udf(process_batch, return_type)(text_or_empty(column))
