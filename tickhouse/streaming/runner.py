"""Run streaming queries with the ``availableNow`` trigger, resuming from their checkpoints."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickhouse.session import CODEGEN_SETTINGS, apply_default_settings
from tickhouse.sources.files import list_names, read_json
from tickhouse.sources.stored_table import BatchId, StoredTable
from tickhouse.sources.warehouse import Warehouse

BatchHandler = Callable[[DataFrame, BatchId], None]

_SPARK_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"


class TableSink(NamedTuple):
    """A target table for routed stream rows, and the columns to write to it."""

    name: str
    columns: Sequence[str]
    comment: str


def stream_to_table(
    df: DataFrame, warehouse: Warehouse, name: str, comment: str
) -> DataFrame:
    """Append a stream's new rows exactly once to a table, creating it if needed, and return it."""
    spark = df.sparkSession
    checkpoint = warehouse.checkpoint(name)
    sink_log_files = list_names(spark, f"{warehouse.path(name)}/_spark_metadata")
    if sink_log_files and not list_names(spark, checkpoint):
        # Spark would treat the new query's first batches as already committed and skip them.
        raise ValueError(
            f"{name} was written by another stream; its checkpoint is missing"
        )
    identifier = warehouse.create_typed_table(name, df.schema, comment)
    _run_until_caught_up(
        df, checkpoint, lambda writer: writer.toTable(identifier, "parquet")
    )
    return warehouse.table_scan(name)


def split_stream(
    df: DataFrame,
    warehouse: Warehouse,
    condition: Column,
    pass_sink: TableSink,
    fail_sink: TableSink,
) -> list[DataFrame]:
    """Route each new row exactly once to one of two tables in a single pass, and return both."""
    schemas = {
        sink.name: df.select(*sink.columns).schema for sink in (pass_sink, fail_sink)
    }
    tables = {warehouse.stored(name): schema for name, schema in schemas.items()}

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        StoredTable.append_routed(
            batch_df, F.when(condition, 0).otherwise(1), tables, batch_id
        )

    for_each_batch(df, warehouse.checkpoint(pass_sink.name), append_batch)
    return [
        warehouse.publish_appended(sink.name, schemas[sink.name], sink.comment)
        for sink in (pass_sink, fail_sink)
    ]


def for_each_batch(
    df: DataFrame, checkpoint: str, handler: BatchHandler, output_mode: str = "append"
) -> None:
    """Call ``handler(batch_df, batch_id)`` on each new micro-batch, re-raising its exceptions.

    The last batch may be replayed after a failure, so ``handler`` must be idempotent.
    """
    errors: list[Exception] = []

    def run_handler(batch_df: DataFrame, batch_id: int) -> None:
        try:
            query_id = read_json(df.sparkSession, f"{checkpoint}/metadata")["id"]
            handler(batch_df, BatchId(batch_id, query_id))
        except Exception as error:
            errors.append(error)
            raise

    try:
        _run_until_caught_up(
            df,
            checkpoint,
            lambda w: w.foreachBatch(run_handler).start(outputMode=output_mode),
        )
    except StreamingQueryException:
        if not errors:
            raise
    if errors:
        raise errors[0]


def advance_state(batch_df: DataFrame) -> None:
    """Evaluate a replayed batch with a no-op write.

    Its output is already stored, but Spark commits state only when the batch is evaluated.
    """
    batch_df.write.save(format="noop", mode="append")


def _run_until_caught_up(
    df: DataFrame,
    checkpoint: str,
    start_query: Callable[[DataStreamWriter], StreamingQuery],
) -> None:
    writer = df.writeStream.option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    )
    with apply_default_settings(df.sparkSession, _build_stream_settings(checkpoint)):
        query = start_query(writer)
        try:
            query.awaitTermination()
        finally:
            query.stop()


def _build_stream_settings(checkpoint: str) -> dict[str, str]:
    settings = {
        **CODEGEN_SETTINGS,
        # Late rows are never dropped, so state never expires. RocksDB keeps it on disk, off the heap.
        "spark.sql.streaming.stateStore.providerClass": f"{_SPARK_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if checkpoint.startswith("file:"):
        # On a mounted file system, the default manager may spawn several processes per rename.
        manager_class = f"{_SPARK_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
        settings["spark.sql.streaming.checkpointFileManagerClass"] = manager_class
    return settings
