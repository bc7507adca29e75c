"""Streaming jobs that copy, validate and deduplicate trading events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickhouse.operators.events import EVENT_RULES
from tickhouse.operators.quality import Rule, broken_rules
from tickhouse.sources.stored_table import BatchId, StoredTable
from tickhouse.sources.warehouse import Warehouse
from tickhouse.streaming.runner import (
    BatchHandler,
    TableSink,
    advance_state,
    for_each_batch,
    split_stream,
    stream_to_table,
)


def stream_table_copy(
    warehouse: Warehouse, source: str, target: str, run_no: int | None = None
) -> DataFrame:
    """Copy the rows appended to ``source`` since the last run, and return the ``target`` table.

    If ``run_no`` is given, it is added as a column to each row. The source must be append-only.
    """
    stream_df = warehouse.spark.readStream.table(warehouse.identifier(source))
    if run_no is not None:
        stream_df = stream_df.withColumn("run_no", F.lit(run_no))
    return stream_to_table(
        stream_df, warehouse, target, f"Every row appended to {source}."
    )


def validate_events(
    events: DataFrame, warehouse: Warehouse, rules: Sequence[Rule] = EVENT_RULES
) -> DataFrame:
    """Write valid events to ``valid_events`` and quarantine the rest with their rule violations.

    Returns the quarantine table.
    """
    validated_df = events.withColumn("broken_rules", broken_rules(rules))
    _, quarantine_df = split_stream(
        validated_df,
        warehouse,
        F.col("broken_rules").isNull(),
        TableSink("valid_events", events.columns, "Events that meet every rule."),
        TableSink(
            "quarantined_events", validated_df.columns, "Events that break a rule."
        ),
    )
    return quarantine_df


def deduplicate_events(
    events: DataFrame, warehouse: Warehouse, name: str = "unique_events"
) -> DataFrame:
    """Deduplicate an event stream into a table, regardless of how late the duplicates arrive.

    Events must arrive in ``committed_at`` order across batches.
    """
    table = warehouse.stored(name)
    append_deduplicated_events(events, table, warehouse.checkpoint(name))
    return table.read_or_empty(events.schema)


def append_deduplicated_events(
    events: DataFrame,
    table: StoredTable,
    checkpoint: str,
    then: BatchHandler | None = None,
) -> None:
    """Append the first delivery of each event to ``table``, and pass the new rows to ``then``.

    The state store counts deliveries per event ID, and an event is new if all of them are in the
    current batch. Each batch therefore reads only the state for its own IDs. ``dropDuplicates``
    would keep an arbitrary row rather than the earliest, and shuffle all duplicates to one task.
    """
    delivery_counts = events.groupBy("event_id").agg(F.count("*").alias("deliveries"))
    event_rows = events.select("event_id", F.struct(*events.columns).alias("row"))
    sort_key = F.when(F.isnotnull("row"), F.struct("row.committed_at"))

    def append_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        if table.is_replay(batch_id):
            advance_state(batch_df)
        deduplicated_df = batch_df.groupBy("event_id").agg(
            F.min_by("row", sort_key).alias("first"),
            (F.count("row") == F.max("deliveries")).alias("is_new"),
        )
        table.append(deduplicated_df.filter("is_new").select("first.*"), batch_id)
        if then:
            then(table.appended_by(batch_id), batch_id)

    stream_df = event_rows.unionByName(delivery_counts, allowMissingColumns=True)
    for_each_batch(stream_df, checkpoint, append_batch, output_mode="update")
