"""Streaming ingestion of JSON messages into typed tables, with dead-letter tables for rejects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickhouse.operators import messages as decoding
from tickhouse.sources.warehouse import COMMIT_VERSION, Warehouse
from tickhouse.streaming.runner import TableSink, split_stream

EVENTS = "trading_events"
PROCESSED_EVENTS = "processed_events"
DEVICE_READINGS = "device_readings"

_PROCESSED_COMMENT = f"Every row appended to {EVENTS}."


def ingest_events(
    messages: DataFrame, location: str, prefix: str = "", schema: str | None = None
) -> DataFrame:
    """Append new, valid event records to the event table, then copy them to the processed table.

    The catalog schema and the tables are created in ``location`` if they do not exist. Returns the
    processed table; use :func:`read_processed_event_feed` to read its changes.
    """
    warehouse = Warehouse(messages.sparkSession, location, prefix, schema)
    records = decoding.filter_by_channel(messages, decoding.RECORD_CHANNEL)
    event_schema = _write_decoded_messages(
        warehouse, decoding.decode_records(records), EVENTS
    ).schema

    # The processed table mirrors each event table version, so its own version is the checkpoint.
    events = warehouse.stored(EVENTS)
    processed = warehouse.stored(PROCESSED_EVENTS)
    for version in range(processed.next_version(), events.next_version()):
        processed.append(events.appended_by(version), version)
    return warehouse.publish_appended(
        PROCESSED_EVENTS, event_schema, _PROCESSED_COMMENT
    )


def read_processed_event_feed(
    warehouse: Warehouse, since_version: int = 0
) -> DataFrame:
    """Read changes from ``since_version`` onward. The table is append-only, so all are inserts."""
    # A consumer may run in another session, where the table is not yet registered in the catalog.
    event_schema = warehouse.stored(PROCESSED_EVENTS).commit().schema
    warehouse.publish_appended(PROCESSED_EVENTS, event_schema, _PROCESSED_COMMENT)
    changes = warehouse.table_scan(PROCESSED_EVENTS).filter(
        F.col(COMMIT_VERSION) >= since_version
    )
    return changes.withColumn("_change_type", F.lit("insert"))


def ingest_device_readings(messages: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append readings from new, valid batch messages to the device readings table and return it."""
    batches = decoding.filter_by_channel(messages, decoding.BATCH_CHANNEL)
    return _write_decoded_messages(
        warehouse, decoding.decode_arrays(batches), DEVICE_READINGS
    )


def read_rejected_messages(warehouse: Warehouse, table_name: str) -> DataFrame:
    """Return the offset and error of every message rejected from ``table_name``."""
    return warehouse.stored(f"{table_name}_rejected").read()


def _write_decoded_messages(
    warehouse: Warehouse, decoded: DataFrame, table_name: str
) -> DataFrame:
    data_columns = decoded.drop("error_text").columns
    accepted, _ = split_stream(
        decoded,
        warehouse,
        F.col("error_text").isNull(),
        TableSink(table_name, data_columns, "The content of accepted messages."),
        TableSink(
            f"{table_name}_rejected",
            decoding.REJECTION_COLUMNS,
            "Why messages were refused.",
        ),
    )
    return accepted
