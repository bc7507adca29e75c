"""Message ingestion: validate JSON payloads against a schema and accept or reject each as a whole.

A message on the ``record`` channel holds one object, and one on the ``batch`` channel an array of
objects. All functions support both streaming and batch DataFrames, and none requires a shuffle.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from tickhouse.functions.columns import evaluate_once
from tickhouse.functions.json_fields import (
    schema_validation_error,
    variant_schema,
    parse_with_checksum,
    typed_fields,
    extract_verified,
)
from tickhouse.schemas import DEVICE_READING_SCHEMA, EVENT_SCHEMA

RECORD_CHANNEL, BATCH_CHANNEL = "record", "batch"
REJECTION_COLUMNS = ("message_offset", "error_text")


class IngestResult(NamedTuple):
    """The rows of accepted messages, and the offset and error of each rejected message."""

    accepted: DataFrame
    rejected: DataFrame


def filter_by_channel(messages: DataFrame, channel: str) -> DataFrame:
    """Return the messages on the given channel."""
    return messages.filter(F.col("channel") == channel)


def ingest_json_records(
    messages: DataFrame, schema: StructType = EVENT_SCHEMA
) -> IngestResult:
    """Ingest single-object payloads that match ``schema``, producing one typed row per message."""
    return _split_valid_and_rejected(decode_records(messages, schema))


def ingest_json_arrays(
    messages: DataFrame, schema: StructType = DEVICE_READING_SCHEMA
) -> IngestResult:
    """Ingest array payloads whose elements all match ``schema``, producing one row per element."""
    return _split_valid_and_rejected(decode_arrays(messages, schema))


def decode_records(messages: DataFrame, schema: StructType = EVENT_SCHEMA) -> DataFrame:
    """Decode each message into typed fields, which are valid only if ``error_text`` is null."""
    record = F.col("record")
    error = schema_validation_error(record, schema).alias("error_text")
    parsed = _parse_payloads(messages, record=variant_schema(schema))
    return parsed.select("message_offset", *typed_fields(record, schema), error)


def decode_arrays(
    messages: DataFrame, schema: StructType = DEVICE_READING_SCHEMA
) -> DataFrame:
    """Explode each message into typed rows, or emit one row with ``error_text`` if it is invalid."""
    elements = F.col("elements")
    has_error = F.col("error_text").isNotNull()
    exploded = F.posexplode_outer(F.when(~has_error, elements)).alias(
        "place", "element"
    )
    element_no = (F.col("place") + 1).alias("element_no")
    return (
        _parse_payloads(messages, elements=ArrayType(variant_schema(schema)))
        .select("*", evaluate_once(error_text=_array_error(elements, schema)))
        .select("message_offset", "error_text", exploded)
        .filter(has_error | F.col("place").isNotNull())
        .select(
            "message_offset",
            element_no,
            *typed_fields(F.col("element"), schema),
            "error_text"
        )
    )


def build_ingest_receipts(
    messages: DataFrame,
    record_schema: StructType = EVENT_SCHEMA,
    element_schema: StructType = DEVICE_READING_SCHEMA,
) -> DataFrame:
    """Build a receipt per offset: ``ack`` with the record count, or ``error`` with the reason."""
    parsed = _parse_payloads(
        messages,
        record=variant_schema(record_schema),
        elements=ArrayType(variant_schema(element_schema)),
    )
    is_record = F.col("channel") == RECORD_CHANNEL
    error = (
        F.when(is_record, schema_validation_error(F.col("record"), record_schema))
        .when(
            F.col("channel") == BATCH_CHANNEL,
            _array_error(F.col("elements"), element_schema),
        )
        .otherwise("unknown channel")
    )
    object_count = F.when(is_record, 1).otherwise(F.size("elements"))
    is_valid = F.col("error_text").isNull()
    return parsed.select(
        "message_offset", evaluate_once(error_text=error, objects=object_count)
    ).select(
        "message_offset",
        F.when(is_valid, "ack").otherwise("error").alias("receipt"),
        F.when(is_valid, F.col("objects")).otherwise(0).alias("record_count"),
        "error_text",
    )


def _split_valid_and_rejected(decoded: DataFrame) -> IngestResult:
    is_valid = F.col("error_text").isNull()
    rejected = decoded.filter(~is_valid).select(*REJECTION_COLUMNS)
    return IngestResult(decoded.filter(is_valid).drop("error_text"), rejected)


def _parse_payloads(messages: DataFrame, **schemas: DataType) -> DataFrame:
    """Parse each payload once and add a column per schema, null if the payload does not match."""
    parsed = messages.select("*", evaluate_once(sealed=parse_with_checksum("payload")))
    columns = {
        name: extract_verified("sealed", "payload", schema)
        for name, schema in schemas.items()
    }
    return parsed.select("*", evaluate_once(**columns))


def _array_error(elements: Column, schema: StructType) -> Column:
    def element_error(element: Column, index: Column) -> Column:
        prefix = F.concat(F.lit("element "), (index + 1).cast("string"), F.lit(": "))
        return F.concat(prefix, schema_validation_error(element, schema))

    first_error = F.get(F.array_compact(F.transform(elements, element_error)), 0)
    return F.when(elements.isNull(), "not one valid JSON array").otherwise(first_error)
