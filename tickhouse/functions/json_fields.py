"""Strict, typed JSON parsing.

``from_json`` is too permissive for ingestion validation: it coerces numbers to strings, parses
``"NaN"`` as a number and ignores content after the first value. Payloads are therefore parsed into
variants, which preserve each value's JSON type, and are validated before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

from tickhouse.functions.columns import ColumnOrName
from tickhouse.functions.dates import from_epoch_micros

# Variant types accepted for each declared column type.
_COMPATIBLE_TYPES = {
    StringType(): ("STRING",),
    BooleanType(): ("BOOLEAN",),
    IntegerType(): ("BIGINT",),
    LongType(): ("BIGINT",),
    TimestampType(): ("BIGINT",),
    DoubleType(): ("BIGINT", "DECIMAL", "DOUBLE"),
}


def parse_with_checksum(text: ColumnOrName) -> Column:
    """Parse ``text`` wrapped in a JSON array with its checksum; see :func:`extract_verified`."""
    checksum = F.xxhash64(text).cast("string")
    return F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), checksum, F.lit("]"))
    )


def extract_verified(
    parsed: ColumnOrName, text: ColumnOrName, data_type: DataType
) -> Column:
    """Return the parsed value as ``data_type``, or null unless ``text`` is exactly one such value.

    The checksum is the second array element only if the text is a single JSON value with no
    trailing content.
    """
    checksum_matches = F.try_variant_get(parsed, "$[1]", "bigint") == F.xxhash64(text)
    return F.when(checksum_matches, F.try_variant_get(parsed, "$[0]", data_type.json()))


def variant_schema(schema: StructType) -> StructType:
    """Return a struct type with the same field names as ``schema``, each typed as a variant."""
    unsupported = [
        field.name for field in schema if field.dataType not in _COMPATIBLE_TYPES
    ]
    if unsupported:
        raise ValueError(f"no JSON form is defined for the types of {unsupported}")
    return StructType([StructField(name, VariantType()) for name in schema.names])


def schema_validation_error(raw: Column, schema: StructType) -> Column:
    """Return the first ``schema`` violation, or null if valid. Fields may be missing or null."""
    error = F.when(raw.isNull(), "not one valid JSON object")
    for field in schema:
        message = f"{field.name} does not fit {field.dataType.simpleString()}"
        error = error.when(_has_type_mismatch(raw[field.name], field.dataType), message)
    return error


def typed_fields(raw: Column, schema: StructType) -> list[Column]:
    """Cast fields to their declared types, assuming no :func:`schema_validation_error`."""
    return [
        _cast_variant(raw[field.name], field.dataType).alias(field.name)
        for field in schema
    ]


def _has_type_mismatch(value: Column, data_type: DataType) -> Column:
    json_type = F.substring_index(F.schema_of_variant(value), "(", 1)
    is_compatible = json_type.isin(*_COMPATIBLE_TYPES[data_type])
    if data_type == IntegerType():
        is_compatible &= value.try_cast(data_type).isNotNull()
    return value.isNotNull() & ~F.is_variant_null(value) & ~is_compatible


def _cast_variant(value: Column, data_type: DataType) -> Column:
    if data_type == TimestampType():
        return from_epoch_micros(value.try_cast("bigint"))
    return value.try_cast(data_type)
