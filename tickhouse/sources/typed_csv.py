"""Lossless conversion between typed rows and CSV files."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickhouse.functions.csv_text import get_field_by_name
from tickhouse.operators.drift import RESCUED_DATA, build_output_schema
from tickhouse.operators.skew import repartition_with_salt
from tickhouse.schemas import STRING
from tickhouse.sources.landing import write_file_chunks

# Marks a quoted empty field, which represents an empty string rather than null. The sentinel
# consists of Unicode noncharacters.
EMPTY_STRING_SENTINEL = "\ufdd0\ufdd1"
# Rescued data key for extra fields beyond the last header column.
EXTRA_FIELDS_KEY = "_beyond_header"

# RFC 4180, with whitespace preserved.
_CSV_DIALECT_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Appended to source file names that would not be picked up as CSV, and stripped on read.
_ADDED_CSV_SUFFIX = "~.csv"


def land_csv_rows(df: DataFrame, folder: str) -> None:
    """Write one CSV file, including a header, per ``source_file`` to the landing folder.

    Each task writes to its own subfolder. A source too large for one task is split across several
    tasks, which all use the same file name.
    """
    columns = [name for name in df.columns if name != "source_file"]
    source_file = F.col("source_file")
    can_keep_name = source_file.endswith(".csv") & ~source_file.endswith(
        _ADDED_CSV_SUFFIX
    )
    write_file_chunks(
        repartition_with_salt(df, ["source_file"]).sortWithinPartitions(source_file),
        folder,
        shard=F.concat_ws("-", F.lit(uuid.uuid4().hex[:12]), F.spark_partition_id()),
        name=F.when(can_keep_name, source_file).otherwise(
            F.concat(source_file, F.lit(_ADDED_CSV_SUFFIX))
        ),
        piece=F.concat(F.to_csv(F.struct(*columns), _CSV_DIALECT_OPTIONS), F.lit("\n")),
        header=",".join(columns) + "\n",
    )


def build_typed_schema(schema: StructType) -> StructType:
    """Build the output schema of :func:`parse_typed_rows`."""
    source_file_field, *other_fields = build_output_schema(
        schema, RESCUED_DATA, "source_file"
    )
    return StructType([*other_fields, source_file_field])


def parse_typed_rows(records: DataFrame, schema: StructType) -> DataFrame:
    """Cast CSV fields to ``schema`` by header name, adding ``_rescued_data`` and ``source_file``.

    ``records`` must use ``EMPTY_STRING_SENTINEL`` for quoted empty fields. Missing columns are
    null. Values that fail to cast are also null, and their raw text is preserved in the JSON
    object ``_rescued_data``, which is null if nothing was rescued.
    """
    # Use separate raw and cast columns so each field is looked up and cast only once.
    raw_columns = {
        f"text_{i}": F.replace(
            get_field_by_name(column_name), F.lit(EMPTY_STRING_SENTINEL)
        )
        for i, column_name in enumerate(schema.names)
    }
    # Casting handles all spellings of NaN and infinity.
    cast_columns = {
        f"value_{i}": F.col(f"text_{i}").try_cast(f.dataType)
        for i, f in enumerate(schema)
    }
    failed_cast_exprs = [
        f"if(value_{i} IS NULL, text_{i}, NULL)" if field.dataType != STRING else "NULL"
        for i, field in enumerate(schema)
    ]
    extra_fields_expr = (
        "nullif(array_join(slice(fields, size(header) + 1, size(fields)), ','), '')"
    )
    rescued_map = F.map_filter(
        F.map_from_arrays(F.lit([*schema.names, EXTRA_FIELDS_KEY]), "misfits"),
        lambda _, raw_value: raw_value.isNotNull(),
    )

    file_name = F.col("file_name")
    original_name = F.left(file_name, F.length(file_name) - len(_ADDED_CSV_SUFFIX))
    values = [
        *map(F.col, cast_columns),
        F.when(F.array_max("misfits").isNotNull(), F.to_json(rescued_map)),
        F.when(file_name.endswith(_ADDED_CSV_SUFFIX), original_name).otherwise(
            file_name
        ),
    ]
    output_columns = [
        v.alias(f.name, metadata=f.metadata)
        for v, f in zip(values, build_typed_schema(schema))
    ]
    return (
        records.filter(F.col("fields").isNotNull())
        .withColumns(raw_columns)
        .withColumns(cast_columns)
        .withColumn(
            "misfits",
            F.expr(f"array({', '.join([*failed_cast_exprs, extra_fields_expr])})"),
        )
        .select(output_columns)
    )
