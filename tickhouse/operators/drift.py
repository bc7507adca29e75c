"""Schema drift in CSV files: schema inference, drift detection and column mapping by header name.

``records`` and ``headers`` are the DataFrames produced by :mod:`tickhouse.sources.csv_files`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tickhouse.functions.columns import evaluate_once, quoted
from tickhouse.functions.csv_text import get_field_by_name
from tickhouse.functions.numbers import parse_double, parse_integer
from tickhouse.operators.ranking import top_n_per_group
from tickhouse.operators.skew import salted_join
from tickhouse.schemas import DOUBLE, LONG, STRING
from tickhouse.session import materialize

RESCUED_DATA = "_rescued_data"
# Default limit on new columns. Exceeding it suggests that files are missing their header row.
MAX_COLUMNS = 10_000

# Candidate types from narrowest to widest, each with a regex for the values it accepts.
_INFERRED_TYPES = (
    (LONG, r"\A-?[0-9]{1,18}\z"),
    (DOUBLE, r"\A-?[0-9]{1,18}(\.[0-9]+)?\z"),
    (STRING, ""),
)


def infer_column_types(records: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Return one row per column with the narrowest type that fits its values across all files.

    Columns are numbered by first appearance; ``arrivals`` maps ``file_name`` to ``landed_at``.
    """
    cells = records.select(
        "file_name", "fields", F.posexplode("header").alias("place", "column_name")
    )
    value = F.nullif(F.get("fields", "place"), F.lit(""))
    type_rank = F.coalesce(
        *(
            F.when(value.rlike(pattern), rank)
            for rank, (_, pattern) in enumerate(_INFERRED_TYPES)
        )
    )
    file_stats = cells.groupBy("file_name", "column_name", "place").agg(
        F.count(value).alias("value_count"), F.max(type_rank).alias("width")
    )
    column_stats = (
        file_stats.join(arrivals, "file_name", "left")
        .groupBy("column_name")
        .agg(
            F.min(F.struct("landed_at", "file_name", "place")).alias("first"),
            F.count("*").alias("file_count"),
            F.sum("value_count").alias("value_count"),
            F.max("width").alias("width"),
        )
    )
    type_names = F.lit([data_type.simpleString() for data_type, _ in _INFERRED_TYPES])
    # The unpartitioned window is safe because there is only one row per schema column.
    return column_stats.select(
        "column_name",
        F.row_number().over(Window.orderBy("first")).alias("column_no"),
        F.coalesce(F.get(type_names, "width"), F.lit("string")).alias("inferred_type"),
        F.col("first.file_name").alias("first_file"),
        "file_count",
        "value_count",
    )


def build_schema(column_types: DataFrame, max_columns: int = MAX_COLUMNS) -> StructType:
    """Build a schema from :func:`infer_column_types` output. Raise if it exceeds ``max_columns``."""
    types_by_name = {
        data_type.simpleString(): data_type for data_type, _ in _INFERRED_TYPES
    }
    columns = _collect_columns(column_types.orderBy("column_no"), max_columns)
    return StructType(
        [
            StructField(row.column_name, types_by_name[row.inferred_type])
            for row in columns
        ]
    )


def find_new_columns(
    headers: DataFrame, known_columns: Sequence[str], max_columns: int = MAX_COLUMNS
) -> list[StructField]:
    """Return string fields for columns not in ``known_columns``, roughly in header order."""
    new_columns = (
        headers.select(
            "file_name", F.posexplode("header").alias("place", "column_name")
        )
        .filter(~F.col("column_name").isin(list(known_columns)))
        .groupBy("column_name")
        .agg(F.max("place").alias("place"), F.min("file_name").alias("first_file"))
    )
    ordered_columns = _collect_columns(
        new_columns.orderBy("place", "column_name"), max_columns
    )
    return [StructField(row.column_name, STRING) for row in ordered_columns]


def build_drift_report(headers: DataFrame, known_columns: Sequence[str]) -> DataFrame:
    """Report added and missing columns per file. Only added columns block the load."""
    expected = F.lit(list(known_columns)).cast("array<string>")
    drifted_columns = F.concat(
        F.array_except("header", expected), F.array_except(expected, "header")
    )
    position = F.array_position("header", F.col("column_name")).cast("int")
    is_added = position > 0
    return headers.withColumn("column_name", F.explode(drifted_columns)).select(
        "file_name",
        "column_name",
        F.when(is_added, "added").otherwise("missing").alias("drift"),
        F.when(is_added, position).alias("header_position"),
        is_added.alias("blocks_load"),
    )


def build_output_schema(
    schema: StructType,
    rescued_column: str | None = None,
    file_column: str = "file_name",
) -> StructType:
    """Build the output schema of :func:`apply_schema`.

    Spark column names are case-insensitive, so colliding names get trailing underscores.
    :func:`get_column_by_header` still resolves them by their original header name.
    """
    output_schema = StructType().add(file_column, STRING)
    used_names = {"", file_column, (rescued_column or "").lower()}
    for field in schema:
        name = field.name
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        output_schema.add(name, field.dataType, metadata={"heading": field.name})
    return (
        output_schema.add(rescued_column, STRING) if rescued_column else output_schema
    )


def apply_schema(
    records: DataFrame,
    schema: StructType,
    rescued_column: str | None = None,
    max_digits: int = 18,
) -> DataFrame:
    """Return each record's ``file_name`` and its fields cast to ``schema``, matched by header name.

    If ``rescued_column`` is set, values with no matching column or a type mismatch are kept there as
    a JSON object; otherwise they are discarded. Integers may have up to ``max_digits`` digits.
    """
    values = [_cast_field(field, max_digits) for field in schema]
    if rescued_column:
        mapped_names = [
            (
                F.lit(field.name)
                if field.dataType == STRING
                else F.when(value.isNotNull(), field.name)
            )
            for field, value in zip(schema, values)
        ]
        values.append(
            _unmapped_fields_to_json(F.array(*mapped_names).cast("array<string>"))
        )
    columns = [
        value.alias(field.name, metadata=field.metadata)
        for field, value in zip(
            build_output_schema(schema, rescued_column), [F.col("file_name"), *values]
        )
    ]
    return records.filter(F.col("fields").isNotNull()).select(columns)


def get_column_by_header(df: DataFrame, header_name: str) -> Column:
    """Look up a column of :func:`apply_schema` output by exact header name; null if not found."""
    names = [
        field.name
        for field in df.schema
        if field.metadata.get("heading") == header_name
    ]
    return (F.col(quoted(names[0])) if names else F.lit(None).cast(STRING)).alias(
        header_name
    )


def promote_rescued_field(
    df: DataFrame,
    arrivals: DataFrame,
    column: str,
    key: str,
    rescued_column: str = RESCUED_DATA,
) -> DataFrame:
    """Promote a rescued field to a column and backfill nulls with the latest value per ``key``.

    The latest value comes from the file that landed last according to ``arrivals``. ``backfilled``
    flags the rows that were filled in.
    """
    rescued_value = F.from_json(rescued_column, "map<string,string>")[column]
    extracted = df.select("*", evaluate_once(_own=rescued_value))
    file_values = (
        extracted.select(key, "file_name", "_own")
        .dropna(subset=[key, "_own"])
        .distinct()
    )
    timestamped_values = salted_join(file_values, arrivals, ["file_name"], "left")
    latest_first = [F.desc("landed_at"), F.desc("file_name"), F.desc("_own")]
    latest = top_n_per_group(timestamped_values, [key], latest_first, 1, "_rank")
    # Materialize so Spark knows the lookup's size and can broadcast it if small, avoiding a shuffle.
    latest = materialize(
        latest.select(key, F.col("_own").alias("_latest")), "latest-values"
    )
    return salted_join(extracted, latest, [key], "left").select(
        *map(quoted, df.columns),
        F.coalesce("_own", "_latest").alias(column),
        (F.col("_own").isNull() & F.col("_latest").isNotNull()).alias("backfilled"),
    )


def _collect_columns(columns: DataFrame, max_columns: int) -> list:
    rows = columns.take(max_columns + 1)
    if len(rows) > max_columns:
        counts_by_file = (
            columns.groupBy("first_file").count().orderBy(F.desc("count"), "first_file")
        )
        top_files = ", ".join(
            f"{name} ({count})" for name, count in counts_by_file.take(10)
        )
        raise ValueError(
            f"the files bring over {max_columns} new headings, most of them {top_files}; "
            "give those files a header, or raise max_columns"
        )
    return rows


def _cast_field(field: StructField, max_digits: int) -> Column:
    text = get_field_by_name(field.name)
    if field.dataType == LONG:
        return parse_integer(text, max_digits)
    return (
        parse_double(text)
        if field.dataType == DOUBLE
        else text.try_cast(field.dataType)
    )


def _unmapped_fields_to_json(mapped_names: Column) -> Column:
    """Serialize non-empty fields not in ``mapped_names`` to JSON; null if there are none."""
    unmapped_names = F.sort_array(F.array_except("header", mapped_names))
    fields = F.map_from_arrays(
        unmapped_names,
        F.transform(unmapped_names, lambda name: get_field_by_name(name)),
    )
    non_null_fields = F.map_filter(fields, lambda _, value: value.isNotNull())
    return F.nullif(F.to_json(non_null_fields), F.lit("{}"))
