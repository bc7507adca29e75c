"""Exactly-once ingestion of CSV files from a landing directory, with schema drift handling.

The three ``ingest_with_*`` jobs match columns by header against the table's saved schema.
``schema`` is only the initial schema, and can be omitted once :func:`infer_csv_schema` has saved one.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tickhouse.operators.drift import (
    MAX_COLUMNS,
    RESCUED_DATA,
    apply_schema,
    build_output_schema,
    find_new_columns,
)
from tickhouse.schemas import STRING
from tickhouse.session import cached
from tickhouse.sources.csv_files import scan_csv_files, parse_csv_files
from tickhouse.sources.landing import apply_small_file_settings
from tickhouse.sources.typed_csv import (
    EMPTY_STRING_SENTINEL,
    parse_typed_rows,
    build_typed_schema,
)
from tickhouse.sources.warehouse import Warehouse
from tickhouse.streaming.runner import BatchHandler, for_each_batch


class NewColumnsFound(Exception):
    """Raised before writing a batch with new columns. The evolved schema is saved; rerun the load."""

    def __init__(self, columns: Sequence[str]):
        super().__init__(
            f"the schema was widened by {list(columns)}; run the load again"
        )
        self.columns = list(columns)


def csv_stream_ingest(
    warehouse: Warehouse,
    landing: str,
    name: str,
    schema: StructType,
    comment: str,
    partition_by: str | None = None,
    max_columns: int = MAX_COLUMNS,
) -> DataFrame:
    """Append new CSV files to the catalog table ``name`` without data loss, and return the table.

    Columns are matched by header, so files may reorder or omit them. ``schema`` initializes the
    saved schema. New columns are added as strings without stopping the load, and are null for
    existing rows. Types never change; values that fail to parse are kept in ``_rescued_data``.
    """
    table = warehouse.stored(name)
    schema_history = warehouse.saved_schema(name)
    schema_history.save(schema_history.load() or schema)

    def load_batch(files_df: DataFrame, batch_id: int) -> None:
        (headers, records), current_schema = (
            parse_csv_files(files_df, EMPTY_STRING_SENTINEL),
            schema_history.load(),
        )
        evolved_schema = StructType(
            [
                *current_schema,
                *find_new_columns(headers, current_schema.names, max_columns),
            ]
        )
        schema_history.save(evolved_schema)
        typed_df = parse_typed_rows(records, evolved_schema)
        # Rebalance so that late rows do not produce a small file per task in every partition.
        output_df = (
            typed_df.hint("rebalance", partition_by) if partition_by else typed_df
        )
        table.append(output_df, batch_id, partition_by)

    _process_new_files(warehouse, landing, name, load_batch)
    return warehouse.publish_appended(
        name, build_typed_schema(schema_history.load()), comment, partition_by
    )


def ingest_with_schema_evolution(
    warehouse: Warehouse,
    landing: str,
    name: str,
    schema: StructType | None = None,
    restart: bool = True,
    max_columns: int = MAX_COLUMNS,
) -> DataFrame:
    """Ingest new files, adding new columns to the table as strings (null for existing rows).

    A new column stops the load before its batch is written. With ``restart``, the load resumes
    automatically; otherwise :class:`NewColumnsFound` is raised so the change can be reviewed. Types
    never change, so tables with non-string columns keep unparseable values in ``_rescued_data``.
    A batch with over ``max_columns`` new columns fails with an error listing the top offending files.
    """
    while True:
        try:
            return _ingest_files(
                warehouse, landing, name, schema, max_new_columns=max_columns
            )
        except NewColumnsFound:
            if not restart:
                raise


def ingest_with_rescued_data(
    warehouse: Warehouse, landing: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Ingest new files with a fixed schema, keeping mismatched data as JSON in ``_rescued_data``."""
    return _ingest_files(warehouse, landing, name, schema, rescued_column=RESCUED_DATA)


def ingest_with_fixed_schema(
    warehouse: Warehouse,
    landing: str,
    name: str,
    schema: StructType | None = None,
    rescued_column: str | None = None,
) -> DataFrame:
    """Ingest new files with a fixed schema, dropping mismatched data unless ``rescued_column`` is set."""
    return _ingest_files(
        warehouse, landing, name, schema, rescued_column=rescued_column
    )


def _ingest_files(
    warehouse: Warehouse,
    landing: str,
    name: str,
    initial_schema: StructType | None,
    max_new_columns: int | None = None,
    rescued_column: str | None = None,
) -> DataFrame:
    table = warehouse.stored(name)
    schema_history = warehouse.saved_schema(name)
    schema = schema_history.load() or initial_schema
    if schema is None:
        raise ValueError(f"{name} has no saved schema yet; pass one or infer it first")
    schema_history.save(schema)
    evolve_schema = max_new_columns is not None
    if evolve_schema and any(field.dataType != STRING for field in schema):
        rescued_column = RESCUED_DATA

    def load_batch(files_df: DataFrame, batch_id: int) -> None:
        headers, records = parse_csv_files(files_df)
        if evolve_schema and (
            new_columns := find_new_columns(headers, schema.names, max_new_columns)
        ):
            schema_history.save(StructType([*schema, *new_columns]))
            raise NewColumnsFound([column.name for column in new_columns])
        table.append(apply_schema(records, schema, rescued_column), batch_id)

    _process_new_files(warehouse, landing, name, load_batch)
    return table.read_or_empty(build_output_schema(schema, rescued_column))


def _process_new_files(
    warehouse: Warehouse, landing: str, name: str, handler: BatchHandler
) -> None:
    def process_cached_batch(files_df: DataFrame, batch_id: int) -> None:
        with cached(files_df):
            handler(files_df, batch_id)

    with apply_small_file_settings(warehouse.spark):
        files_df = scan_csv_files(warehouse.spark, landing, streaming=True)
        for_each_batch(files_df, warehouse.checkpoint(name), process_cached_batch)
