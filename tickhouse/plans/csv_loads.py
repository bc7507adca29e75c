"""Jobs over a folder of CSV files: schema inference, drift detection and seed loading."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickhouse.operators import drift
from tickhouse.schemas import TRADE_SCHEMA
from tickhouse.sources.csv_files import (
    read_file_arrivals,
    scan_csv_files,
    parse_csv_files,
)
from tickhouse.sources.landing import apply_small_file_settings
from tickhouse.sources.warehouse import Warehouse, published_name

# Keep seed integers well below the bigint limit, leaving headroom to sum them without overflow.
SEED_MAX_DIGITS = 15


def infer_csv_schema(
    warehouse: Warehouse,
    landing: str,
    name: str,
    arrivals: DataFrame | None = None,
    max_columns: int = drift.MAX_COLUMNS,
) -> DataFrame:
    """Infer a schema from a full scan of all files, save it for ``name`` and return its columns.

    ``arrivals`` maps each ``file_name`` to its ``landed_at``, by default its modification time.
    """
    spark = warehouse.spark
    comment = "The columns of the landed files."
    with apply_small_file_settings(spark):
        arrivals = read_file_arrivals(spark, landing) if arrivals is None else arrivals
        records = parse_csv_files(scan_csv_files(spark, landing)).records
        column_types = drift.infer_column_types(records, arrivals)
        stored = warehouse.materialize_view(column_types, f"{name}_columns", comment)
    warehouse.saved_schema(name).save(drift.build_schema(stored, max_columns))
    return stored


def detect_drift_and_load(warehouse: Warehouse, landing: str, name: str) -> DataFrame:
    """Report drift from the schema saved for ``name``, and load the files if they are compatible.

    If any file adds a column, the table is left unchanged, because that column would be lost.
    """
    schema = warehouse.saved_schema(name).load()
    if schema is None:
        raise ValueError(f"{name} has no saved schema to check against")
    with apply_small_file_settings(warehouse.spark):
        headers, records = parse_csv_files(scan_csv_files(warehouse.spark, landing))
        report = warehouse.materialize_view(
            drift.build_drift_report(headers, schema.names),
            f"{name}_drift",
            "The columns that landed files add or lack.",
        )
        if report.filter("blocks_load").isEmpty():
            typed = drift.apply_schema(records, schema)
            warehouse.materialize_view(
                typed, name, "The records of files that fit their schema."
            )
    return report


def load_csv_seed(
    warehouse: Warehouse, folder: str, name: str, schema: StructType
) -> DataFrame:
    """Overwrite table ``name`` from static CSV files. Values that fail to cast become null."""
    with apply_small_file_settings(warehouse.spark):
        records = parse_csv_files(scan_csv_files(warehouse.spark, folder)).records
        typed = drift.apply_schema(records, schema, max_digits=SEED_MAX_DIGITS).drop(
            "file_name"
        )
        return warehouse.materialize_view(
            typed, name, "Static records loaded from CSV files."
        )


def build_product_totals(
    warehouse: Warehouse, folder: str, alias: str | None = None, as_view: bool = False
) -> DataFrame:
    """Load the trade files in ``folder`` as a seed, then publish and return totals per product."""
    load_csv_seed(warehouse, folder, "trade_seed", TRADE_SCHEMA)
    totals = (
        warehouse.table_scan("trade_seed")
        .groupBy("product_id")
        .agg(
            F.count("*").alias("record_count"),
            F.sum("traded_contracts").alias("total_contracts"),
            F.sum("volume_eur").alias("total_volume_eur"),
        )
    )
    model = "trade_totals"
    identifier = warehouse.publish_model(
        totals, model, "Seeded trades per product.", alias, as_view
    )
    name = F.lit(published_name(model, alias, warehouse.prefix))
    return warehouse.spark.table(identifier).select(name.alias("published_name"), "*")
