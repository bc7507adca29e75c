"""Queries that restore archived trade files to a landing directory and ingest them."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickhouse.operators.drift import get_column_by_header, promote_rescued_field
from tickhouse.plans import csv_loads
from tickhouse.schemas import TRADE_SCHEMA, to_string_schema
from tickhouse.session import new_scratch_path
from tickhouse.sources.landing import land_files, list_files
from tickhouse.sources.tables import read_table
from tickhouse.sources.warehouse import Warehouse
from tickhouse.streaming import file_ingest
from tickhouse.streaming.replay import deliveries

TRADE_STRING_SCHEMA = to_string_schema(TRADE_SCHEMA)

# One row per non-empty record, with the header of its file; the header itself is record 1.
_RECORDS = r"""(
    WITH lines AS (
        SELECT file_name, landed_at,
               regexp_extract_all(file_text, '("[^"]*"|[^"\r\n])+') AS records
        FROM trade_files WHERE ends_with(file_name, '.csv')
    ), numbered AS (
        SELECT file_name, landed_at, unnest(records) AS record,
               generate_subscripts(records, 1) AS record_no
        FROM lines
    ), split AS (
        SELECT *, [if(starts_with(raw, '"'), replace(raw[2:-2], '""', '"'), raw)
                   FOR raw IN regexp_extract_all(record || ',', '((?:"[^"]*")+|[^,"]*),', 1)
                  ] AS fields
        FROM numbered)
    SELECT *, first(fields) OVER (PARTITION BY file_name ORDER BY record_no) AS header
    FROM split)"""

_TRADES = "(SELECT *, {} FROM {} WHERE record_no > 1)".format(
    ", ".join(
        f"nullif(fields[list_position(header, '{name}')], '') AS {name}"
        for name in [*TRADE_SCHEMA.names, "asset_class", "settle_currency"]
    ),
    _RECORDS,
)

_KNOWN_COLUMNS = "['product_id', 'product_name', 'traded_contracts', 'volume_eur']"


def _land_all_files(spark: SparkSession, data_dir: str) -> str:
    landing_dir = new_scratch_path(spark, "landing")
    land_files(read_table(spark, data_dir, "trade_files"), landing_dir)
    return landing_dir


def _read_file_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trade_files").select("file_name", "landed_at")


def _load_incrementally(
    spark: SparkSession, data_dir: str, ingest_fn: Callable[..., DataFrame]
) -> DataFrame:
    warehouse = Warehouse.in_scratch(spark)
    landing_dir = new_scratch_path(spark, "landing")
    for batch in deliveries(read_table(spark, data_dir, "trade_files"), "landed_at"):
        land_files(batch, landing_dir)
        trades = ingest_fn(warehouse, landing_dir, "trades", TRADE_STRING_SCHEMA)
    return trades


def list_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all files in the landing directory with sizes, including empty and non-CSV files."""
    return list_files(spark, _land_all_files(spark, data_dir))


LIST_LANDED_FILES_SQL = """
SELECT file_name, strlen(file_text) AS size_bytes, ends_with(file_name, '.csv') AS is_csv
FROM trade_files
"""


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer and save a merged schema across all files, and describe each of its columns."""
    landing_dir = _land_all_files(spark, data_dir)
    arrivals = _read_file_arrivals(spark, data_dir)
    return csv_loads.infer_csv_schema(
        Warehouse.in_scratch(spark), landing_dir, "trades", arrivals
    )


CSV_INFER_SCHEMA_SQL = rf"""
WITH cells AS (
    SELECT *, unnest(header) AS column_name, generate_subscripts(header, 1) AS place FROM {_RECORDS}
), filled AS (
    SELECT *, if(record_no > 1, nullif(fields[place], ''), NULL) AS value FROM cells)
SELECT column_name,
       (row_number() OVER (ORDER BY min((landed_at, file_name, place))))::INTEGER AS column_no,
       CASE WHEN bool_and(regexp_full_match(value, '-?[0-9]{{1,18}}')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(value, '-?[0-9]{{1,18}}(\.[0-9]+)?')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       first(file_name ORDER BY landed_at, file_name) AS first_file,
       count(DISTINCT file_name) AS file_count, count(value) AS value_count
FROM filled GROUP BY column_name
"""


def drift_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift (added or missing columns) per file; load only if none are added."""
    warehouse = Warehouse.in_scratch(spark)
    warehouse.saved_schema("trades").save(TRADE_STRING_SCHEMA)
    return csv_loads.detect_drift_and_load(
        warehouse, _land_all_files(spark, data_dir), "trades"
    )


DRIFT_DETECT_SQL = f"""
SELECT file_name, column_name, if(column_name IN header, 'added', 'missing') AS drift,
       list_position(header, column_name) AS header_position, column_name IN header AS blocks_load
FROM (
    SELECT file_name, header, unnest(header || {_KNOWN_COLUMNS}) AS column_name
    FROM {_RECORDS} WHERE record_no = 1)
WHERE (column_name IN header) <> (column_name IN {_KNOWN_COLUMNS})
"""


def trade_files_add_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the files in two batches with schema evolution, adding new columns to the table."""
    trades = _load_incrementally(
        spark, data_dir, file_ingest.ingest_with_schema_evolution
    )
    headers = [*TRADE_STRING_SCHEMA.names, "asset_class", "settle_currency"]
    return trades.select(
        "file_name", *(get_column_by_header(trades, header) for header in headers)
    )


TRADE_FILES_ADD_COLUMNS_SQL = f"""
SELECT file_name, product_id, product_name, traded_contracts, volume_eur, asset_class,
       settle_currency
FROM {_TRADES}
"""


def trade_files_rescue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the files in two batches with a fixed schema, rescuing extra columns as JSON."""
    return _load_incrementally(spark, data_dir, file_ingest.ingest_with_rescued_data)


TRADE_FILES_RESCUE_SQL = f"""
SELECT file_name, product_id, product_name, traded_contracts, volume_eur,
       nullif(to_json(map_from_entries([
           (name, fields[list_position(header, name)]) FOR name IN list_sort(header)
           IF name NOT IN {_KNOWN_COLUMNS} AND fields[list_position(header, name)] <> ''
       ]))::VARCHAR, '{{}}') AS _rescued_data
FROM {_TRADES}
"""


def trade_files_ignore_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the files in two batches with a fixed schema, dropping extra columns."""
    return _load_incrementally(spark, data_dir, file_ingest.ingest_with_fixed_schema)


TRADE_FILES_IGNORE_NEW_SQL = f"""
SELECT file_name, product_id, product_name, traded_contracts, volume_eur FROM {_TRADES}
"""


def rescued_column_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote the rescued asset class to a column; backfill nulls with the latest per product."""
    warehouse = Warehouse.in_scratch(spark)
    trades = file_ingest.ingest_with_rescued_data(
        warehouse, _land_all_files(spark, data_dir), "trades", TRADE_STRING_SCHEMA
    )
    backfilled_trades = promote_rescued_field(
        trades, _read_file_arrivals(spark, data_dir), "asset_class", key="product_id"
    )
    classified_trades = warehouse.materialize_view(
        backfilled_trades, "classified_trades", "Trades with their asset class."
    )
    return classified_trades.select(
        "file_name", "product_id", "asset_class", "backfilled"
    )


RESCUED_COLUMN_BACKFILL_SQL = f"""
WITH trades AS {_TRADES}, latest AS (
    SELECT product_id,
           first(asset_class ORDER BY landed_at DESC, file_name DESC, asset_class DESC) AS known
    FROM trades WHERE asset_class IS NOT NULL GROUP BY product_id)
SELECT file_name, product_id, coalesce(trades.asset_class, known) AS asset_class,
       trades.asset_class IS NULL AND known IS NOT NULL AS backfilled
FROM trades LEFT JOIN latest USING (product_id)
"""


def csv_seed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all files into a typed seed table in a single batch."""
    landing_dir = _land_all_files(spark, data_dir)
    return csv_loads.load_csv_seed(
        Warehouse.in_scratch(spark), landing_dir, "trade_seed", TRADE_SCHEMA
    )


CSV_SEED_LOAD_SQL = f"""
SELECT product_id, product_name,
       try_cast(regexp_extract(traded_contracts, '^-?[0-9]{{1,15}}$') AS BIGINT)
           AS traded_contracts,
       try_cast(regexp_extract(volume_eur, '^-?[0-9]{{1,15}}$') AS BIGINT) AS volume_eur
FROM {_TRADES}
"""


def seed_and_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the seed files and publish per-product totals as ``desk_product_totals``."""
    warehouse = Warehouse.in_scratch(spark, prefix="desk")
    return csv_loads.build_product_totals(
        warehouse, _land_all_files(spark, data_dir), " product_totals "
    )


SEED_AND_MODEL_JOB_SQL = f"""
SELECT 'desk_product_totals' AS published_name, product_id, count(*) AS record_count,
       sum(traded_contracts)::BIGINT AS total_contracts, sum(volume_eur)::BIGINT AS total_volume_eur
FROM ({CSV_SEED_LOAD_SQL}) GROUP BY product_id
"""
