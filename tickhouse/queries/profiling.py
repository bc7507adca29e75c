"""Data profiling queries, both exact and sketch-based."""

from pyspark.sql import DataFrame, SparkSession

from tickhouse.operators import profiling
from tickhouse.plans.sales_reports import refresh_customer_sketches
from tickhouse.sources.tables import read_table
from tickhouse.sources.warehouse import Warehouse

# Categorical columns whose values users reference in their questions.
DICTIONARY_COLUMNS = {
    "customer_orders": ["status"],
    "sales_transactions": ["product", "payment_method"],
    "sales_customers": ["city", "country"],
}


def column_value_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent values of each dictionary column."""
    dfs_by_table = {
        table: read_table(spark, data_dir, table).select(columns)
        for table, columns in DICTIONARY_COLUMNS.items()
    }
    return profiling.column_value_dictionary(dfs_by_table)


COLUMN_VALUE_DICTIONARY_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name,
           (row_number() OVER (ORDER BY count(*) DESC, {column}))::INTEGER AS value_rank,
           {column} AS column_value, count(*) AS row_count
    FROM {table} WHERE {column} IS NOT NULL GROUP BY {column} QUALIFY value_rank <= 100"""
    for table, columns in DICTIONARY_COLUMNS.items()
    for column in columns
)


def column_example_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five example values for each of the orders' customer ID, date and status columns."""
    orders = read_table(spark, data_dir, "customer_orders")
    return profiling.column_example_values(
        orders.select("customer_id", "order_date", "status")
    )


def approx_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per product and month from stored daily sketches."""
    transactions = read_table(spark, data_dir, "sales_transactions")
    sketches = refresh_customer_sketches(Warehouse.in_scratch(spark), transactions)
    return profiling.monthly_unique_customers(sketches)


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency per venue and day."""
    return profiling.approx_latency_percentiles(
        read_table(spark, data_dir, "trading_events")
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the instruments and participants that account for at least 1% of all events."""
    events = read_table(spark, data_dir, "trading_events")
    return profiling.approx_frequent_values(
        events.select("instrument_isin", "participant_id")
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null counts and approximate distinct counts for each column of the event table."""
    return profiling.approx_column_profile(
        read_table(spark, data_dir, "trading_events")
    )
