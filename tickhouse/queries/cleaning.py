"""Queries that each apply one cleaning step to the raw statistics to show its effect in isolation."""

from pyspark.sql import DataFrame, SparkSession

from tickhouse.operators import cleaning
from tickhouse.queries.shared_sql import IS_ACTIVE, COLUMNS_NAN_AS_NULL
from tickhouse.schemas import STATISTICS_MEASURES
from tickhouse.sources.tables import read_table


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the statistics onto the four columns of a trade file."""
    column_mapping = {
        "product_code": "product_id",
        "product_name": "product_name",
        "traded_contracts": "traded_contracts",
        "volume_eur": "volume_eur",
    }
    return cleaning.project_columns(
        read_table(spark, data_dir, "daily_stats"), column_mapping
    )


PROJECT_COLUMNS_SQL = """
SELECT product_code AS product_id, product_name, traded_contracts, volume_eur FROM daily_stats
"""


def nan_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace unreported (NaN) measures with null."""
    return cleaning.nan_to_null(
        read_table(spark, data_dir, "daily_stats"), STATISTICS_MEASURES
    )


NAN_TO_NULL_SQL = f"SELECT {COLUMNS_NAN_AS_NULL} FROM daily_stats"


def filter_active_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out rows that report no activity."""
    return cleaning.filter_active_rows(read_table(spark, data_dir, "daily_stats"))


FILTER_ACTIVE_ROWS_SQL = f"SELECT * FROM daily_stats WHERE {IS_ACTIVE}"


def exclude_bad_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out header rows and rows with a missing product code."""
    return cleaning.exclude_bad_codes(read_table(spark, data_dir, "daily_stats"))


EXCLUDE_BAD_CODES_SQL = """
SELECT * FROM daily_stats WHERE product_code NOT IN ('--', 'Product Settle Type')
"""


def exclude_summary_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out subtotal rows and rows with a null sub-category."""
    return cleaning.exclude_summary_rows(read_table(spark, data_dir, "daily_stats"))


EXCLUDE_SUMMARY_ROWS_SQL = "SELECT * FROM daily_stats WHERE sub_category <> 'Sum'"
