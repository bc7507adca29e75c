"""Data-quality rules applied to the exchange's daily statistics."""

from pyspark.sql import DataFrame, SparkSession

from tickhouse.operators import cleaning, market, quality
from tickhouse.plans.checked_tables import publish_valid_deliveries, overwrite_validated
from tickhouse.queries.shared_sql import (
    DATED_ACTIVE_PRODUCT_STATS,
    PRODUCTS,
    ACTIVE_PRODUCT_STATS,
    COLUMNS_NAN_AS_NULL,
)
from tickhouse.schemas import STATISTICS_MEASURES
from tickhouse.sources.tables import read_table
from tickhouse.sources.warehouse import Warehouse


def expect_warn_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each trading row with the warning rules it violates, and log per-rule counts."""
    trading = market.dated(
        market.daily_trading(read_table(spark, data_dir, "daily_stats"))
    )
    validated = quality.expect_warn(
        trading.select("report_date", "product_code", "traded_contracts", "volume_eur"),
        {
            "valid_traded_contracts": "traded_contracts >= 0",
            "valid_volume_eur": "volume_eur >= 0",
        },
    )
    comment = "Trading rows with the rules that they break."
    return overwrite_validated(
        Warehouse.in_scratch(spark), validated, "flagged_trading", comment
    )


EXPECT_WARN_FLAGS_SQL = f"""
SELECT report_date, product_code, traded_contracts, volume_eur,
       nullif(concat_ws(',', if(traded_contracts >= 0, NULL, 'valid_traded_contracts'),
                             if(volume_eur >= 0, NULL, 'valid_volume_eur')), '') AS broken_rules
FROM {DATED_ACTIVE_PRODUCT_STATS}
"""


def expect_drop_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep raw rows with a product code and non-negative contracts, and log per-rule counts."""
    raw_stats = cleaning.nan_to_null(
        read_table(spark, data_dir, "daily_stats"), STATISTICS_MEASURES
    )
    dimension_columns = ["source_file", "report_date", "product_code", "sub_category"]
    validated = quality.expect_drop(
        raw_stats.select(*dimension_columns, "traded_contracts", "volume_eur"),
        {
            "valid_product_code": "product_code IS NOT NULL",
            "valid_traded_contracts": "traded_contracts >= 0",
        },
    )
    comment = "Raw rows that meet every rule."
    return overwrite_validated(
        Warehouse.in_scratch(spark), validated, "admitted_stats", comment
    )


EXPECT_DROP_ROWS_SQL = f"""
SELECT source_file, report_date, product_code, sub_category, traded_contracts, volume_eur
FROM (SELECT {COLUMNS_NAN_AS_NULL} FROM daily_stats)
WHERE product_code IS NOT NULL AND traded_contracts >= 0
"""


def expect_fail_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish only files with no null report dates, and report the outcome for each file."""
    rules = [rule for rule in market.TRADING_RULES if rule.on_violation == quality.FAIL]
    raw_stats = read_table(spark, data_dir, "daily_stats")
    return publish_valid_deliveries(
        Warehouse.in_scratch(spark), raw_stats, "gated_stats", "source_file", rules
    )


EXPECT_FAIL_GATE_SQL = """
SELECT source_file, count(*) AS row_count, count(*) - count(report_date) AS violation_count,
       if(violation_count = 0, 'published', 'failed') AS outcome,
       if(violation_count = 0, row_count, 0) AS published_rows
FROM daily_stats GROUP BY source_file
"""


def expectation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passing and failing rows per rule for the cleaned trading and product tables."""
    raw_stats = read_table(spark, data_dir, "daily_stats")
    trading_metrics = quality.expectation_metrics(
        market.daily_trading(raw_stats), market.TRADING_RULES
    )
    product_metrics = quality.expectation_metrics(
        market.build_product_dimension(raw_stats), market.PRODUCT_RULES
    )
    return trading_metrics.unionByName(product_metrics)


EXPECTATION_METRICS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS rule_name, '{action}' AS on_violation,
           count(*) FILTER (ok) AS passed_rows, count(*) FILTER (ok IS NOT TRUE) AS failed_rows,
           count(*) FILTER (ok IS NULL) AS unknown_rows
    FROM (SELECT {condition} AS ok FROM {table})"""
    for name, action, condition, table in [
        (
            "valid_traded_contracts",
            "warn",
            "traded_contracts >= 0",
            ACTIVE_PRODUCT_STATS,
        ),
        ("valid_volume_eur", "warn", "volume_eur >= 0", ACTIVE_PRODUCT_STATS),
        ("valid_report_date", "fail", "report_date IS NOT NULL", ACTIVE_PRODUCT_STATS),
        ("valid_product_code", "drop", "product_code IS NOT NULL", PRODUCTS),
    ]
)


def not_null_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every column of the product dimension for nulls."""
    return quality.check_not_null(
        market.build_product_dimension(read_table(spark, data_dir, "daily_stats"))
    )


NOT_NULL_TEST_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(*) AS model_rows, count(*) - count({name}) AS null_rows,
           null_rows = 0 AS passed
    FROM {PRODUCTS}"""
    for name in [
        "product_code",
        "product_name",
        "product_group",
        "sub_category",
        "category",
    ]
)
