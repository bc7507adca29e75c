"""Full refresh of exchange statistics, from landed files to bronze, silver and gold tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickhouse.operators import market
from tickhouse.operators.cleaning import BAD_CODES
from tickhouse.operators.quality import Rule, apply_rules, check_not_null
from tickhouse.plans.checked_tables import overwrite_validated
from tickhouse.schemas import STATISTICS_SCHEMA
from tickhouse.session import run_concurrently
from tickhouse.sources.warehouse import Warehouse
from tickhouse.streaming.file_ingest import csv_stream_ingest

RAW_STATISTICS = "bronze_daily_stats"
# Partition column of the market tables.
DATE_COLUMN = "report_date"


def refresh_market(
    spark: SparkSession,
    landing: str,
    location: str,
    prefix: str = "",
    bad_codes: Sequence[str] = BAD_CODES,
    schema: str | None = None,
    rules: Sequence[Rule] = market.TRADING_RULES,
) -> DataFrame:
    """Load new files from ``landing``, rebuild every table in ``location`` and return the ranking.

    The daily trading table is built first: if it violates a fail-level rule, no later table is
    modified. Rerun the job to resume after an interruption. The raw table is partitioned by date.
    The others are written and read in full; ``update_market`` maintains partitioned versions.
    """
    warehouse = Warehouse(spark, location, prefix, schema)
    raw = ingest_statistics(warehouse, landing)
    trading = refresh_daily_trading(warehouse, raw, bad_codes, rules)
    performance, *_ = run_concurrently(
        spark,
        lambda: refresh_product_performance(warehouse, trading),
        lambda: refresh_category_summary(warehouse, trading),
        lambda: refresh_products(warehouse, raw, bad_codes),
    )
    return market.order_by_rank(publish_top_movers(warehouse, performance))


def ingest_statistics(warehouse: Warehouse, landing: str) -> DataFrame:
    """Append unprocessed statistics files to the raw table, regardless of their column layout."""
    comment = "Daily exchange statistics exactly as the files delivered them."
    return csv_stream_ingest(
        warehouse, landing, RAW_STATISTICS, STATISTICS_SCHEMA, comment, DATE_COLUMN
    )


def refresh_daily_trading(
    warehouse: Warehouse,
    raw: DataFrame,
    bad_codes: Sequence[str] = BAD_CODES,
    rules: Sequence[Rule] = market.TRADING_RULES,
) -> DataFrame:
    """Overwrite the daily trading table. By default, negative measures warn and null dates fail."""
    trading = apply_rules(
        market.drop_ingestion_metadata(market.daily_trading(raw, bad_codes)), rules
    )
    comment = "Product rows with activity, without headings and subtotals."
    return overwrite_validated(warehouse, trading, "silver_daily_trading", comment)


def refresh_products(
    warehouse: Warehouse, raw: DataFrame, bad_codes: Sequence[str] = BAD_CODES
) -> DataFrame:
    """Overwrite the product dimension table."""
    products = apply_rules(
        market.build_product_dimension(raw, bad_codes), market.PRODUCT_RULES
    )
    comment = "Every description under which a product was reported."
    return overwrite_validated(warehouse, products, "silver_products", comment)


def refresh_category_summary(warehouse: Warehouse, trading: DataFrame) -> DataFrame:
    """Overwrite the category summary table."""
    comment = "What each category and sub-category traded per day."
    return warehouse.materialize_view(
        market.category_summary(trading), "gold_category_summary", comment
    )


def refresh_product_performance(warehouse: Warehouse, trading: DataFrame) -> DataFrame:
    """Overwrite the product performance table."""
    performance = market.product_performance(trading)
    comment = "What each product traded per day, beside its reported to-date figures."
    return warehouse.materialize_view(performance, "gold_product_performance", comment)


def publish_top_movers(
    warehouse: Warehouse, performance: DataFrame, n: int = 20
) -> DataFrame:
    """Publish each day's top ``n`` products by EUR volume, then check for null product codes."""
    comment = f"Each day's {n} largest products by EUR volume."
    table_name = warehouse.publish_model(
        market.top_movers(performance, n), "gold_top_movers", comment
    )
    ranking = warehouse.spark.table(table_name)
    check_result = check_not_null(ranking, ["product_code"]).first()
    if not check_result.passed:
        raise ValueError(
            f"{check_result.null_rows} rows of {table_name} have no product_code"
        )
    return ranking
