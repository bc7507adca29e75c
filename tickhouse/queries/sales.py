"""Queries over point-of-sale transaction line items."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tickhouse.functions.dates import utc_midnight
from tickhouse.operators import customers, sales
from tickhouse.plans import sales_reports
from tickhouse.queries.shared_sql import SALES_WITH_GEOGRAPHY, utc_day
from tickhouse.schemas import TABLE_SCHEMAS
from tickhouse.sources import tables
from tickhouse.sources.warehouse import Warehouse

_SUMS = """
    sum(quantity)::BIGINT AS total_quantity_sold,
    sum(total_price)::DECIMAL(28, 2) AS total_revenue"""
_MEASURES = f"""
    count(DISTINCT transaction_id) AS total_transactions,
    count(DISTINCT customer_id) AS unique_customers,
    {_SUMS}, avg(total_price) AS avg_transaction_value"""


def _read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "sales_transactions")


def _read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "sales_customers")


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the sales transactions as an external table and read it by qualified name."""
    warehouse = Warehouse.in_scratch(spark)
    table_name = "sales_transactions"
    warehouse.create_typed_table(
        table_name,
        TABLE_SCHEMAS[table_name],
        "Till lines.",
        tables.table_path(data_dir, table_name),
    )
    return warehouse.table_scan(table_name)


TABLE_SCAN_SQL = "SELECT * FROM sales_transactions"


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten arbitrary line items."""
    return tables.preview_rows(_read_transactions(spark, data_dir))


def customer_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of customers on file."""
    return customers.customer_count(_read_customers(spark, data_dir))


CUSTOMER_COUNT_SQL = (
    "SELECT count(DISTINCT customer_id) AS customer_count FROM sales_customers"
)


def left_join_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join line items to customer details, which are null for unmatched rows."""
    return customers.left_join_customers(
        _read_transactions(spark, data_dir), _read_customers(spark, data_dir)
    )


LEFT_JOIN_CUSTOMERS_SQL = (
    f"SELECT customer_id, * EXCLUDE (customer_id) FROM {SALES_WITH_GEOGRAPHY}"
)


def daily_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transactions, customers, quantity and revenue by day over the full history."""
    return sales.daily_sales_summary(_read_transactions(spark, data_dir))


DAILY_SALES_SUMMARY_SQL = f"""
SELECT {utc_day("date_time")} AS sale_day, {_MEASURES} FROM sales_transactions GROUP BY ALL
"""


def daily_sales_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the daily sales report table with the latest 100 days."""
    return sales_reports.refresh_daily_sales_report(
        Warehouse.in_scratch(spark), _read_transactions(spark, data_dir)
    )


DAILY_SALES_REPORT_JOB_SQL = (
    f"{DAILY_SALES_SUMMARY_SQL} ORDER BY sale_day DESC LIMIT 100"
)


def sales_dashboard_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard dataset of sales by time, geography, product and payment method."""
    return sales_reports.publish_dashboard_dataset(
        Warehouse.in_scratch(spark),
        _read_transactions(spark, data_dir),
        _read_customers(spark, data_dir),
    )


SALES_DASHBOARD_DATASET_SQL = f"""
SELECT date_time, city, state, country, product, payment_method, {_MEASURES}
FROM {SALES_WITH_GEOGRAPHY} GROUP BY ALL
"""


def dashboard_quantity_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the dashboard aggregates to groups with 10 to 50 items sold."""
    transactions = _read_transactions(spark, data_dir)
    totals = sales.totals_by_dimensions(transactions, _read_customers(spark, data_dir))
    return sales.filter_aggregate_range(totals, "total_quantity_sold", 10, 50)


DASHBOARD_QUANTITY_FILTER_SQL = f"""
SELECT date_time, city, state, country, product, payment_method, {_SUMS}
FROM {SALES_WITH_GEOGRAPHY} GROUP BY ALL HAVING total_quantity_sold BETWEEN 10 AND 50
"""


def revenue_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue, as in the dashboard's bar chart."""
    return sales.revenue_by_product(
        _read_transactions(spark, data_dir), _read_customers(spark, data_dir)
    )


REVENUE_BY_PRODUCT_SQL = f"""
SELECT (row_number() OVER (ORDER BY sum(total_revenue) DESC, product))::INTEGER AS revenue_rank,
       product, sum(total_revenue)::DECIMAL(28, 2) AS total_revenue
FROM ({SALES_DASHBOARD_DATASET_SQL}) GROUP BY product
"""


def revenue_and_items_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and items sold by day over the full history."""
    return sales.revenue_and_items_by_day(_read_transactions(spark, data_dir))


REVENUE_AND_ITEMS_BY_DAY_SQL = f"""
SELECT {utc_day("date_time")} AS sale_day, sum(total_price)::DECIMAL(28, 2) AS total_revenue,
       sum(quantity)::BIGINT AS items_sold
FROM sales_transactions GROUP BY ALL
"""


def country_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales to customers in Japan."""
    return sales.country_sales(
        _read_transactions(spark, data_dir), _read_customers(spark, data_dir), "Japan"
    )


COUNTRY_SALES_SQL = f"""
SELECT 'Japan' AS country, count(*) AS line_count, sum(total_price)::DECIMAL(28, 2) AS total_sales
FROM {SALES_WITH_GEOGRAPHY} sale WHERE sale.country = 'Japan'
"""


def payment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of line items by payment method."""
    return sales.payment_distribution(_read_transactions(spark, data_dir))


PAYMENT_DISTRIBUTION_SQL = """
SELECT payment_method, count(*) AS line_count, count(DISTINCT transaction_id) AS transaction_count,
       count(*) / sum(count(*)) OVER () AS line_share
FROM sales_transactions GROUP BY payment_method
"""


def top_selling_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by quantity sold."""
    return sales.top_selling_products(_read_transactions(spark, data_dir))


TOP_SELLING_PRODUCTS_SQL = f"""
SELECT (row_number() OVER (ORDER BY sum(quantity) DESC, product))::INTEGER AS sales_rank, product,
       {_SUMS}
FROM sales_transactions WHERE product IS NOT NULL GROUP BY product QUALIFY sales_rank <= 10
"""


def most_active_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer with the most transactions from December 2025 through February 2026."""
    start = utc_midnight(dt.date(2025, 12, 1))
    end = utc_midnight(dt.date(2026, 3, 1))
    return sales.most_active_customer(_read_transactions(spark, data_dir), start, end)


MOST_ACTIVE_CUSTOMER_SQL = f"""
SELECT customer_id, count(DISTINCT transaction_id) AS transaction_count
FROM sales_transactions
WHERE customer_id IS NOT NULL AND {utc_day("date_time")} BETWEEN '2025-12-01' AND '2026-02-28'
GROUP BY ALL ORDER BY transaction_count DESC, customer_id LIMIT 1
"""
