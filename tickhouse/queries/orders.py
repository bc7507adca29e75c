"""Queries over customer orders."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tickhouse.operators import customers, orders
from tickhouse.sources.tables import read_table

_ORDERS_WITH_CUSTOMERS = "customer_orders JOIN sales_customers USING (customer_id)"
_REVENUE = "round(sum(order_amount), 2)::DECIMAL(28, 2)"


def _read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_orders")


def _read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sales_customers")


def inner_join_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join orders to customer details, dropping unmatched orders."""
    return customers.inner_join_customers(
        _read_orders(spark, data_dir), _read_customers(spark, data_dir)
    )


INNER_JOIN_CUSTOMERS_SQL = f"""
SELECT customer_id, * EXCLUDE (customer_id) FROM {_ORDERS_WITH_CUSTOMERS}
"""


def high_value_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with an amount above 1,000, adding the order year."""
    return orders.high_value_orders(_read_orders(spark, data_dir))


HIGH_VALUE_ORDERS_SQL = """
SELECT order_id, customer_id, order_date, year(order_date)::INTEGER AS order_year,
       round(placed.order_amount, 2)::DECIMAL(18, 2) AS order_amount
FROM customer_orders placed WHERE placed.order_amount > 1000
"""


def previous_month_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the previous month's orders with customer names, as of 15 January 2026."""
    december_orders = orders.previous_month_orders(
        _read_orders(spark, data_dir), as_of=dt.date(2026, 1, 15)
    )
    return orders.with_customer_names(december_orders, _read_customers(spark, data_dir))


PREVIOUS_MONTH_ORDERS_SQL = f"""
SELECT order_id, order_date, customer_id, customer_name, status,
       round(order_amount, 2)::DECIMAL(18, 2) AS order_amount
FROM {_ORDERS_WITH_CUSTOMERS} WHERE order_date BETWEEN '2025-12-01' AND '2025-12-31'
"""


def last_month_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the previous month's total sales, as of 15 March 2026."""
    return orders.last_month_sales(
        _read_orders(spark, data_dir), as_of=dt.date(2026, 3, 15)
    )


LAST_MONTH_SALES_SQL = f"""
SELECT DATE '2026-02-01' AS month_start, {_REVENUE} AS total_sales
FROM customer_orders WHERE order_date BETWEEN '2026-02-01' AND '2026-02-28'
"""


def top_customers_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order revenue by customer name and return the top ten."""
    return orders.top_customers_by_revenue(
        _read_orders(spark, data_dir), _read_customers(spark, data_dir)
    )


TOP_CUSTOMERS_BY_REVENUE_SQL = f"""
SELECT (row_number() OVER (ORDER BY {_REVENUE} DESC, customer_name))::INTEGER AS revenue_rank,
       customer_name, {_REVENUE} AS total_revenue
FROM {_ORDERS_WITH_CUSTOMERS} GROUP BY customer_name QUALIFY revenue_rank <= 10
"""


def region_quarter_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare Q1 and Q2 2025 sales by region."""
    return orders.region_quarter_comparison(
        _read_orders(spark, data_dir), _read_customers(spark, data_dir), 2025
    )


REGION_QUARTER_COMPARISON_SQL = f"""
SELECT sales_region,
       round(sum(order_amount) FILTER (month(order_date) <= 3), 2)::DECIMAL(28, 2) AS q1_sales,
       round(sum(order_amount) FILTER (month(order_date) > 3), 2)::DECIMAL(28, 2) AS q2_sales,
       (q2_sales - q1_sales)::DECIMAL(28, 2) AS sales_change
FROM {_ORDERS_WITH_CUSTOMERS} WHERE order_date BETWEEN '2025-01-01' AND '2025-06-30'
GROUP BY sales_region
"""


def monthly_order_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly revenue with the previous month and the same month of the previous year."""
    return orders.monthly_order_revenue(_read_orders(spark, data_dir))


MONTHLY_ORDER_REVENUE_SQL = f"""
WITH months AS (
    SELECT date_trunc('month', order_date)::DATE AS month_start,
           year(order_date)::INTEGER AS order_year, count(*) AS order_count, {_REVENUE} AS revenue
    FROM customer_orders WHERE order_date IS NOT NULL GROUP BY ALL)
SELECT this.*, month_ago.revenue AS previous_month_revenue,
       year_ago.revenue AS previous_year_revenue
FROM months this
LEFT JOIN months month_ago ON month_ago.month_start = this.month_start - INTERVAL 1 MONTH
LEFT JOIN months year_ago ON year_ago.month_start = this.month_start - INTERVAL 1 YEAR
"""
