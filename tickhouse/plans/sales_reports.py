"""Scheduled refreshes of the sales tables. Each run overwrites its target table."""

from pyspark.sql import DataFrame

from tickhouse.operators import profiling, sales
from tickhouse.sources.warehouse import Warehouse


def refresh_daily_sales_report(
    warehouse: Warehouse, transactions: DataFrame, num_days: int = 100
) -> DataFrame:
    """Write the summary of the latest ``num_days`` days with sales and return it newest first."""
    report = warehouse.materialize_view(
        sales.latest_sales_days(transactions, num_days),
        "daily_sales_report",
        f"Transactions, customers, quantity and revenue of the latest {num_days} days.",
    )
    return report.orderBy("sale_day", ascending=False).limit(num_days)


def publish_dashboard_dataset(
    warehouse: Warehouse,
    transactions: DataFrame,
    customers: DataFrame,
    table_name: str = "sales_dashboard",
) -> DataFrame:
    """Publish the aggregate table that the dashboard's charts and filters read."""
    comment = "Sales by time, customer geography, product and payment method."
    dataset = sales.sales_by_dimensions(transactions, customers)
    return warehouse.materialize_view(dataset, table_name, comment)


def refresh_customer_sketches(
    warehouse: Warehouse, transactions: DataFrame
) -> DataFrame:
    """Write the daily sketches used to estimate distinct customer counts over any period."""
    return warehouse.materialize_view(
        profiling.daily_customer_sketches(transactions),
        "daily_customer_sketches",
        "A mergeable sketch of each product's customers per day.",
    )
