"""Order reports. Sums use unrounded amounts and are rounded to two decimal places at the end."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickhouse.functions.dates import month_start, order_year, truncate_date
from tickhouse.functions.numbers import round_money
from tickhouse.operators.customers import (
    count_customer_duplicates,
    inner_join_customers,
    weighted_sum,
)
from tickhouse.operators.ranking import largest_first, top_n_overall


def high_value_orders(orders: DataFrame, threshold: int | Decimal = 1000) -> DataFrame:
    """Return orders whose unrounded amount is strictly above ``threshold``, with the order year."""
    return orders.filter(F.col("order_amount") > threshold).select(
        "order_id",
        "customer_id",
        "order_date",
        order_year("order_date").alias("order_year"),
        _rounded_amount(),
    )


def previous_month_orders(orders: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Return orders from the previous calendar month relative to ``as_of`` (today by default)."""
    date = F.col("order_date")
    return orders.filter(
        (date >= month_start(as_of, months_back=1)) & (date < month_start(as_of))
    )


def with_customer_names(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Join orders to customer names, one row per matching customer row. Drop unmatched orders."""
    return inner_join_customers(
        orders, customers.select("customer_id", "customer_name")
    ).select(
        "order_id",
        "order_date",
        "customer_id",
        "customer_name",
        "status",
        _rounded_amount(),
    )


def last_month_sales(orders: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Sum :func:`previous_month_orders` into one row. The total is null if there are no orders."""
    return previous_month_orders(orders, as_of).agg(
        month_start(as_of, months_back=1).alias("month_start"),
        round_money(F.sum("order_amount")).alias("total_sales"),
    )


def top_customers_by_revenue(
    orders: DataFrame, customers: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top ``n`` customer names by revenue, combining customers with the same name."""
    revenue = (
        orders.groupBy("customer_id")
        .agg(F.sum("order_amount").alias("amount"))
        .join(count_customer_duplicates(customers, "customer_name"), "customer_id")
        .groupBy("customer_name")
        .agg(round_money(weighted_sum("amount")).alias("total_revenue"))
    )
    return top_n_overall(
        revenue, largest_first("total_revenue", "customer_name"), n, "revenue_rank"
    )


def region_quarter_comparison(
    orders: DataFrame, customers: DataFrame, year: int
) -> DataFrame:
    """Return each sales region's Q1 and Q2 sales for ``year``, and the change between them."""
    quarters = {"q1_sales": 1, "q2_sales": 2}
    quarterly_sums = [
        F.sum(F.when(F.quarter("order_date") == quarter, F.col("order_amount"))).alias(
            name
        )
        for name, quarter in quarters.items()
    ]
    return (
        orders.filter(
            F.col("order_date").between(dt.date(year, 1, 1), dt.date(year, 6, 30))
        )
        .groupBy("customer_id")
        .agg(*quarterly_sums)
        .join(count_customer_duplicates(customers, "sales_region"), "customer_id")
        .groupBy("sales_region")
        .agg(*(round_money(weighted_sum(name)).alias(name) for name in quarters))
        .withColumn("sales_change", round_money(F.col("q2_sales") - F.col("q1_sales")))
    )


def monthly_order_revenue(orders: DataFrame) -> DataFrame:
    """Return monthly revenue alongside the revenue exactly one and twelve months earlier."""
    monthly_totals = (
        orders.filter(F.col("order_date").isNotNull())
        .groupBy(truncate_date("order_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("order_count"),
            round_money(F.sum("order_amount")).alias("revenue"),
        )
    )
    # The unpartitioned window has one row per month. Range frames return null for missing months.
    month_window = Window.orderBy(12 * F.year("month_start") + F.month("month_start"))
    return monthly_totals.select(
        "month_start",
        order_year("month_start").alias("order_year"),
        "order_count",
        "revenue",
        F.max("revenue")
        .over(month_window.rangeBetween(-1, -1))
        .alias("previous_month_revenue"),
        F.max("revenue")
        .over(month_window.rangeBetween(-12, -12))
        .alias("previous_year_revenue"),
    )


def _rounded_amount() -> Column:
    return round_money("order_amount", precision=18).alias("order_amount")
