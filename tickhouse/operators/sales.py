"""Sales line items: daily summaries, the dashboard dataset and analytical queries."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickhouse.functions.dates import SECONDS_PER_DAY, utc_date
from tickhouse.functions.numbers import round_money
from tickhouse.operators.customers import (
    count_customer_duplicates,
    left_join_customers,
    weighted_sum,
)
from tickhouse.operators.ranking import largest_first, add_global_rank, top_n_overall
from tickhouse.operators.skew import (
    aggregate_with_distinct_counts,
    estimate_salt_counts,
)

GEOGRAPHY = ("city", "state", "country")
DASHBOARD_KEYS = ("date_time", *GEOGRAPHY, "product", "payment_method")
DISTINCT_COUNTS = {
    "total_transactions": "transaction_id",
    "unique_customers": "customer_id",
}


def daily_sales_summary(transactions: DataFrame) -> DataFrame:
    """Aggregate transactions, customers, quantity and revenue per UTC day.

    Line items with a null date form a single group.
    """
    return transactions.groupBy(_sale_day()).agg(
        *(
            F.count_distinct(column).alias(name)
            for name, column in DISTINCT_COUNTS.items()
        ),
        F.sum("quantity").alias("total_quantity_sold"),
        F.sum("total_price").alias("total_revenue"),
        _mean_line_revenue(F.sum("total_price"), F.count("total_price")),
    )


def latest_sales_days(transactions: DataFrame, n: int = 100) -> DataFrame:
    """Return the :func:`daily_sales_summary` for the latest ``n`` days with sales, newest first.

    The date column is scanned first, so older rows are filtered out before the distinct counts.
    """
    newest_first = F.desc_nulls_last("sale_day")
    # Collect dates as epoch days, because Spark's date range is much wider than Python's.
    epoch_days = transactions.select(F.unix_date(_sale_day()).alias("sale_day"))
    days = epoch_days.dropna().distinct().orderBy(newest_first).take(n + 1)
    if 0 < n < len(days):
        cutoff = F.timestamp_seconds(F.lit(days[n - 1].sale_day * SECONDS_PER_DAY))
        transactions = transactions.filter(F.col("date_time") >= cutoff)
    return daily_sales_summary(transactions).orderBy(newest_first).limit(n)


def sales_by_dimensions(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Build the dashboard dataset: sales by time, customer geography, product and payment method.

    Sales with no matching customer are kept, with null geography. The two sums are additive across
    rows; the distinct counts and the mean are not.
    """
    priced_line_count = weighted_sum(F.col("total_price").isNotNull().cast("int"))
    return aggregate_with_distinct_counts(
        _with_geography(transactions, customers),
        DASHBOARD_KEYS,
        DISTINCT_COUNTS,
        [
            *_weighted_totals(),
            _mean_line_revenue(weighted_sum("total_price"), priced_line_count),
        ],
        # A group can be hot only if its transaction-side keys are, so detecting skew needs no join.
        estimate_salt_counts(
            transactions, [key for key in DASHBOARD_KEYS if key not in GEOGRAPHY]
        ),
    )


def totals_by_dimensions(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the quantity and revenue of :func:`sales_by_dimensions`, skipping costlier measures."""
    joined = _with_geography(transactions, customers)
    return joined.groupBy(*DASHBOARD_KEYS).agg(*_weighted_totals())


def filter_aggregate_range(
    aggregated: DataFrame, column: str, low: float, high: float
) -> DataFrame:
    """Keep the groups whose total in ``column`` is between ``low`` and ``high``, inclusive."""
    return aggregated.filter(F.col(column).between(low, high))


def revenue_by_product(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Rank all products by their dashboard revenue, without building the dashboard dataset."""
    product_sales = _preaggregate_by_customer(transactions, "product")
    joined = product_sales.join(
        count_customer_duplicates(customers), "customer_id", "left"
    )
    revenue = round_money(weighted_sum("total_price")).alias("total_revenue")
    order = largest_first("total_revenue", "product")
    return add_global_rank(
        joined.groupBy("product").agg(revenue), order, "revenue_rank"
    )


def sales_by_day_and_country(
    transactions: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate line count, quantity and revenue of dated sales by UTC day and customer country."""
    daily = _preaggregate_by_customer(
        transactions.filter(F.col("date_time").isNotNull()), _sale_day()
    )
    return (
        daily.join(
            count_customer_duplicates(customers, "country"), "customer_id", "left"
        )
        .groupBy("sale_day", "country")
        .agg(weighted_sum("lines").alias("line_count"), *_weighted_totals())
    )


def country_sales(
    transactions: DataFrame, customers: DataFrame, country: str
) -> DataFrame:
    """Return one row with the line count and total sales for customers in ``country``."""
    country_customers = count_customer_duplicates(
        customers.filter(F.col("country") == country)
    )
    joined = _preaggregate_by_customer(transactions).join(
        country_customers, "customer_id"
    )
    return joined.agg(
        F.lit(country).alias("country"),
        F.zeroifnull(weighted_sum("lines")).alias("line_count"),
        round_money(weighted_sum("total_price")).alias("total_sales"),
    )


def revenue_and_items_by_day(transactions: DataFrame) -> DataFrame:
    """Sum revenue and items sold per UTC day. Null dates form one group, so totals reconcile."""
    return transactions.groupBy(_sale_day()).agg(
        F.sum("total_price").alias("total_revenue"),
        F.sum("quantity").alias("items_sold"),
    )


def revenue_by_day(transactions: DataFrame) -> DataFrame:
    """Sum revenue per UTC day."""
    return revenue_and_items_by_day(transactions).drop("items_sold")


def items_sold_by_day(transactions: DataFrame) -> DataFrame:
    """Sum items sold per UTC day."""
    return revenue_and_items_by_day(transactions).drop("total_revenue")


def payment_distribution(transactions: DataFrame) -> DataFrame:
    """Count line items and transactions per payment method, with its share of all line items."""
    total_line_count = transactions.agg(F.count("*")).scalar()
    return (
        transactions.groupBy("payment_method")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("transaction_id").alias("transaction_count"),
        )
        .withColumn("line_share", F.col("line_count") / total_line_count)
    )


def top_selling_products(transactions: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` products by quantity sold."""
    totals = (
        transactions.filter(F.col("product").isNotNull())
        .groupBy("product")
        .agg(
            F.sum("quantity").alias("total_quantity_sold"),
            F.sum("total_price").alias("total_revenue"),
        )
    )
    return top_n_overall(
        totals, largest_first("total_quantity_sold", "product"), n, "sales_rank"
    )


def most_active_customer(
    transactions: DataFrame, start: dt.datetime, end: dt.datetime
) -> DataFrame:
    """Return the customer with the most transactions in the half-open interval ``[start, end)``."""
    in_period = (F.col("date_time") >= start) & (F.col("date_time") < end)
    return (
        transactions.filter(in_period & F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count_distinct("transaction_id").alias("transaction_count"))
        .orderBy(*largest_first("transaction_count", "customer_id"))
        .limit(1)
    )


def _sale_day() -> Column:
    return utc_date("date_time").alias("sale_day")


def _with_geography(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    return left_join_customers(
        transactions, count_customer_duplicates(customers, *GEOGRAPHY)
    )


def _weighted_totals() -> list[Column]:
    return [
        weighted_sum("quantity").alias("total_quantity_sold"),
        round_money(weighted_sum("total_price")).alias("total_revenue"),
    ]


def _mean_line_revenue(revenue: Column, line_count: Column) -> Column:
    """Return mean revenue per line item. ``avg`` of a decimal would round it to six places."""
    return F.try_divide(revenue.cast("double"), line_count).alias(
        "avg_transaction_value"
    )


def _preaggregate_by_customer(
    transactions: DataFrame, *keys: Column | str
) -> DataFrame:
    """Pre-aggregate line items before a join, reducing even the largest customer to a few rows."""
    return transactions.groupBy("customer_id", *keys).agg(
        F.count("*").alias("lines"),
        F.sum("quantity").alias("quantity"),
        F.sum("total_price").alias("total_price"),
    )
