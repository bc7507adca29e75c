"""Tests for parameters and edge cases of the sales and order reports."""

import datetime as dt
from collections import Counter
from decimal import Decimal

from tests.helpers import at, day, make_table, rows
from tickhouse.operators import orders, sales
from tickhouse.queries.sales import preview_rows
from tickhouse.sources.tables import read_table


def test_preview_returns_ten_source_rows(spark, data_dir):
    preview = rows(preview_rows(spark, data_dir))
    assert len(preview) == 10
    assert Counter(preview) <= Counter(
        rows(read_table(spark, data_dir, "sales_transactions"))
    )


def test_latest_sales_days_sorts_null_dates_last(spark):
    timestamps = [None, at("2026-01-01"), at("2026-01-03")]
    sales_df = make_table(
        spark, "sales_transactions", [{"date_time": ts} for ts in timestamps]
    )
    expected_days = [day("2026-01-03"), day("2026-01-01"), None]
    for n in (1, 2, 3):
        report = sales.latest_sales_days(sales_df, n).collect()
        assert [row.sale_day for row in report] == expected_days[:n]


def test_daily_revenue_and_items_include_refunds(spark):
    records = [
        {"quantity": 3, "total_price": Decimal(9)},
        {"quantity": -1, "total_price": Decimal(-3)},
    ]
    sales_df = make_table(
        spark, "sales_transactions", records, date_time=at("2026-01-01T23:59")
    )
    assert rows(sales.revenue_by_day(sales_df)) == [(day("2026-01-01"), 6)]
    assert rows(sales.items_sold_by_day(sales_df)) == [(day("2026-01-01"), 2)]


def test_last_month_sales_defaults_to_current_date(spark):
    month_start = dt.datetime.now(dt.timezone.utc).date().replace(day=1)
    prev_month_end = month_start - dt.timedelta(days=1)
    records = [{"order_date": month_start}, {"order_date": prev_month_end}]
    orders_df = make_table(spark, "customer_orders", records, order_amount=Decimal(5))
    assert rows(orders.last_month_sales(orders_df)) == [
        (prev_month_end.replace(day=1), 5)
    ]
    assert rows(orders.last_month_sales(orders_df, day("2001-01-31"))) == [
        (day("2000-12-01"), None)
    ]


def test_top_customers_groups_by_name_and_rounds_after_summing(spark):
    records = [{"customer_id": 1}, {"customer_id": 2}, {"customer_id": 9}]
    orders_df = make_table(
        spark, "customer_orders", records, order_amount=Decimal("0.004")
    )
    customers_df = make_table(
        spark, "sales_customers", records[:2], customer_name="Sam"
    )
    assert rows(orders.top_customers_by_revenue(orders_df, customers_df)) == [
        (1, "Sam", Decimal("0.01"))
    ]
