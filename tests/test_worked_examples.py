"""Test the built-in queries on small inputs against hand-calculated results."""

import datetime as dt
import math
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tests.helpers import NAN, assert_same_rows, at, day, rows
from tickhouse.operators.sales import latest_sales_days
from tickhouse.queries import market, orders, risk
from tickhouse.schemas import TABLE_SCHEMAS
from tickhouse.sources.tables import table_path

PRODUCT = {"product_code": "P", "sub_category": "Futures", "product_group": "G"}
ANNUALISATION_FACTOR = math.sqrt(252)


def jan(day_of_year: int) -> dt.date:
    """Return the date for a day of the year in 2026; for example, 32 is 1 February."""
    return day("2025-12-31") + dt.timedelta(days=day_of_year)


@pytest.fixture
def given(tmp_path):
    """``given(table, columns, *records, **defaults)`` writes an input table."""

    def write_table(table: str, columns: str, *records: tuple, **defaults) -> None:
        data = [
            defaults | dict(zip(columns.split(), record, strict=True))
            for record in records
        ]
        arrow_table = pa.Table.from_pylist(data, to_arrow_schema(TABLE_SCHEMAS[table]))
        pq.write_table(arrow_table, table_path(tmp_path, table))

    return write_table


@pytest.fixture
def expect(spark, tmp_path):
    return lambda query, *expected: assert_same_rows(
        rows(query(spark, str(tmp_path))), expected
    )


def test_segment_volume_share(given, expect):
    given(
        "daily_stats",
        "report_date category traded_contracts volume_eur",
        (jan(5), "Rates", 1, 10),
        (jan(5), "Rates", 2, 5),
        (jan(6), "Rates", NAN, 15),
        (jan(6), None, None, 10),
        (jan(32), "Rates", 4, 0),
        **PRODUCT,
    )
    expect(
        market.segment_volume_share,
        (jan(1), "Rates", 2, 3.0, 30.0, 0.75),
        (jan(1), None, 1, None, 10.0, 0.25),
        (jan(32), "Rates", 1, 4.0, 0.0, None),
    )


def test_market_sentiment(given, expect):
    ratios = [(1, 1), (1, 3), (2, NAN), (3, 4), (9, 6), (10, 0), (11, 3), (12, 7)]
    given(
        "daily_stats",
        "report_date pc_ratio",
        *((jan(n), r) for n, r in ratios),
        **PRODUCT,
    )
    expect(
        market.market_sentiment,
        (jan(1), None, 2.0, 0.5, 2.0),
        (jan(3), None, 4.0, 1.0, 3.0),
        (jan(9), None, 6.0, 1.0, 4.0),
        (jan(10), None, 0.0, 0.0, 3.0),
        (jan(11), None, 3.0, 1.0, 3.0),
        (jan(12), None, 7.0, 1.0, 4.0),
    )


def test_top_movers_rank_change(given, expect):
    friday = [(jan(2), f"P{n:02}", 100.0 - n) for n in range(1, 26)]
    monday = [
        (jan(5), "P25", 60),
        (jan(5), "P25", 20),
        (jan(5), "NEW", 80),
        (jan(5), "P01", None),
    ]
    given(
        "daily_stats",
        "report_date product_code volume_eur",
        *friday,
        *monday,
        **PRODUCT,
    )
    expect(
        market.top_movers_rank_change,
        *((jan(2), n, f"P{n:02}", 100.0 - n, None, None) for n in range(1, 21)),
        (jan(5), 1, "NEW", 80.0, None, None),
        (jan(5), 2, "P25", 80.0, 25, 5.0),
        (jan(5), 3, "P01", None, 1, None),
    )


def test_month_to_date_reconciliation(given, expect):
    given(
        "daily_stats",
        "report_date traded_contracts traded_contracts_month",
        (jan(5), 10, 10.5),
        (jan(6), 5, 15),
        (jan(6), 5, 15),
        (jan(7), NAN, 15),
        (jan(8), 1, NAN),
        (jan(33), 2, 2),
        **PRODUCT,
    )
    expect(
        market.month_to_date_reconciliation,
        (jan(6), "P", 15.0, 20.0, -5.0),
        (jan(7), "P", 15.0, 20.0, -5.0),
    )


def test_subtotal_reconciliation(given, expect):
    given(
        "daily_stats",
        "product_group product_code sub_category traded_contracts volume_eur",
        ("even", None, "Sum", 3, 30.5),
        ("even", "A", "Futures", 1, 10),
        ("even", "B", "Futures", 2, 20),
        ("even", "--", "Futures", 99, 99),
        ("short", "--", "Sum", 1, NAN),
        ("no subtotal", "C", "Futures", 1, 1),
        report_date=jan(5),
    )
    expect(
        market.subtotal_reconciliation,
        (jan(5), "even", 3.0, 3.0, 30.5, 30.0, True),
        (jan(5), "short", 1.0, 0.0, 0.0, 0.0, False),
    )


def test_product_attribute_history(given, expect):
    names = [(1, "Old"), (5, "Old"), (5, None), (6, "Old"), (6, "Renamed"), (7, "Old")]
    given(
        "daily_stats",
        "report_date product_name",
        *((jan(n), x) for n, x in names),
        **PRODUCT,
    )
    expect(
        market.product_attribute_history,
        ("P", 1, "Old", None, "Futures", "G", jan(1), jan(6)),
        ("P", 2, "Renamed", None, "Futures", "G", jan(6), jan(7)),
        ("P", 3, "Old", None, "Futures", "G", jan(7), None),
    )


def test_risk_metrics(given, expect):
    # A's returns are +10%, -20% and +40%, with mean 0.1 and standard deviation 0.3. Only the last
    # two fall within the 30-day window ending on 27 February.
    initial_load = at("2026-03-01")
    restated_load = at("2026-03-02")
    given(
        "ticker_prices",
        "ticker price_date close_price loaded_at",
        ("A", jan(27), 100, initial_load),
        ("A", jan(28), 1, initial_load),
        ("A", jan(28), 110, restated_load),
        ("A", jan(29), 88, initial_load),
        ("A", jan(29), NAN, restated_load),
        ("A", jan(40), 123.2, initial_load),
        ("B", jan(28), 5, initial_load),
        ("B", jan(29), 5, initial_load),
    )
    expect(
        risk.risk_volatility,
        ("A", 30, 2, 0.3 * math.sqrt(2) * ANNUALISATION_FACTOR),
        *(("A", days, 3, 0.3 * ANNUALISATION_FACTOR) for days in (90, 365)),
        *(("B", days, 1, None) for days in (30, 90, 365)),
    )
    expect(
        risk.risk_value_at_risk,
        ("A", Decimal("0.95"), 3, 0.2 - 0.1 * 0.3),
        ("A", Decimal("0.99"), 3, 0.2 - 0.02 * 0.3),
        *(("B", Decimal(confidence), 1, None) for confidence in ("0.95", "0.99")),
    )
    expect(
        risk.risk_sharpe_ratio,
        ("A", 3, 0.1, ANNUALISATION_FACTOR / 3),
        ("B", 1, 0.0, None),
    )
    expect(
        risk.risk_max_drawdown,
        ("A", 4, 0.2, jan(28), jan(29)),
        ("B", 2, 0.0, None, None),
    )
    expect(
        risk.portfolio_daily_index,
        (jan(28), 1, 0.1, 1.1, 0.0),
        (jan(29), 2, -0.1, 0.99, 0.1),
        (jan(40), 1, 0.4, 1.386, 0.0),
    )


def test_value_at_risk_backtest(given, expect):
    # After losses of 50%, 50%, 30% and 10%, the VaR is 0.05 * 30% + 0.95 * 10% = 11%. A loss of
    # 12% breaches it and raises it to 12.9%, which a loss of 12.8% does not breach.
    returns = [0.0] * 56 + [-0.5, -0.5, -0.3, -0.1, -0.12, -0.128]
    prices = [100.0]
    for daily_return in returns:
        prices.append(prices[-1] * (1 + daily_return))
    history = ((jan(n), price) for n, price in enumerate(prices))
    given(
        "ticker_prices",
        "price_date close_price",
        *history,
        ticker="A",
        loaded_at=at("2026-04-01"),
    )
    expect(risk.value_at_risk_backtest, ("A", 2, 1, 0.5, jan(61)))


def test_region_quarter_comparison(given, expect):
    given(
        "sales_customers",
        "customer_id sales_region",
        (1, "North"),
        (1, "North"),
        (2, None),
    )
    given(
        "customer_orders",
        "customer_id order_date order_amount",
        (1, day("2025-03-31"), Decimal("1.0025")),
        (1, day("2025-04-01"), Decimal("-0.0025")),
        (1, day("2025-07-01"), Decimal(99)),
        (2, day("2025-06-30"), Decimal(5)),
        (3, day("2025-01-01"), Decimal(99)),
    )
    expect(
        orders.region_quarter_comparison,
        ("North", Decimal("2.01"), Decimal("-0.01"), Decimal("-2.02")),
        (None, None, Decimal(5), None),
    )


def test_monthly_order_revenue(given, expect):
    given(
        "customer_orders",
        "order_date order_amount",
        (day("2025-01-31"), Decimal("1.005")),
        (day("2025-01-01"), None),
        (day("2025-12-15"), Decimal(2)),
        (day("2026-01-02"), Decimal(3)),
        (None, Decimal(99)),
    )
    expect(
        orders.monthly_order_revenue,
        (day("2025-01-01"), 2025, 2, Decimal("1.01"), None, None),
        (day("2025-12-01"), 2025, 1, Decimal(2), None, None),
        (day("2026-01-01"), 2026, 1, Decimal(3), Decimal(2), Decimal("1.01")),
    )


@pytest.mark.parametrize("n", [1, 2, 3, 4])
def test_latest_sales_days_supports_dates_after_year_9999(spark, n):
    seconds = F.explode(F.lit([300_000_000_000, 0, -9_223_372_036_854]))
    transactions = (
        spark.range(1)
        .select(seconds.alias("seconds"))
        .selectExpr(
            "timestamp_seconds(seconds) AS date_time",
            *(
                f"1 AS {name}"
                for name in ("transaction_id", "customer_id", "quantity", "total_price")
            ),
        )
    )
    days = latest_sales_days(transactions, n).select(F.unix_date("sale_day")).collect()
    assert [epoch_day for (epoch_day,) in days] == [3_472_222, 0, -106_751_992][:n]
