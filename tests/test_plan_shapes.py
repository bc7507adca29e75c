"""Physical plan properties that the queries rely on at scale."""

import re

import pytest

from tests.helpers import physical_plan
from tickhouse.operators.market import daily_trading
from tickhouse.operators.messages import (
    build_ingest_receipts,
    ingest_json_arrays,
    ingest_json_records,
)
from tickhouse.queries import market, orders, profiling, reports, risk, sales
from tickhouse.sources.tables import read_table


@pytest.fixture
def plan_of(spark, sample_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    return lambda query: physical_plan(query(spark, sample_dir))


def test_cleaning_needs_no_shuffle(spark, sample_dir, plan_of):
    assert "Exchange" not in physical_plan(
        daily_trading(read_table(spark, sample_dir, "daily_stats"))
    )
    assert "Exchange" not in plan_of(reports.report_numbers_typed)


def test_each_payload_is_parsed_once_and_not_shuffled(spark, sample_dir):
    messages = read_table(spark, sample_dir, "ingest_messages")
    results = (
        *ingest_json_records(messages),
        *ingest_json_arrays(messages),
        build_ingest_receipts(messages),
    )
    for plan in map(physical_plan, results):
        assert plan.count("parseJson") == 1
        assert "Exchange" not in plan


@pytest.mark.parametrize(
    "query, pushed",
    [
        (orders.last_month_sales, "GreaterThanOrEqual(order_date,2026-02-01)"),
        (orders.previous_month_orders, "LessThan(order_date,2026-01-01)"),
        (orders.high_value_orders, "GreaterThan(order_amount,1000"),
        (orders.region_quarter_comparison, "LessThanOrEqual(order_date,2025-06-30)"),
        (sales.country_sales, "EqualTo(country,Japan)"),
        (sales.most_active_customer, "GreaterThanOrEqual(date_time,"),
        (risk.risk_max_drawdown, "GreaterThanOrEqual(price_date,2025-09-01)"),
        (market.top_movers, "Not(EqualTo(sub_category,Sum))"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan_of, query, pushed):
    assert pushed in plan_of(query)


def test_unused_distinct_counts_are_not_computed(plan_of):
    assert "Expand" not in plan_of(sales.dashboard_quantity_filter)


@pytest.mark.parametrize(
    "query", [market.top_movers, profiling.column_value_dictionary]
)
def test_rankings_apply_window_group_limit_before_shuffle(plan_of, query):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(query))


@pytest.mark.parametrize(
    "query",
    [
        risk.risk_volatility,
        risk.risk_value_at_risk,
        risk.risk_sharpe_ratio,
        risk.risk_max_drawdown,
        risk.value_at_risk_backtest,
        risk.weighted_volatility,
    ],
)
def test_risk_metrics_scan_once_and_reuse_ticker_partitioning(plan_of, query):
    plan = plan_of(query)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 2)


@pytest.mark.parametrize(
    "query",
    [
        sales.payment_distribution,
        market.top_movers_rank_change,
        risk.risk_report_requests,
        profiling.approx_column_profile,
    ],
)
def test_plans_have_no_cross_joins_or_python_udfs(plan_of, as_if_large, query):
    assert not re.search("Cartesian|NestedLoop|Python|InArrow|InPandas", plan_of(query))
