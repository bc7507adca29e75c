"""Tests that compare risk metrics with NumPy reference implementations."""

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest

from tests.helpers import assert_same_rows, at, day, make_table, rows
from tickhouse.operators import risk
from tickhouse.queries.risk import risk_report_requests
from tickhouse.sources.tables import read_table


def _returns_by_ticker(prices) -> dict[str, dict[dt.date, float]]:
    closes = defaultdict(dict)
    for ticker, date, _, price in rows(
        prices, "ticker", "price_date", "loaded_at", "close_price"
    ):
        if price is not None and 0 < price < math.inf:
            closes[ticker][date] = price
    returns = defaultdict(dict)
    by_date = defaultdict(list)
    for ticker, history in closes.items():
        for prev_date, date in zip(history, list(history)[1:]):
            returns[ticker][date] = history[date] / history[prev_date] - 1
            by_date[date].append(returns[ticker][date])
    returns["PORTFOLIO"] = {date: np.mean(by_date[date]) for date in sorted(by_date)}
    return returns


def _reference_risk_metrics(returns: list[float], confidence: float | None) -> tuple:
    if len(returns) < 2:
        return len(returns), None, None, None, None
    stddev = np.std(returns, ddof=1)
    wealth_index = np.cumprod([1, *(1 + r for r in returns)])
    return (
        len(returns),
        stddev * math.sqrt(252),
        np.mean(returns) / stddev * math.sqrt(252) if len(set(returns)) > 1 else None,
        -np.quantile(returns, 1 - confidence) if 0 < (confidence or 0) < 1 else None,
        (1 - wealth_index / np.maximum.accumulate(wealth_index)).max(),
    )


def test_risk_reports_match_reference_implementation(spark, data_dir):
    returns = _returns_by_ticker(read_table(spark, data_dir, "ticker_prices"))
    calls = read_table(spark, data_dir, "tool_calls").filter("tool_name = 'risk'")
    expected = []
    for call_id, called_at, _, ticker, lookback_days, confidence, *_ in rows(calls):
        returns_by_age = {
            (called_at.date() - date).days: r for date, r in returns[ticker].items()
        }
        period_returns = [
            r for age, r in returns_by_age.items() if 0 <= age < (lookback_days or 0)
        ]
        expected.append(
            (
                call_id,
                ticker,
                *_reference_risk_metrics(period_returns, confidence),
                risk.METHODOLOGY,
            )
        )
    assert_same_rows(rows(risk_report_requests(spark, data_dir)), expected)


@pytest.mark.parametrize("decay, days", [(0.94, 13_000), (0.01, 100)])
def test_ewma_volatility_matches_recurrence_across_blocks(spark, decay, days):
    closes = np.cumprod(1 + np.random.default_rng(3).normal(0, 0.02, days))
    # Hold the price constant for the last fifth, so its variance comes only from earlier returns.
    closes[-days // 5 :] = closes[-days // 5]
    records = [
        {"price_date": day("1985-01-01") + dt.timedelta(days=n), "close_price": close}
        for n, close in enumerate(closes.tolist())
    ]
    prices = make_table(
        spark, "ticker_prices", records, ticker="T", loaded_at=at("2026-01-01")
    )

    variances = []
    for r in closes[1:] / closes[:-1] - 1:
        variances.append(
            decay * variances[-1] + (1 - decay) * r * r if variances else r * r
        )
    actual = [row[2] for row in rows(risk.ewma_volatility(prices, decay))]
    np.testing.assert_allclose(actual, np.sqrt(252 * np.array(variances)), rtol=1e-9)
