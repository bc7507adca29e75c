"""Risk metrics for all tickers and risk reports requested by analysts."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickhouse.operators import risk
from tickhouse.sources.tables import read_table

AS_OF = dt.date(2026, 2, 27)
PERIOD_DAYS = 180

_DEDUPLICATED_PRICES = """(
    SELECT ticker, price_date, arg_max(close_price, loaded_at) AS price
    FROM ticker_prices WHERE close_price > 0 AND isfinite(close_price) GROUP BY ALL)"""

_RETURNS = f"""(
    SELECT ticker, price_date,
           price / lag(price) OVER (PARTITION BY ticker ORDER BY price_date) - 1 AS r
    FROM {_DEDUPLICATED_PRICES} QUALIFY r IS NOT NULL)"""

# Returns per ticker in the lookback period; a ticker with none keeps one row with a null return.
_PERIOD_RETURNS = f"""(
    FROM (SELECT DISTINCT ticker FROM ticker_prices)
    LEFT JOIN (FROM {_RETURNS} WHERE price_date BETWEEN '2025-09-01' AND '2026-02-27')
    USING (ticker))"""


def _read_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ticker_prices")


def risk_report_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a risk report for each request, covering one ticker or the whole portfolio."""
    requests = read_table(spark, data_dir, "tool_calls").filter(
        F.col("tool_name") == "risk"
    )
    return risk.risk_report(_read_prices(spark, data_dir), requests)


def risk_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annualised volatility per ticker over 30, 90 and 365 days."""
    return risk.risk_volatility(
        _read_prices(spark, data_dir), AS_OF, periods=[30, 90, 365]
    )


RISK_VOLATILITY_SQL = f"""
SELECT asked.ticker, period_days, count(r) AS return_count, stddev_samp(r) * sqrt(252) AS volatility
FROM (SELECT DISTINCT ticker, unnest([30, 90, 365]) AS period_days FROM ticker_prices) asked
LEFT JOIN {_RETURNS} known ON known.ticker = asked.ticker
    AND DATE '2026-02-27' - price_date BETWEEN 0 AND period_days - 1
GROUP BY ALL
"""


def risk_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-day historical value at risk (VaR) per ticker at 95% and 99% confidence."""
    confidence_levels = [Decimal("0.95"), Decimal("0.99")]
    metrics = risk.risk_value_at_risk(
        _read_prices(spark, data_dir), AS_OF, PERIOD_DAYS, confidence_levels
    )
    return metrics.withColumn(
        "confidence_level", F.col("confidence_level").cast("decimal(3,2)")
    )


RISK_VALUE_AT_RISK_SQL = " UNION ALL ".join(f"""
    SELECT ticker, {level}::DECIMAL(3, 2) AS confidence_level, count(r) AS return_count,
           if(count(r) >= 2, -quantile_cont(r, 1 - {level}), NULL) AS value_at_risk
    FROM {_PERIOD_RETURNS} GROUP BY ticker""" for level in ["0.95", "0.99"])


def risk_sharpe_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the annualised Sharpe ratio per ticker."""
    return risk.risk_sharpe_ratio(_read_prices(spark, data_dir), AS_OF, PERIOD_DAYS)


RISK_SHARPE_RATIO_SQL = f"""
SELECT ticker, count(r) AS return_count, avg(r) AS mean_return,
       if(min(r) < max(r), avg(r) / stddev_samp(r) * sqrt(252), NULL) AS sharpe_ratio
FROM {_PERIOD_RETURNS} GROUP BY ticker
"""


def risk_max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum drawdown per ticker, with its peak and trough dates."""
    return risk.risk_max_drawdown(_read_prices(spark, data_dir), AS_OF, PERIOD_DAYS)


RISK_MAX_DRAWDOWN_SQL = f"""
WITH peaks AS (
    SELECT *, max(price) OVER (PARTITION BY ticker ORDER BY price_date) AS peak
    FROM {_DEDUPLICATED_PRICES} WHERE price_date BETWEEN '2025-09-01' AND '2026-02-27')
SELECT ticker, count(*) OVER (PARTITION BY ticker) AS price_count, 1 - price / peak AS max_drawdown,
       if(max_drawdown > 0, min(price_date) OVER (PARTITION BY ticker, peak), NULL) AS peak_date,
       if(max_drawdown > 0, price_date, NULL) AS trough_date
FROM peaks
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY max_drawdown DESC, price_date) = 1
"""


def portfolio_daily_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the equally weighted portfolio's daily return, index value and drawdown."""
    return risk.portfolio_daily_index(_read_prices(spark, data_dir))


PORTFOLIO_DAILY_INDEX_SQL = f"""
SELECT *, 1 - index_value / greatest(max(index_value) OVER (ORDER BY price_date), 1) AS drawdown
FROM (
    SELECT price_date, count(*) AS ticker_count, avg(r) AS portfolio_return,
           product(1 + avg(r)) OVER (ORDER BY price_date) AS index_value
    FROM {_RETURNS} GROUP BY price_date)
"""


def value_at_risk_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each ticker's breaches of the 95% VaR estimated from its previous 60 returns."""
    return risk.value_at_risk_backtest(_read_prices(spark, data_dir))


VALUE_AT_RISK_BACKTEST_SQL = f"""
SELECT ticker, count(*) AS tested_days, count(*) FILTER (breach) AS breach_count,
       breach_count / tested_days AS breach_rate,
       max(price_date) FILTER (breach) AS last_breach_date
FROM (
    SELECT *, list_sort(list(r) OVER earlier) AS past,
           r < 0.05 * past[3] + 0.95 * past[4] - 1e-12 AS breach
    FROM {_RETURNS}
    WINDOW earlier AS (
        PARTITION BY ticker ORDER BY price_date ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING))
WHERE len(past) = 60 GROUP BY ticker
"""


def weighted_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponentially weighted moving average (EWMA) volatility per ticker and date."""
    return risk.ewma_volatility(_read_prices(spark, data_dir))


WEIGHTED_VOLATILITY_SQL = f"""
SELECT ticker, price_date,
       sqrt(252 * list_reduce(squares, lambda old, new: 0.94 * old + 0.06 * new)) AS volatility
FROM (
    SELECT *, list(r * r) OVER (PARTITION BY ticker ORDER BY price_date) AS squares FROM {_RETURNS})
"""
