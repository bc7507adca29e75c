"""Risk metrics computed from daily closing prices.

Restated prices are first deduplicated by an aggregation. This leaves at most one row per ticker and
calendar day, regardless of input volume, which bounds the size of every window and array below.
"""

import datetime as dt
import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickhouse.functions import series
from tickhouse.functions.columns import evaluate_once
from tickhouse.functions.dates import utc_date, within_days
from tickhouse.functions.numbers import is_finite_positive
from tickhouse.operators.skew import salted_join
from tickhouse.sizing import repartition_small_input

TRADING_DAYS = 252
ANNUALISATION_FACTOR = math.sqrt(TRADING_DAYS)
PORTFOLIO = "PORTFOLIO"
# Floating-point tolerance, so a return equal to its VaR threshold does not count as a breach.
BREACH_MARGIN = 1e-12

METHODOLOGY = (
    "Simple daily returns of the latest valid closing prices; the portfolio weights all tickers "
    "equally each day. Volatility is their sample standard deviation, and the Sharpe ratio their "
    f"mean over it with no risk-free rate, both annualised over {TRADING_DAYS} trading days. Value "
    "at risk is the one-day historical loss at the confidence level. Maximum drawdown is the "
    "largest fall of the compounded returns from a peak."
)


def closing_prices(prices: DataFrame) -> DataFrame:
    """Return the latest finite, positive price per ticker and date, or null if there is none."""
    valid_loaded_at = F.when(is_finite_positive("close_price"), F.col("loaded_at"))
    return prices.groupBy("ticker", "price_date").agg(
        F.max_by("close_price", valid_loaded_at).alias("close_price")
    )


def daily_returns(prices: DataFrame) -> DataFrame:
    """Compute the simple return since each ticker's previous valid price, regardless of date gaps.

    Rows with a null return are kept so that reports can list every ticker in one pass.
    """
    preceding_window = _ticker_date_window().rowsBetween(Window.unboundedPreceding, -1)
    previous_price = F.last("close_price", ignorenulls=True).over(preceding_window)
    daily_return = (F.col("close_price") / previous_price - 1).alias("daily_return")
    return closing_prices(prices).select("ticker", "price_date", daily_return)


def risk_volatility(
    prices: DataFrame, as_of: dt.date, periods: Sequence[int]
) -> DataFrame:
    """Compute annualised volatility per ticker for each of ``periods``, in days up to ``as_of``."""
    metrics = [
        F.struct(
            F.lit(days).alias("period_days"),
            F.count(_return_within(as_of, days)).alias("return_count"),
            (F.stddev_samp(_return_within(as_of, days)) * ANNUALISATION_FACTOR).alias(
                "volatility"
            ),
        )
        for days in periods
    ]
    per_ticker = (
        daily_returns(prices).groupBy("ticker").agg(F.array(*metrics).alias("figures"))
    )
    return per_ticker.select("ticker", F.inline("figures"))


def risk_value_at_risk(
    prices: DataFrame,
    as_of: dt.date,
    period_days: int,
    confidence_levels: Sequence[Decimal],
) -> DataFrame:
    """Compute one-day historical value at risk (VaR) per ticker and confidence level, as a fraction."""
    sorted_returns = F.sort_array(F.collect_list(_return_within(as_of, period_days)))
    return_count = F.size("ascending").cast("bigint")
    value_at_risk = _value_at_risk(F.col("ascending"), F.col("confidence_level"))
    return (
        daily_returns(prices)
        .groupBy("ticker")
        .agg(sorted_returns.alias("ascending"))
        .withColumn(
            "confidence_level", F.explode(F.array(*map(F.lit, confidence_levels)))
        )
        .select(
            "ticker",
            "confidence_level",
            return_count.alias("return_count"),
            F.when(return_count >= 2, value_at_risk).alias("value_at_risk"),
        )
    )


def risk_sharpe_ratio(prices: DataFrame, as_of: dt.date, period_days: int) -> DataFrame:
    """Compute each ticker's annualised Sharpe ratio (zero risk-free rate); null for constant returns."""
    returns = _return_within(as_of, period_days)
    stddev = F.when(F.min(returns) != F.max(returns), F.stddev_samp(returns))
    return (
        daily_returns(prices)
        .groupBy("ticker")
        .agg(
            F.count(returns).alias("return_count"),
            F.avg(returns).alias("mean_return"),
            (F.try_divide(F.avg(returns), stddev) * ANNUALISATION_FACTOR).alias(
                "sharpe_ratio"
            ),
        )
    )


def risk_max_drawdown(prices: DataFrame, as_of: dt.date, period_days: int) -> DataFrame:
    """Compute each ticker's maximum drawdown, with its earliest peak and trough dates."""
    first_day = as_of - dt.timedelta(days=period_days - 1)
    period_prices = prices.filter(F.col("price_date").between(first_day, as_of))
    # Negate values so that min over the struct picks the maximum, with ties going to the earliest date.
    peak = F.min(F.struct((-F.col("close_price")).alias("negated"), "price_date"))
    drawdown = 1 + F.col("close_price") / F.col("peak.negated")
    trough = F.min(
        F.struct(
            (-drawdown).alias("negated"),
            "price_date",
            F.col("peak.price_date").alias("peak_date"),
        )
    )
    has_drawdown = trough["negated"] < 0
    return (
        closing_prices(period_prices.filter(is_finite_positive("close_price")))
        .withColumn(
            "peak",
            peak.over(_ticker_date_window().rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy("ticker")
        .agg(
            F.count("*").alias("price_count"),
            F.max(drawdown).alias("max_drawdown"),
            F.when(has_drawdown, trough["peak_date"]).alias("peak_date"),
            F.when(has_drawdown, trough["price_date"]).alias("trough_date"),
        )
    )


def portfolio_daily_index(prices: DataFrame) -> DataFrame:
    """Compute the equally weighted portfolio's daily return, index (base 1) and drawdown."""
    # The unpartitioned window has only one row per date.
    running_window = Window.orderBy("price_date").rowsBetween(
        Window.unboundedPreceding, 0
    )
    peak = F.greatest(F.max("index_value").over(running_window), F.lit(1.0))
    return (
        _portfolio_returns(_non_null_returns(prices))
        .withColumnRenamed("daily_return", "portfolio_return")
        .withColumn(
            "index_value", F.product(1 + F.col("portfolio_return")).over(running_window)
        )
        .withColumn("drawdown", 1 - F.col("index_value") / peak)
    )


def value_at_risk_backtest(
    prices: DataFrame, look_back: int = 60, confidence_level: Decimal = Decimal("0.95")
) -> DataFrame:
    """Count how often each ticker's loss exceeded the VaR of its previous ``look_back`` returns."""
    history = F.collect_list("daily_return").over(
        _ticker_date_window().rowsBetween(-look_back, -1)
    )
    threshold = -_value_at_risk(F.col("ascending"), F.lit(confidence_level))
    is_breach = F.col("daily_return") < threshold - BREACH_MARGIN
    return (
        _non_null_returns(prices)
        .withColumn("history", history)
        .filter(F.size("history") == look_back)
        .select("*", evaluate_once(ascending=F.sort_array("history")))
        .withColumn("breach_date", F.when(is_breach, F.col("price_date")))
        .groupBy("ticker")
        .agg(
            F.count("*").alias("tested_days"),
            F.count("breach_date").alias("breach_count"),
            (F.count("breach_date") / F.count("*")).alias("breach_rate"),
            F.max("breach_date").alias("last_breach_date"),
        )
    )


def ewma_volatility(prices: DataFrame, decay: float = 0.94) -> DataFrame:
    """Compute annualised, exponentially weighted (EWMA) volatility per ticker and date.

    Each variance is ``decay`` times the previous one plus ``1 - decay`` times the squared return.
    This recurrence unrolls into a running sum of terms scaled by ``decay ** -step``. That factor
    would overflow on a long history, so the sum is computed in blocks, each carrying over the final
    variance of the previous block. The history is never truncated.
    """
    if not 0 < decay < 1:
        raise ValueError("decay must lie strictly between 0 and 1")
    block_size = max(1, int(math.log(1e-30, decay)))
    step = F.col("step")
    offset = F.col("step") % block_size
    squared_return = F.col("daily_return") * F.col("daily_return")
    term = F.when(step == 0, squared_return).otherwise((1 - decay) * squared_return)
    block_window = Window.partitionBy("ticker", F.floor(step / block_size)).orderBy(
        "price_date"
    )
    block_variance = F.pow(decay, offset) * F.sum(term * F.pow(decay, -offset)).over(
        block_window
    )

    block_end_variance = F.when(offset == block_size - 1, F.col("within_block"))
    preceding_window = _ticker_date_window().rowsBetween(Window.unboundedPreceding, -1)
    prior_variance = F.aggregate(
        "block_ends", F.lit(0.0), lambda acc, x: acc * decay**block_size + x
    )
    variance = F.col("within_block") + prior_variance * F.pow(decay, offset + 1)
    return (
        _non_null_returns(prices)
        .withColumn("step", F.row_number().over(_ticker_date_window()) - 1)
        .withColumn("within_block", block_variance)
        .withColumn(
            "block_ends", F.collect_list(block_end_variance).over(preceding_window)
        )
        .select(
            "ticker", "price_date", F.sqrt(TRADING_DAYS * variance).alias("volatility")
        )
    )


def risk_report(prices: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute volatility, Sharpe ratio, value at risk and maximum drawdown for each request.

    A request specifies a ``ticker`` or ``PORTFOLIO``, a ``confidence_level``, and ``period_days``
    ending on the UTC date of ``called_at``. Each ticker's history is joined as a single array, so
    the join produces one row per request rather than one per request and day.
    """
    last_day = _epoch_day(utc_date("called_at"))
    requests = requests.withColumns(
        {
            "first_day": last_day - F.col("period_days") + 1,
            "last_day": last_day,
            "is_portfolio": F.col("ticker") == PORTFOLIO,
        }
    )
    histories = _build_return_histories(_get_returns_for_requests(prices, requests))
    joined = salted_join(
        repartition_small_input(requests), histories, ["ticker", "is_portfolio"], "left"
    )

    period_history = F.filter(
        "history",
        lambda entry: entry["day"].between(F.col("first_day"), F.col("last_day")),
    )
    returns = F.col("values")
    confidence = F.col("confidence_level")
    valid_confidence = F.when((confidence > 0) & (confidence < 1), confidence)
    metrics = {
        "volatility": F.col("deviation") * ANNUALISATION_FACTOR,
        "sharpe_ratio": F.try_divide("mean", "deviation") * ANNUALISATION_FACTOR,
        "value_at_risk": _value_at_risk(F.col("ascending"), valid_confidence),
        "max_drawdown": series.max_drawdown(returns),
    }
    return_count = F.zeroifnull(F.array_size(returns)).cast("bigint")
    return (
        joined.select("*", evaluate_once(values=period_history["daily_return"]))
        .select(
            "*",
            evaluate_once(mean=series.mean(returns), ascending=F.sort_array(returns)),
        )
        .select(
            "*", evaluate_once(deviation=series.sample_stddev(returns, F.col("mean")))
        )
        .select(
            "call_id",
            "ticker",
            return_count.alias("return_count"),
            *(
                F.when(return_count >= 2, metric).alias(name)
                for name, metric in metrics.items()
            ),
            F.lit(METHODOLOGY).alias("methodology"),
        )
    )


def _get_returns_for_requests(prices: DataFrame, requests: DataFrame) -> DataFrame:
    """Get returns from the earliest requested start date to the latest requested end date."""
    first_day, last_day = map(
        F.lit, requests.agg(F.min("first_day"), F.max("last_day")).first()
    )
    day = _epoch_day("price_date")
    return _non_null_returns(prices.filter(day <= last_day)).filter(day >= first_day)


def _build_return_histories(returns: DataFrame) -> DataFrame:
    """Collect returns into date-sorted arrays, with one row per ticker and one for the portfolio."""
    entry = F.struct(_epoch_day("price_date").alias("day"), "daily_return")
    history = F.sort_array(F.collect_list(entry)).alias("history")
    # The flag distinguishes the portfolio from a listed ticker with the same name.
    tickers = returns.groupBy("ticker").agg(F.lit(False).alias("is_portfolio"), history)
    portfolio = _portfolio_returns(returns).agg(
        F.lit(PORTFOLIO).alias("ticker"), F.lit(True).alias("is_portfolio"), history
    )
    return tickers.unionByName(portfolio)


def _epoch_day(date: Column | str) -> Column:
    """Return days since the Unix epoch as a bigint, so subtracting a period cannot overflow."""
    return F.unix_date(date).cast("bigint")


def _ticker_date_window() -> WindowSpec:
    return Window.partitionBy("ticker").orderBy("price_date")


def _non_null_returns(prices: DataFrame) -> DataFrame:
    prices_with_ticker = prices.filter(F.col("ticker").isNotNull())
    return daily_returns(prices_with_ticker).filter(F.col("daily_return").isNotNull())


def _portfolio_returns(returns: DataFrame) -> DataFrame:
    return returns.groupBy("price_date").agg(
        F.count("*").alias("ticker_count"), F.avg("daily_return").alias("daily_return")
    )


def _return_within(as_of: dt.date, days: int) -> Column:
    return F.when(within_days("price_date", F.lit(as_of), days), F.col("daily_return"))


def _value_at_risk(sorted_returns: Column, confidence_level: Column) -> Column:
    return 0.0 - series.quantile(sorted_returns, (1 - confidence_level).cast("double"))
