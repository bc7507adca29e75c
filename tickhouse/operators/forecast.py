"""Forecast daily sales per product using exponential smoothing and weekly seasonality."""

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickhouse.functions.dates import utc_date
from tickhouse.session import materialize

DAYS_PER_WEEK = 7


def product_sales_forecast(
    transactions: DataFrame,
    first_day: dt.date,
    horizon_days: int = 14,
    half_life_days: float = 56,
) -> DataFrame:
    """Return forecast and actual quantities per product for ``horizon_days`` from ``first_day``.

    The forecast is the product's level times a weekday factor. The level is an exponentially
    weighted average with half-life ``half_life_days``. Factors are pooled across products to give
    low-volume products a usable seasonality estimate. Training uses only sales before ``first_day``.
    """
    # Offsets are relative to the first forecast day, so training days are negative.
    day_offset = F.datediff(utc_date("date_time"), F.lit(first_day))
    daily_sales = materialize(
        transactions.filter(F.col("product").isNotNull() & (day_offset < horizon_days))
        .groupBy("product", day_offset.alias("day"))
        .agg(F.zeroifnull(F.sum("quantity")).alias("quantity")),
        "daily-quantities",
    )
    history = daily_sales.filter(F.col("day") < 0)

    # Safe to collect: at most one row per calendar day.
    daily_totals = dict(history.groupBy("day").sum("quantity").collect())
    training_days = np.arange(min(daily_totals, default=-1), 0)
    factors = _weekday_factors(
        training_days % DAYS_PER_WEEK,
        np.array([daily_totals.get(d, 0) for d in training_days], float),
    )
    total_weight = float(
        2.0 ** (training_days / half_life_days) @ factors[training_days % DAYS_PER_WEEK]
    )

    weighted_quantity = F.sum(
        F.col("quantity") * F.pow(2.0, F.col("day") / half_life_days)
    )
    level = F.greatest(F.try_divide(weighted_quantity, F.lit(total_weight)), F.lit(0.0))
    factor = F.lit(factors.tolist())[F.col("day") % DAYS_PER_WEEK]
    return (
        history.groupBy("product")
        .agg(level.alias("level"))
        .withColumn("day", F.explode(F.sequence(F.lit(0), F.lit(horizon_days - 1))))
        .join(daily_sales.filter(F.col("day") >= 0), ["product", "day"], "left")
        .select(
            "product",
            F.date_add(F.lit(first_day), "day").alias("sale_day"),
            F.zeroifnull("quantity").alias("actual_quantity"),
            (F.col("level") * factor).alias("forecast_quantity"),
        )
    )


def _weekday_factors(weekdays: np.ndarray, quantities: np.ndarray) -> np.ndarray:
    """Return each weekday's mean divided by the overall mean.

    Factors are shrunk towards 1 by the fraction of between-weekday variance attributable to noise.
    """
    if len(quantities) < 2 * DAYS_PER_WEEK or quantities.mean() <= 0:
        return np.ones(DAYS_PER_WEEK)
    means = np.bincount(weekdays, quantities) / np.bincount(weekdays)
    between_variance = means.var(ddof=1)
    noise_variance = (
        (quantities - means[weekdays]).var(ddof=DAYS_PER_WEEK)
        * DAYS_PER_WEEK
        / len(quantities)
    )
    signal_fraction = (
        1 - noise_variance / between_variance
        if between_variance > noise_variance
        else 0.0
    )
    return np.maximum(1 + signal_fraction * (means / quantities.mean() - 1), 0)
