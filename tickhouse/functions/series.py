"""Statistics over arrays of daily returns. Each function returns null for a null array."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def mean(values: Column) -> Column:
    """Return the arithmetic mean, or null for an empty array."""
    return F.try_divide(
        F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x), F.size(values)
    )


def sample_stddev(values: Column, sample_mean: Column) -> Column:
    """Return the sample standard deviation of two or more values; exactly 0 if all are equal."""
    sum_sq = F.aggregate(
        values, F.lit(0.0), lambda acc, x: acc + (x - sample_mean) * (x - sample_mean)
    )
    varies = F.array_min(values) != F.array_max(values)
    return F.when(varies, F.sqrt(F.try_divide(sum_sq, F.size(values) - 1))).when(
        ~varies, 0.0
    )


def quantile(sorted_values: Column, probability: Column) -> Column:
    """Return the linearly interpolated quantile of an array sorted in ascending order."""
    position = (F.size(sorted_values) - 1) * probability
    lower = F.get(sorted_values, F.floor(position).cast("int"))
    upper = F.get(sorted_values, F.ceil(position).cast("int"))
    return lower + (position - F.floor(position)) * (upper - lower)


def max_drawdown(returns: Column) -> Column:
    """Return the largest peak-to-trough decline of an index compounding ``returns`` from 1."""

    def update_state(state: Column, daily_return: Column) -> Column:
        ratio = F.least(state["of_peak"] * (1 + daily_return), F.lit(1.0))
        return F.struct(
            ratio.alias("of_peak"), F.least(state["lowest"], ratio).alias("lowest")
        )

    initial_state = F.struct(F.lit(1.0).alias("of_peak"), F.lit(1.0).alias("lowest"))
    return F.aggregate(
        returns, initial_state, update_state, lambda state: 1 - state["lowest"]
    )
