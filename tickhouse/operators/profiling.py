"""Data profiling: frequent values, example values, and estimates from fixed-size sketches."""

import math
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickhouse.functions.columns import quoted
from tickhouse.functions.dates import truncate_date, utc_date
from tickhouse.operators.ranking import largest_first, top_n_per_group
from tickhouse.sizing import coalesce_large_input

# Distinct-count sketches keep 2^14 entries, for a standard error of about 0.8%.
HLL_PRECISION_BITS = 14
# The relative rank error of a quantile estimate is at most 1 / QUANTILE_ACCURACY within its group.
QUANTILE_ACCURACY = 5_000
LATENCY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def column_value_dictionary(tables: Mapping[str, DataFrame], k: int = 100) -> DataFrame:
    """Return the ``k`` most frequent values of every column in ``tables``, with exact counts."""
    unpivoted = [
        _cells(df).withColumn("table_name", F.lit(name)) for name, df in tables.items()
    ]
    group_keys = ["table_name", "column_name"]
    counts = (
        reduce(DataFrame.unionByName, unpivoted)
        .groupBy(*group_keys, "column_value")
        .agg(F.count("*").alias("row_count"))
    )
    ranked = top_n_per_group(
        counts, group_keys, largest_first("row_count", "column_value"), k, "value_rank"
    )
    return ranked.select(*group_keys, "value_rank", "column_value", "row_count")


def column_example_values(df: DataFrame, k: int = 5) -> DataFrame:
    """Sample ``k`` distinct values per column as strings, using a deterministic hash order."""
    hash_order = [F.xxhash64("column_value"), "column_value"]
    examples = top_n_per_group(
        _cells(df).distinct(), ["column_name"], hash_order, k, "example_no"
    )
    return examples.select(
        "column_name", "example_no", F.col("column_value").alias("example_value")
    )


def approx_column_profile(df: DataFrame) -> DataFrame:
    """Compute exact null counts and approximate distinct counts for every column in one scan."""

    def profile_column(name: str) -> Column:
        column = F.col(quoted(name))
        sketch = F.hll_sketch_agg(
            F.when(column.isNotNull(), F.xxhash64(column)), HLL_PRECISION_BITS
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(column)).alias("null_count"),
            F.hll_sketch_estimate(sketch).alias("distinct_values"),
        )

    profiles = F.array(*map(profile_column, df.columns)).alias("profiles")
    return coalesce_large_input(df).agg(profiles).select(F.inline("profiles"))


def approx_frequent_values(df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find values in at least ``min_share`` of a column's non-null rows, without grouping by value.

    The frequency error is below ``min_share / 20``. The reporting threshold is ``0.75 * min_share``,
    so no value that reaches ``min_share`` is missed and none below ``min_share / 2`` is returned.
    """
    report_threshold = 0.75 * min_share
    k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(60 / min_share)
    top_values = (
        _cells(coalesce_large_input(df))
        .groupBy("column_name")
        .agg(
            F.count("*").alias("non_null_rows"),
            F.expr(f"approx_top_k(column_value, {k}, {max_items_tracked})").alias(
                "top"
            ),
        )
    )
    return top_values.select(
        "column_name",
        F.inline("top").alias("column_value", "estimated_rows"),
        "non_null_rows",
    ).filter(F.col("estimated_rows") >= report_threshold * F.col("non_null_rows"))


def approx_latency_percentiles(events: DataFrame) -> DataFrame:
    """Estimate median and tail latency per venue and UTC day from sketches merged across tasks."""
    quantiles = F.percentile_approx(
        "latency_ms", list(LATENCY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        coalesce_large_input(events)
        .filter(F.col("timestamp_utc").isNotNull() & F.col("latency_ms").isNotNull())
        .groupBy("venue", utc_date("timestamp_utc").alias("trade_date"))
        .agg(
            F.count("*").alias("row_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(LATENCY_QUANTILES)
            ),
            F.max("latency_ms").alias("max_latency_ms"),
        )
    )


def daily_customer_sketches(transactions: DataFrame) -> DataFrame:
    """Build a mergeable theta sketch of customers per product and UTC day.

    A merged theta sketch depends only on the set of customers. A HyperLogLog estimate would also
    depend on row order, and so could change when rows are duplicated.
    """
    return (
        coalesce_large_input(transactions)
        .dropna(subset=["customer_id", "date_time", "product"])
        .groupBy(utc_date("date_time").alias("sale_day"), "product")
        .agg(
            F.count("*").alias("line_count"),
            F.theta_sketch_agg("customer_id", HLL_PRECISION_BITS).alias("customers"),
        )
    )


def monthly_unique_customers(sketches: DataFrame) -> DataFrame:
    """Merge :func:`daily_customer_sketches` by month. A null product marks the overall rollup."""
    merged_sketch = F.theta_union_agg("customers", HLL_PRECISION_BITS)
    return (
        sketches.withColumn("month_start", truncate_date("sale_day", "month"))
        .groupingSets(
            [["month_start", "product"], ["month_start"]], "month_start", "product"
        )
        .agg(
            F.sum("line_count").alias("line_count"),
            F.theta_sketch_estimate(merged_sketch).alias("unique_customers"),
        )
    )


def _cells(df: DataFrame) -> DataFrame:
    """Unpivot to one row of ``column_name`` and string ``column_value`` per non-null cell."""
    string_df = df.select(
        *(F.col(quoted(name)).cast("string").alias(name) for name in df.columns)
    )
    unpivoted = string_df.unpivot([], None, "column_name", "column_value")
    return unpivoted.filter(F.col("column_value").isNotNull())
