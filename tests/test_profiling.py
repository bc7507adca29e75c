"""Tests that compare approximate profiling metrics with exact results."""

import bisect
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.helpers import rows
from tickhouse.operators import profiling
from tickhouse.queries import profiling as queries
from tickhouse.sources.tables import read_table


def _approx_count(exact: int):
    return pytest.approx(exact, rel=0.05, abs=2 if exact else 0)


def _values(df, column: str) -> list:
    return [value for (value,) in rows(df, column) if value is not None]


def test_example_values_are_distinct_subset_of_column(spark, data_dir):
    orders = read_table(spark, data_dir, "customer_orders")
    examples = rows(queries.column_example_values(spark, data_dir))
    for column in ("customer_id", "order_date", "status"):
        distinct_values = set(map(str, _values(orders, column)))
        ranks, values = zip(*(row[1:] for row in examples if row[0] == column))
        assert list(ranks) == list(range(1, min(5, len(distinct_values)) + 1))
        assert len(set(values)) == len(values) and set(values) <= distinct_values


def test_column_profile(spark, data_dir):
    events = read_table(spark, data_dir, "trading_events").toArrow()
    profile = {
        name: counts
        for name, *counts in rows(queries.approx_column_profile(spark, data_dir))
    }
    assert profile == {
        name: [
            len(column),
            column.null_count,
            _approx_count(len(column.drop_null().unique())),
        ]
        for name, column in zip(events.column_names, events.columns)
    }


def _assert_frequent_values(actual: list[tuple], column: str, values: list) -> None:
    counts, n = Counter(map(str, values)), len(values)
    reported = {
        value: (estimate, total)
        for name, value, estimate, total in actual
        if name == column
    }
    assert {value for value, count in counts.items() if count >= 0.01 * n} <= set(
        reported
    )
    for value, (estimate, total) in reported.items():
        assert total == n and counts[value] >= 0.005 * n
        assert abs(estimate - counts[value]) <= 0.002 * n


def test_frequent_values(spark, data_dir):
    events = read_table(spark, data_dir, "trading_events")
    actual = rows(queries.approx_frequent_values(spark, data_dir))
    for column in ("instrument_isin", "participant_id"):
        _assert_frequent_values(actual, column, _values(events, column))


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    value = F.when(row_id % 100 == 0, -1).when(row_id % 250 == 1, -2).otherwise(row_id)
    df = spark.range(200_000).select(value.alias("x"))
    actual = rows(profiling.approx_frequent_values(df))
    assert [row[1] for row in actual] == ["-1"]
    _assert_frequent_values(actual, "x", df.toArrow()["x"].to_pylist())


def test_latency_percentiles(spark, data_dir):
    events = read_table(spark, data_dir, "trading_events")
    groups = defaultdict(list)
    for latency, venue, timestamp in rows(
        events, "latency_ms", "venue", "timestamp_utc"
    ):
        if latency is not None and timestamp is not None:
            groups[venue, timestamp.date()].append(latency)

    for venue, date, n, *estimates, max_latency in rows(
        queries.approx_latency_percentiles(spark, data_dir)
    ):
        sorted_values = groups.pop((venue, date))
        assert (n, max_latency) == (len(sorted_values), sorted_values[-1])
        for p, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            ranks = range(
                bisect.bisect_left(sorted_values, estimate),
                bisect.bisect(sorted_values, estimate),
            )
            assert any(abs(rank + 1 - p * n) <= 0.002 * n + 1 for rank in ranks)
    assert not groups


def test_unique_customers(spark, data_dir):
    transactions = read_table(spark, data_dir, "sales_transactions").select(
        "date_time", "product", "customer_id"
    )
    groups = defaultdict(list)
    for timestamp, product, customer_id in rows(transactions.dropna()):
        for product_key in (product, None):
            groups[timestamp.date().replace(day=1), product_key].append(customer_id)
    actual = {
        row[:2]: row[2:]
        for row in rows(queries.approx_unique_customers(spark, data_dir))
    }
    assert actual == {
        key: (len(ids), _approx_count(len(set(ids)))) for key, ids in groups.items()
    }


def test_high_cardinality_estimate_ignores_duplicates_and_row_order(spark):
    transactions = spark.range(150_000).select(
        (F.col("id") % 100_000).alias("customer_id"),
        F.timestamp_seconds(F.col("id") * 2).alias("date_time"),
        F.lit("rye").alias("product"),
    )

    def get_estimates(df):
        monthly = profiling.monthly_unique_customers(
            profiling.daily_customer_sketches(df)
        )
        return _values(monthly, "unique_customers")

    assert get_estimates(transactions) == [_approx_count(100_000)] * 2
    assert get_estimates(
        transactions.union(transactions).repartition(5)
    ) == get_estimates(transactions)
