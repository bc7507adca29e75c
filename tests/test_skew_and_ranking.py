"""Skew and ranking tests: hot keys must be spread across tasks without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import physical_plan, rows
from tickhouse.operators import skew
from tickhouse.operators.customers import inner_join_customers, left_join_customers
from tickhouse.operators.ranking import (
    largest_first,
    add_global_rank,
    top_n_per_group,
    with_previous_value,
)
from tickhouse.operators.skew import salted_join
from tickhouse.sizing import repartition_small_input


@pytest.fixture
def facts(spark):
    """Skewed fact table: one third of rows are duplicates with key 7, one third have a null key."""
    bucket = F.col("id") % 3
    key = F.when(bucket == 0, 7).when(bucket == 1, F.col("id") % 500)
    value = F.when(bucket == 0, 0).otherwise(F.col("id"))
    return spark.range(0, 6000, 1, 24).select(key.alias("key"), value.alias("value"))


@pytest.fixture
def lookup(spark):
    return spark.range(600).select(
        (F.col("id") % 400).alias("key"), F.col("id").alias("detail")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(as_if_large, facts, lookup, how):
    salted = salted_join(facts, lookup, ["key"], how, min_hot_rows=100)
    assert "_salt" in physical_plan(salted)
    assert rows(salted) == rows(facts.join(lookup, "key", how))


def test_salted_join_distributes_duplicates_and_null_keys(as_if_large, facts, lookup):
    joined = salted_join(facts, lookup, ["key"], "left", min_hot_rows=100)
    partition_ids = joined.select("key", F.spark_partition_id().alias("task"))
    partition_counts = dict(
        rows(partition_ids.groupBy("key").agg(F.count_distinct("task")))
    )
    assert partition_counts[7] >= 4 and partition_counts[None] >= 4
    assert partition_counts[4] == 1


def test_salt_counts_cover_all_hot_keys_and_scale_with_frequency(
    spark, as_if_large, settings
):
    settings({"spark.sql.shuffle.partitions": "400"})
    key = F.when(F.col("id") < 30_000, -1).when(F.col("id") < 60_000, F.col("id") % 300)
    facts = spark.range(90_000).select(key.otherwise(F.col("id")).alias("key"))
    salt_counts = dict(
        rows(
            facts.select(
                "key", skew.estimate_salt_counts(facts, ["key"], min_hot_rows=1)
            )
        )
    )
    assert salt_counts[-1] >= 400
    assert min(salt_counts[key] for key in range(300)) > 1
    assert sum(salt_counts[key] == 1 for key in range(60_000, 90_000)) > 28_000


@pytest.mark.parametrize(
    "min_hot_rows", [100, 10**9], ids=["hot groups", "no hot group"]
)
def test_distinct_counts_match_builtin_count_distinct(as_if_large, facts, min_hot_rows):
    facts = facts.withColumn("few", F.nullif(F.col("value") % 4, F.lit(0)))
    distinct_cols = {"values": "value", "fewer": "few"}
    total = F.sum("value").alias("total")
    salt_counts = skew.estimate_salt_counts(facts, ["key"], min_hot_rows)
    actual = skew.aggregate_with_distinct_counts(
        facts, ["key"], distinct_cols, [total], salt_counts
    )
    expected = facts.groupBy("key").agg(
        *map(F.count_distinct, distinct_cols.values()), total
    )
    assert physical_plan(actual).count("Exchange") == (1 if salt_counts is None else 3)
    assert rows(actual) == rows(expected)


def test_repartition_with_salt_distributes_hot_key_from_single_partition(
    spark, as_if_large
):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 50)
    salted = skew.repartition_with_salt(
        spark.range(0, 150_000, 1, 1).withColumn("key", key), ["key"]
    )
    counts_df = (
        salted.select("key", F.spark_partition_id()).distinct().groupBy("key").count()
    )
    partition_counts = dict(rows(counts_df))
    assert partition_counts.pop(-1) >= 4 and set(partition_counts.values()) == {1}


@pytest.mark.parametrize("wanted", [0, 3, 5_000])
def test_prefilter_has_no_false_negatives_and_few_false_positives(
    spark, as_if_large, wanted
):
    terms = spark.range(100_000).withColumn(
        "term", F.nullif(F.col("id").cast("string"), F.lit("0"))
    )
    filtered = skew.prefilter_by_key(terms, terms.filter(F.col("id") < wanted), "term")
    assert "Exchange" not in physical_plan(filtered)
    actual_ids = [row_id for (row_id,) in rows(filtered, "id")]
    assert actual_ids[:wanted] == list(range(wanted)) and len(actual_ids) <= wanted + 50


def test_undersized_prefilter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_FILTER_WORDS", 512)
    filtered = rows(
        spark.range(50_000).filter(skew.build_key_prefilter(spark.range(5_000), "id"))
    )
    assert filtered[4_999] == (4_999,) and len(filtered) < 10_000


def test_salted_join_distributes_duplicates_from_single_partition(
    spark, as_if_large, lookup
):
    duplicates = spark.range(0, 6_000, 1, 1).select(
        F.lit(7).cast("bigint").alias("key")
    )
    joined = salted_join(duplicates, lookup, ["key"], min_hot_rows=100)
    assert joined.select(F.spark_partition_id()).distinct().count() >= 4


@pytest.mark.parametrize(
    "join, how", [(left_join_customers, "left"), (inner_join_customers, "inner")]
)
def test_customer_join_distributes_hot_dimension_key(spark, as_if_large, join, how):
    customer_id = (
        F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id")).alias("customer_id")
    )
    customers = spark.range(0, 150_000, 1, 1).select(
        customer_id, F.col("id").alias("address")
    )
    sales = spark.range(-5_000, 5_000).select(F.col("id").alias("customer_id"), "id")
    joined = join(sales, customers)
    assert rows(joined) == rows(sales.join(customers, "customer_id", how))
    partitions = (
        joined.select("customer_id", F.spark_partition_id())
        .distinct()
        .filter("customer_id = 7")
    )
    assert partitions.count() >= 4


def test_small_lookup_is_broadcast_instead_of_salted(facts, lookup):
    plan = physical_plan(salted_join(facts, lookup, ["key"], "left", min_hot_rows=100))
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_salted_join_rejects_full_join_and_mismatched_key_types(facts, lookup):
    with pytest.raises(ValueError):
        salted_join(facts, lookup, ["key"], "full")
    with pytest.raises(TypeError):
        salted_join(facts, lookup.withColumn("key", F.col("key").cast("int")), ["key"])


def test_only_small_inputs_are_repartitioned_for_parallelism(facts):
    assert "Exchange" in physical_plan(repartition_small_input(facts, "value"))
    assert repartition_small_input(facts, "value", bytes_per_core=1) is facts


def test_top_n_per_group_applies_limit_before_shuffle(facts):
    plan = physical_plan(top_n_per_group(facts, ["key"], ["value"], 2, "place"))
    assert plan.index("Exchange") < plan.index("row_number(), 2, Partial")


def test_global_rank_matches_unpartitioned_window(as_if_large, facts):
    distinct_df = facts.distinct()
    order_by = largest_first("key", "value")
    expected = distinct_df.select(F.row_number().over(Window.orderBy(*order_by)), "*")
    assert rows(add_global_rank(distinct_df, order_by, "place")) == rows(expected)


def test_with_previous_value_matches_lag_when_key_spans_partitions(spark, as_if_large):
    key = F.when(F.col("id") % 2 == 0, 50).otherwise(F.col("id") % 101)
    df = spark.range(3000).select(
        key.alias("key"), "id", (F.col("id") * 3).alias("value")
    )
    lag = F.lag("value").over(Window.partitionBy("key").orderBy("id"))
    actual = with_previous_value(df, "key", ["id"], "value", "before")
    assert rows(actual) == rows(df.select("*", lag))
