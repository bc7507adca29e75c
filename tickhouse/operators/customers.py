"""Join sales and orders to the customer table.

A customer id may appear several times, as an exact duplicate or with a different address, so joins
fan out. Reports preserve these semantics by weighting by duplicate count instead of repeating rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickhouse.functions.columns import ColumnOrName, as_column
from tickhouse.operators.skew import salted_join, estimate_salt_counts


def customer_count(customers: DataFrame) -> DataFrame:
    """Return a single row with the exact number of distinct customers."""
    return customers.agg(F.count_distinct("customer_id").alias("customer_count"))


def left_join_customers(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Join facts to all matching customer records, keeping unmatched facts with nulls."""
    return _join_customers(facts, customers, "left")


def inner_join_customers(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Join facts to all matching customer records, dropping unmatched facts."""
    return _join_customers(facts, customers, "inner")


def count_customer_duplicates(customers: DataFrame, *attributes: str) -> DataFrame:
    """Count the records per customer and combination of ``attributes`` as ``copies``."""
    return customers.groupBy("customer_id", *attributes).agg(
        F.count("*").alias("copies")
    )


def weighted_sum(measure: ColumnOrName) -> Column:
    """Sum ``measure`` weighted by ``copies`` after a join with :func:`count_customer_duplicates`."""
    return F.sum(as_column(measure) * F.coalesce("copies", F.lit(1)))


def _join_customers(facts: DataFrame, customers: DataFrame, how: str) -> DataFrame:
    """Join on ``customer_id``, salting to handle skew in both ``facts`` and ``customers``."""
    join_keys = ["customer_id"]
    salt_count = estimate_salt_counts(customers, join_keys)
    if salt_count is None:
        return salted_join(facts, customers, join_keys, how)
    hot_key_facts = facts.filter(salt_count > 1)
    hot_key_customers = customers.filter(salt_count > 1)
    joined = salted_join(
        facts.filter(salt_count == 1), customers.filter(salt_count == 1), join_keys, how
    )
    joined = joined.unionByName(
        salted_join(hot_key_customers, hot_key_facts, join_keys)
    )
    if how == "inner":
        return joined
    unmatched = salted_join(
        hot_key_facts,
        hot_key_customers.select(join_keys).distinct(),
        join_keys,
        "left_anti",
    )
    return joined.unionByName(unmatched, allowMissingColumns=True)
