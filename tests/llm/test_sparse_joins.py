"""Tests for Bloom-filtered joins against standard Spark joins."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import collect_stage_metrics, make_frame, physical_plan, rows
from tickhouse.llm import sparse_joins


@pytest.mark.parametrize("how", ["left", "left_anti"])
@pytest.mark.parametrize(
    "words", [1, sparse_joins.FILTER_WORDS], ids=["overfull", "roomy"]
)
def test_sparse_join_matches_standard_join(spark, as_if_large, monkeypatch, how, words):
    monkeypatch.setattr(sparse_joins, "FILTER_WORDS", words)
    facts = make_frame(
        spark, "key long, n int", [(n % 300 or None, n) for n in range(600)]
    )
    lookup = make_frame(
        spark, "key long, v int", [(n % 90 * 7 or None, n) for n in range(100)]
    )
    joined = sparse_joins.sparse_join(facts, lookup, "key", how)
    assert rows(joined) == rows(facts.join(lookup, "key", how))


def test_unmatched_rows_are_not_shuffled(spark, as_if_large):
    facts = spark.range(200_000)
    lookup = spark.range(0, 200_000, 1_000).withColumn("v", F.lit(1))
    joined = sparse_joins.sparse_join(facts, lookup, "id", "left")
    stages = collect_stage_metrics(
        spark, lambda: joined.write.save(format="noop", mode="append")
    )
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 1_000
    assert "NestedLoop" not in physical_plan(joined)


def test_bloom_prefilter_handles_mismatched_key_types_and_empty_key_set(spark):
    keys_df = make_frame(spark, "id int", [(3,), (3,), (None,), (70,)])
    assert rows(sparse_joins.bloom_prefilter(spark.range(100), keys_df, "id")) == [
        (3,),
        (70,),
    ]
    assert (
        rows(sparse_joins.bloom_prefilter(spark.range(100), keys_df.limit(0), "id"))
        == []
    )
