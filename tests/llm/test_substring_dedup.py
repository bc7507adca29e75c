"""Tests for substring deduplication against a brute-force sliding-window reference."""

from collections import Counter
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.helpers import collect_stage_metrics, physical_plan, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    make_near_duplicate,
    random_text,
    split_words,
)
from tickhouse.llm.census import Shards
from tickhouse.llm.substring_dedup import remove_repeated_passages


def _reference_substring_dedup(texts: list[str | None], window_size: int) -> list[dict]:
    tokenized = [split_words(text) for text in texts]
    windows_by_doc = [
        [
            tuple(tokens[n : n + window_size])
            for n in range(len(tokens) - window_size + 1)
        ]
        for tokens in tokenized
    ]
    window_counts = Counter(window for windows in windows_by_doc for window in windows)
    results = []
    for doc_id, (words, windows) in enumerate(zip(tokenized, windows_by_doc)):
        removed_offsets = {
            n + k
            for n, window in enumerate(windows)
            if window_counts[window] > 1
            for k in range(window_size)
        }
        runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(words)), removed_offsets.__contains__
            )
            if is_removed
        ]
        results.append(
            {
                "doc_id": doc_id,
                "n_words": len(words),
                "n_removed": len(removed_offsets),
                "text": " ".join(
                    word for n, word in enumerate(words) if n not in removed_offsets
                ),
                "removed": [{"start": run[0], "end": run[-1] + 1} for run in runs],
            }
        )
    return results


@pytest.mark.parametrize("size", [1, 2, 7, 12])
def test_small_vocabulary_texts_match_reference(spark, size):
    rng = Random(size)
    texts = [
        " ".join(rng.choices("abé"[: 2 + n % 2], k=rng.randrange(40)))
        for n in range(60)
    ]
    texts += EDGE_CASE_TEXTS
    deduplicated_df = remove_repeated_passages(
        documents(spark, texts), size, shard_bytes=1_000
    )
    assert collect_sorted_by_id(deduplicated_df) == _reference_substring_dedup(
        texts, size
    )


def test_removes_passages_at_any_offset_unless_below_minimum_length(spark, as_if_large):
    texts = []
    for offset in range(19):
        for length in (34, 35):
            passage = [f"p{offset}-{length}-{n}" for n in range(length)]
            for prefix_length in (offset, 3 * offset + 1):
                unique_words = [
                    f"own{len(texts)}-{n}" for n in range(prefix_length + offset % 2)
                ]
                texts.append(
                    "\n".join(
                        unique_words[:prefix_length]
                        + passage
                        + unique_words[prefix_length:]
                    )
                )
    actual = collect_sorted_by_id(
        remove_repeated_passages(documents(spark, texts), 35, shard_bytes=1_500)
    )
    assert [row["n_removed"] for row in actual] == [0, 0, 35, 35] * 19
    assert actual == _reference_substring_dedup(texts, 35)


def test_handles_large_duplicate_clusters_and_very_long_text(spark):
    rng = Random(5)
    shared_passage = random_text(rng, 60)
    original = random_text(rng, 150)
    texts = [
        f"{random_text(rng, n % 23)} {shared_passage} {random_text(rng, 5)}"
        for n in range(300)
    ]
    texts += [make_near_duplicate(rng, original, n % 4) for n in range(300)]
    texts += [f"{random_text(rng, 60_000)} {shared_passage}", "la " * 35, "lu " * 36]
    deduplicated_df = remove_repeated_passages(
        documents(spark, texts), 35, shard_bytes=100_000
    )
    assert collect_sorted_by_id(deduplicated_df) == _reference_substring_dedup(
        texts, 35
    )


def test_identical_rows_are_duplicates_but_rows_sharing_only_an_id_are_not(spark):
    docs = documents(
        spark, ["a b c", "a b c", "d e f", "g h i"], ids=[1, 1, None, None]
    )
    deduplicated_df = remove_repeated_passages(docs, 3)
    assert rows(deduplicated_df, "doc_id", "text") == [
        (None, "d e f"),
        (None, "g h i"),
        (1, ""),
        (1, ""),
    ]


def test_texts_are_shuffled_once(spark):
    deduplicated_df = remove_repeated_passages(documents(spark, ["a b c", "a b c"]), 3)
    deduplicated_df.collect()
    final_plan = physical_plan(deduplicated_df).split("Initial Plan")[0]
    assert final_plan.count("ReusedExchange") == 2


def test_identical_rows_are_distributed_evenly_across_shards(spark):
    duplicates_df = spark.range(0, 8_000, 1, 1).select(
        F.lit(1).alias("doc_id"), F.lit("a").alias("text")
    )
    shards = Shards.deal(duplicates_df, shard_bytes=100_000)
    sizes = [size for _, size in rows(shards.rows.groupBy("shard").count())]
    assert len(sizes) == shards.count > 20 and max(sizes) < 2 * min(sizes)


def test_recomputing_lost_shuffle_outputs_gives_same_result(spark, as_if_large):
    rng = Random(9)
    texts = [
        make_near_duplicate(rng, original, 1)
        for original in [random_text(rng, 40) for _ in range(50)] * 3
    ]
    deduplicated_df = remove_repeated_passages(
        documents(spark, texts), 9, shard_bytes=3_000
    )
    context = spark.sparkContext._jsc.sc()
    tracker = context.env().mapOutputTracker()
    first_shuffle_id = context.newShuffleId()
    baseline = sorted(deduplicated_df.collect())

    # Simulate executor loss the way Spark handles it: unregister only some of each shuffle's map outputs.
    for shuffle_id in filter(
        tracker.containsShuffle, range(first_shuffle_id, context.newShuffleId())
    ):
        map_statuses = list(tracker.shuffleStatuses().apply(shuffle_id).mapStatuses())
        for map_index in range(0, len(map_statuses), 2):
            tracker.unregisterMapOutput(
                shuffle_id, map_index, map_statuses[map_index].location()
            )
    recovered = []
    stages = collect_stage_metrics(
        spark, lambda: recovered.extend(deduplicated_df.collect())
    )
    assert sum(stage.shuffleWriteRecords() > 0 for stage in stages) >= 5
    assert sorted(recovered) == baseline and any(row.n_removed for row in recovered)
