"""Test distributed hash counting against local counts, with single-hop and multi-hop routing."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import make_frame, rows
from tickhouse.llm.arrays import mix64
from tickhouse.llm.census import FAN_OUT, SHARD_BYTES, DistributedHashCounter, Shards
from tickhouse.llm.substring_dedup import remove_repeated_passages


@pytest.mark.parametrize("exact", [False, True], ids=["short hashes", "exact"])
@pytest.mark.parametrize(
    "fan_out", [FAN_OUT, 5, 3], ids=["one hop", "two hops", "three hops"]
)
def test_each_shard_receives_global_counts_for_indexed_hashes(spark, exact, fan_out):
    random = Random(3)
    texts = [
        [0, *(random.randrange(1, 2_000) for _ in range(n % 30))] for n in range(200)
    ]
    df = make_frame(
        spark, "text string", [(" ".join(map(str, text)),) for text in texts]
    )
    shards = Shards.deal(df, shard_bytes=3_000)
    counter = DistributedHashCounter(shards.count, exact, fan_out)

    def parse_numbers(shard: pa.Table) -> np.ndarray:
        return np.array(" ".join(shard["text"].to_pylist()).split(), np.int64)

    def emit_hashes(shard: pa.Table) -> pa.Table:
        # Each even/odd pair shares a hash, but only the even number marks it as indexed.
        numbers = parse_numbers(shard)
        hashes = mix64(numbers // 2)
        return counter.parcels(
            shard, hashes, indexed=numbers % 2 == 0, routes=mix64(hashes)
        )

    def lookup_counts(shard: pa.Table, responses: pa.Table) -> pa.Table:
        numbers = parse_numbers(shard)
        counts = counter.counts(responses, mix64(numbers // 2))
        return pa.table({"number": numbers, "total": counts.astype(np.int64)})

    counts_df = shards.meet(
        counter.answers(shards.ask(emit_hashes)),
        lookup_counts,
        "number long, total long",
    )
    numbers = sorted(number for text in texts for number in text)
    indexed_keys = {number // 2 for number in numbers if number % 2 == 0}
    totals = Counter(number // 2 for number in numbers if number // 2 in indexed_keys)
    assert rows(counts_df) == [
        (n, totals[n // 2] if totals[n // 2] > 1 else 0) for n in numbers
    ]


def test_batches_stay_large_and_hot_keys_are_distributed_at_100_tb():
    counter = DistributedHashCounter(100 * 10**12 // SHARD_BYTES)

    def build_batches(shard_id: int, hashes: np.ndarray) -> pa.Table:
        return counter.parcels(
            pa.table({"shard": pa.array([shard_id], pa.int32())}), hashes
        )

    hashes = mix64(np.arange(700_000))
    batches = build_batches(counter.buckets - 1, hashes)
    assert len(batches) < len(hashes) / 100
    assert batches.nbytes < 14 * len(hashes)
    assert (
        len(
            {
                build_batches(shard, hashes[7:8])["stop"][0].as_py()
                for shard in range(500)
            }
        )
        == 500
    )


def test_multi_hop_routing_does_not_change_removed_passages(spark):
    random = Random(4)
    texts = [" ".join(random.choices("abcd", k=n % 40)) for n in range(150)]
    docs = make_frame(
        spark, "doc_id long, text string", list(enumerate([*texts, None]))
    )
    single_hop_rows = rows(
        remove_repeated_passages(docs, 8, 3_000), "doc_id", "n_removed", "text"
    )
    multi_hop_df = remove_repeated_passages(docs, 8, 3_000, fan_out=4)
    assert rows(multi_hop_df, "doc_id", "n_removed", "text") == single_hop_rows
    assert any(n_removed and text for _, n_removed, text in single_hop_rows)
    assert rows(remove_repeated_passages(docs.limit(0), fan_out=2)) == []


def test_rejects_fan_out_of_one():
    with pytest.raises(ValueError, match="fan_out"):
        DistributedHashCounter(10, fan_out=1)
