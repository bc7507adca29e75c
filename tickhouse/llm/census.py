"""Distributed hash counting: find each document's hashes that repeat in the corpus, with counts.

There is one hash per word of the corpus and most occur once, so a row per hash would make the
shuffle many times larger than the text. Instead, documents are split into shards of bounded size:

1. Each shard pre-aggregates its hashes and sends them to hash buckets as packed messages.
2. Each bucket sums the counts and responds to every shard with that shard's repeated hashes.
3. Each shard is cogrouped with its responses.

A sender emits at most ``FAN_OUT`` messages, since more would leave them nearly empty. With more
buckets than that, messages are routed over multiple hops, as in a butterfly network: each reducer
(the ``stop`` column) aggregates its input, forwards the sums towards their buckets, and later
relays the responses back. One hop handles 128 GiB of text and two handle 4 PiB.

Every sender reports a hash once, so a reducer receives about one shard's worth of hashes, and even
a hash found in every document arrives at most ``FAN_OUT`` times. All stages reuse a single shuffle
of the texts, and none depends on row order.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickhouse.llm.arrays import sizes_to_offsets, find_runs
from tickhouse.llm.documents import ROW_BYTES
from tickhouse.sizing import get_shuffle_partitions

SHARD_BYTES = 4 << 20
FAN_OUT = 1 << 15
_RESPONSE_SCHEMA = "sender int, stop int, hashes binary, offsets binary, counts binary"
MESSAGE_SCHEMA = f"{_RESPONSE_SCHEMA}, indexed binary"
_COUNT = _OFFSET = np.dtype(np.uint32)


@dataclass(frozen=True)
class Shards:
    """Sharded rows, each with a ``text``, a unique ``row_no`` and a ``shard`` below ``count``."""

    rows: DataFrame
    count: int

    @classmethod
    def deal(cls, texts: DataFrame, shard_bytes: int = SHARD_BYTES) -> "Shards":
        """Randomly assign rows, including duplicates, to shards of about ``shard_bytes`` each."""
        total_bytes = (
            texts.agg(F.sum(F.octet_length("text").cast("long") + ROW_BYTES)).first()[0]
            or 0
        )
        num_cores = texts.sparkSession.sparkContext.defaultParallelism
        num_shards = max(math.ceil(total_bytes / shard_bytes), num_cores)
        # Sort first so that row numbers are deterministic across task retries.
        sharded_df = (
            texts.sortWithinPartitions(F.xxhash64(*texts.columns))
            .withColumn("row_no", F.monotonically_increasing_id())
            .withColumn(
                "shard", F.pmod(F.xxhash64("row_no"), F.lit(num_shards)).cast("int")
            )
        )
        return cls(sharded_df, num_shards)

    def ask(self, build_messages: Callable[[pa.Table], pa.Table]) -> DataFrame:
        """Apply ``build_messages`` to each shard's rows and return the messages."""
        return _group_round_robin(self.rows, "shard").applyInArrow(
            build_messages, MESSAGE_SCHEMA
        )

    def meet(
        self,
        responses: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Cogroup each shard's rows with its responses and apply ``func``."""
        cogrouped = _group_round_robin(self.rows, "shard").cogroup(
            _group_round_robin(responses, "sender")
        )
        return cogrouped.applyInArrow(func, schema)


@dataclass(frozen=True)
class DistributedHashCounter:
    """Counts 64-bit hashes across all shards, using as many ``buckets`` as there are shards.

    Unless ``exact`` is set, only 32 bits are shuffled along with the bucket id. About one hash in
    5,000 then collides, at any scale, so counts may be overestimated but never underestimated.
    ``fan_out`` determines the number of hops and does not affect the counts.
    """

    buckets: int
    exact: bool = False
    fan_out: int = FAN_OUT

    def __post_init__(self) -> None:
        if self.fan_out < 2:
            raise ValueError("fan_out must be at least 2")

    def parcels(
        self,
        rows: pa.Table,
        hashes: np.ndarray,
        indexed: np.ndarray | None = None,
        routes: np.ndarray | None = None,
    ) -> pa.Table:
        """Count the ``hashes`` of the shard containing ``rows`` and pack them into messages.

        If an ``indexed`` mask is given, a hash gets a response only if some shard flags it. Exact
        mode takes secondary hashes as ``routes``: they select the bucket, extending the 64 bits.
        """
        keys = self._keys(hashes)
        if self.exact:
            unique_keys, first_idx, counts = np.unique(
                keys, return_index=True, return_counts=True
            )
            buckets = routes[first_idx] % np.uint64(self.buckets)
        else:
            unique_keys, counts = np.unique(keys, return_counts=True)
            buckets = unique_keys >> np.uint64(32)
        is_indexed = np.full(len(unique_keys), indexed is None)
        if indexed is not None:
            is_indexed[np.searchsorted(unique_keys, np.sort(keys[indexed]))] = True
        return self._hops[0].send(
            rows["shard"][0].as_py(), _Tally(unique_keys, buckets, counts), is_indexed
        )

    def answers(self, messages: DataFrame) -> DataFrame:
        """Return, for each shard, its hashes that occur at least twice in the corpus."""
        return _fetch_responses(messages, *self._hops)

    def counts(self, responses: pa.Table, hashes: np.ndarray) -> np.ndarray:
        """Return the global count of each of a shard's ``hashes``, or 0 if it has no response."""
        return self._hops[0].unpacked(responses).counts_of(self._keys(hashes))

    @property
    def _hops(self) -> list["_Hop"]:
        """The fewest hops that reach every bucket, all with about the same fan-out."""
        num_hops = 1
        while self.fan_out**num_hops < self.buckets:
            num_hops += 1
        hop_fan_out = min(math.ceil(self.buckets ** (1 / num_hops)), self.fan_out)
        return [
            _Hop(hop_fan_out**remaining, self.exact)
            for remaining in reversed(range(num_hops))
        ]

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        return hashes if self.exact else hashes % np.uint64(self.buckets << 32)


@dataclass(frozen=True)
class _Tally:
    """Parallel arrays of hash ``keys``, their buckets and their counts."""

    keys: np.ndarray
    buckets: np.ndarray
    counts: np.ndarray

    def take(self, indices: np.ndarray) -> "_Tally":
        return _Tally(self.keys[indices], self.buckets[indices], self.counts[indices])

    def counts_of(self, keys: np.ndarray) -> np.ndarray:
        """Look up the count of each key, or 0 if it is missing. ``self.keys`` must be unique."""
        return np.append(self.counts, 0)[pd.Index(self.keys).get_indexer(keys)]


@dataclass(frozen=True)
class _Hop:
    """A shuffle that routes each hash to the block of ``stride`` buckets containing its bucket.

    A block has one reducer per bucket, and senders are distributed across them. Each hash carries
    its bucket's offset within the block, except on the last hop, where the reducer is the bucket.
    """

    stride: int
    exact: bool

    def send(self, sender: int, tally: _Tally, is_indexed: np.ndarray) -> pa.Table:
        """Build one message per destination block."""
        blocks = tally.buckets // np.uint64(self.stride)
        order = np.argsort(blocks, kind="stable")
        starts, sizes = find_runs(blocks[order])
        reducers = (
            blocks[order[starts]].astype(np.int32) * self.stride + sender % self.stride
        )
        messages = self._packed(
            np.full_like(reducers, sender), reducers, tally.take(order), sizes
        )
        return messages.append_column("indexed", pack(is_indexed[order], sizes))

    def add_up(self, messages: pa.Table) -> tuple[_Tally, np.ndarray, np.ndarray]:
        """Sum counts by hash and return the totals, their indexed mask and the inverse indices."""
        received = self.unpacked(messages)
        keys, inverse = np.unique(received.keys, return_inverse=True)
        buckets = np.zeros(len(keys), np.uint64)
        np.maximum.at(buckets, inverse, received.buckets)
        is_indexed = np.bincount(inverse, unpack(messages["indexed"], bool)) > 0
        return (
            _Tally(keys, buckets, np.bincount(inverse, received.counts)),
            is_indexed,
            inverse,
        )

    def reply(self, messages: pa.Table, totals: np.ndarray) -> pa.Table:
        """Respond to each message with its hashes that have nonzero ``totals``."""
        nonzero_idx = np.flatnonzero(totals)
        sizes = np.diff(
            np.searchsorted(nonzero_idx, sizes_to_offsets(_message_sizes(messages)))
        )
        matched = replace(self.unpacked(messages), counts=totals).take(nonzero_idx)
        return self._packed(
            messages["sender"], messages["stop"], matched, sizes
        ).filter(sizes > 0)

    def unpacked(self, messages: pa.Table) -> _Tally:
        """Deserialize messages or responses and concatenate their hashes."""
        block_starts = messages["stop"].to_numpy() // self.stride * self.stride
        buckets = np.repeat(block_starts.astype(np.uint64), _message_sizes(messages))
        if self.stride > 1:
            buckets += unpack(messages["offsets"], _OFFSET)
        hashes = unpack(messages["hashes"], self._sent)
        keys = hashes if self.exact else buckets << np.uint64(32) | hashes
        return _Tally(keys, buckets, unpack(messages["counts"], _COUNT))

    def _packed(
        self, senders: ArrayLike, reducers: ArrayLike, tally: _Tally, sizes: np.ndarray
    ) -> pa.Table:
        offsets = pa.nulls(len(sizes), pa.binary())
        if self.stride > 1:
            offsets = pack(
                (tally.buckets % np.uint64(self.stride)).astype(_OFFSET), sizes
            )
        counts = np.minimum(tally.counts, np.iinfo(_COUNT).max).astype(_COUNT)
        return pa.table(
            {
                "sender": senders,
                "stop": reducers,
                "hashes": pack(tally.keys.astype(self._sent), sizes),
                "offsets": offsets,
                "counts": pack(counts, sizes),
            }
        )

    @property
    def _sent(self) -> type:
        return np.uint64 if self.exact else np.uint32


def _fetch_responses(messages: DataFrame, hop: _Hop, *next_hops: _Hop) -> DataFrame:
    """Return the responses to one hop's ``messages``, recursing through ``next_hops``."""

    def respond(received: pa.Table) -> pa.Table:
        sums, is_indexed, inverse = hop.add_up(received)
        return hop.reply(
            received, np.where(is_indexed & (sums.counts > 1), sums.counts, 0)[inverse]
        )

    def forward_counts(received: pa.Table) -> pa.Table:
        sums, is_indexed, _ = hop.add_up(received)
        return next_hops[0].send(received["stop"][0].as_py(), sums, is_indexed)

    def relay_responses(received: pa.Table, responses: pa.Table) -> pa.Table:
        totals = next_hops[0].unpacked(responses).counts_of(hop.unpacked(received).keys)
        return hop.reply(received, totals)

    by_reducer = _group_round_robin(messages, "stop")
    if not next_hops:
        return by_reducer.applyInArrow(respond, _RESPONSE_SCHEMA)
    next_responses = _fetch_responses(
        by_reducer.applyInArrow(forward_counts, MESSAGE_SCHEMA), *next_hops
    )
    return by_reducer.cogroup(
        _group_round_robin(next_responses, "sender")
    ).applyInArrow(relay_responses, _RESPONSE_SCHEMA)


def _message_sizes(messages: pa.Table) -> np.ndarray:
    return pc.binary_length(messages["counts"]).to_numpy() // _COUNT.itemsize


def _group_round_robin(df: DataFrame, id_column: str) -> GroupedData:
    """Partition groups round-robin by id. Hash partitioning would give some tasks 3x the load."""
    return df.repartitionById(get_shuffle_partitions(df), F.col(id_column)).groupBy(
        id_column
    )


def pack(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Serialize consecutive lists of numbers as binary values, which are opaque to Spark."""
    offsets = (sizes_to_offsets(sizes) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def unpack(packed: pa.ChunkedArray, dtype: np.dtype | type) -> np.ndarray:
    """Deserialize the output of :func:`pack` into one flat array."""
    return np.frombuffer(b"".join(packed.to_pylist()), dtype)
