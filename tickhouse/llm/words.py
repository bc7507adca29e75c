"""Vectorized word tokenization and hashing over the raw bytes of Arrow text batches."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickhouse.llm.arrays import GOLDEN_GAMMA, sizes_to_offsets, mix64, expand_ranges

_PREFIX_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))


def is_non_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes other than ASCII whitespace (space, tab through carriage return)."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def is_alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of digits, lowercase letters and non-ASCII bytes."""
    return (
        (data >= 0x80)
        | (data >= 0x61) & (data <= 0x7A)
        | (data >= 0x30) & (data <= 0x39)
    )


def count_words(texts: pa.Array) -> np.ndarray:
    """Count the words in each text, splitting on ASCII whitespace."""
    _, text_bounds, edges = _find_word_boundaries(texts, is_non_whitespace)
    return np.diff(np.searchsorted(edges, text_bounds)) // 2


def _find_word_boundaries(
    texts: pa.Array | pa.ChunkedArray, is_word_byte: Callable[[np.ndarray], np.ndarray]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    terminated = pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b"\n")
    text_bounds = sizes_to_offsets(pc.binary_length(terminated).to_numpy())
    data = np.frombuffer(terminated.buffers()[2] or b"", np.uint8, text_bounds[-1])
    return data, text_bounds, np.flatnonzero(np.diff(is_word_byte(data), prepend=False))


class TokenizedTexts:
    """A tokenized batch of non-null texts, with words indexed consecutively across the batch.

    ``data`` holds the bytes of the texts, each terminated by a line feed, and ``text_bounds`` their
    offsets. Word ``w`` is ``data[starts[w]:ends[w]]``, has the 64-bit hash ``hashes[w]`` and belongs
    to text ``text_no[w]``. Text ``t`` has ``counts[t]`` words, starting at word ``bounds[t]``.
    """

    def __init__(
        self,
        texts: pa.Array | pa.ChunkedArray,
        is_word_byte: Callable[[np.ndarray], np.ndarray] = is_non_whitespace,
    ):
        self.data, self.text_bounds, edges = _find_word_boundaries(texts, is_word_byte)
        self.starts, self.ends = edges[0::2], edges[1::2]
        self.bounds = np.searchsorted(edges, self.text_bounds) // 2
        self.counts = np.diff(self.bounds)
        self.text_no = np.repeat(np.arange(len(texts)), self.counts)
        self.hashes = self.hash_bytes(self.starts, self.ends)

    def hash_bytes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash each byte range of ``data``, reading it in eight-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

        def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            chunks = uint64_view[offsets] & _PREFIX_BYTE_MASKS[np.minimum(remaining, 8)]
            return mix64(mix64(chunks) + remaining.astype(np.uint64))

        lengths = ends - starts
        hashes = hash_chunks(starts, lengths)
        long_idx = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_idx] - 1) // 8
        range_idx, step = expand_ranges(np.ones_like(n_tail_chunks), n_tail_chunks)
        tail_hashes = hash_chunks(
            starts[long_idx][range_idx] + 8 * step,
            lengths[long_idx][range_idx] - 8 * step,
        )
        hashes[long_idx] += np.add.reduceat(
            tail_hashes, sizes_to_offsets(n_tail_chunks)[:-1]
        )
        return hashes

    def hash_words(self, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        """Compute a position-independent rolling hash of ``sizes`` words at each of ``starts``."""
        n_words = len(self.hashes)
        prefix_sums = np.zeros(n_words + 1, np.uint64)
        np.cumsum(
            self.hashes * np.cumprod(np.full(n_words, GOLDEN_GAMMA)),
            out=prefix_sums[1:],
        )
        inverse_powers = np.cumprod(np.full(n_words, _GOLDEN_GAMMA_INVERSE))
        return mix64(
            (prefix_sums[starts + sizes] - prefix_sums[starts]) * inverse_powers[starts]
        )

    def windows(self, size: int) -> np.ndarray:
        """Return the start index of every sliding window of ``size`` words within a single text."""
        return expand_ranges(self.bounds[:-1], np.maximum(self.counts - size + 1, 0))[1]

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer or boolean values for each text."""
        return np.diff(sizes_to_offsets(values)[self.bounds])

    def byte_counts(self) -> np.ndarray:
        """Return a 256-bin byte histogram for each text, including its terminating line feed."""
        bin_idx = np.repeat(
            np.arange(len(self.counts)) * 256, np.diff(self.text_bounds)
        )
        bin_idx += self.data
        return np.bincount(bin_idx, minlength=256 * len(self.counts)).reshape(-1, 256)
