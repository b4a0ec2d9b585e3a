"""Executor-side Arrow and NumPy helpers for splitting texts into words and hashing word n-grams."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Intermediate arrays use about twenty times as much memory as the input text.
SLICE_BYTES = 2**21

_ODD_MULTIPLIERS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return slices of about ``target_bytes`` bytes each, without splitting any text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    slice_ids = (lengths.cumsum() - lengths) // target_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(texts)]))


def to_byte_buffer(
    texts: pa.Array, suffix: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate texts, each with ``suffix``; return the bytes and offsets. Nulls count as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    joined = pc.binary_join_element_wise(
        binary, *pa.array([suffix, b""], pa.large_binary())
    )
    _, offset_buffer, data = joined.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(joined) + 1)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


def stretches(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array of the bytes between consecutive ``offsets``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class TokenizedTexts:
    """A batch of texts as one flat word sequence. Text ``n`` has words ``first[n]:first[n + 1]``."""

    def __init__(self, texts: pa.Array):
        self.data, self.bounds = to_byte_buffer(texts, b" ")
        in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        self._edges = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts, self.ends = self._edges[::2], self._edges[1::2]
        self.first = np.searchsorted(self.starts, self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """Return two rows of independent 64-bit hashes, with one column per word."""
        if not len(self):
            return np.zeros((2, 0), np.uint64)
        words = stretches(self.data, self._edges).take(
            np.arange(0, len(self._edges), 2)
        )
        encoded = words.dictionary_encode()
        digests = b"".join(
            map(xxhash.xxh3_128_digest, encoded.dictionary.to_numpy(False))
        )
        return (
            np.frombuffer(digests, "<u8")
            .reshape(-1, 2)
            .T.take(encoded.indices.to_numpy(), axis=1)
        )

    def opens_window(self, width: int) -> np.ndarray:
        """Return a mask of the words that start a window of ``width`` words within a single text."""
        return np.arange(len(self)) + width <= np.repeat(
            self.first[1:], np.diff(self.first)
        )


def sliding_reduce(combine: Callable, values: np.ndarray, width: int) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by doubling spans, which may overlap."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[..., :-step], values[..., step:])
        span = span + step
    return values


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer in which every input bit affects all output bits."""
    values = (values ^ (values >> np.uint64(31))) * _ODD_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(29))) * _ODD_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(32))


def window_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute an order-sensitive hash of each sliding window of ``width`` words."""

    def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left ^ (left >> np.uint64(31))) * _ODD_MULTIPLIERS[0] + right

    return sliding_reduce(combine_hashes, word_hashes, width)
