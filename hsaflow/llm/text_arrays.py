"""Arrow text columns as flat numpy arrays: bytes, words and hashes of runs of tokens.

The functions work on many texts at once. A batch is one byte buffer with text
boundaries, so that splitting into words and hashing costs a few array
operations instead of a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text handled at once; keeps the working arrays of one step small.
CHUNK_BYTES = 1 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0x94D049BB133111EB)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on all input bits."""
    h = h ^ (h >> np.uint64(31))
    h *= _MIX
    h ^= h >> np.uint64(29)
    h *= _ODD
    h ^= h >> np.uint64(32)
    return h


def _byte_codes() -> np.ndarray:
    return mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _ODD)


BYTE_CODES = _byte_codes()


def column(batch: pa.RecordBatch, name: str) -> pa.Array:
    """One column of a batch by name."""
    return batch.column(batch.schema.get_field_index(name))


def flat_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in one array, and the boundaries of the texts in it; a null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"") if len(texts) else pa.array([], pa.large_binary())
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Consecutive texts of about `size` bytes together: first and last row, their bytes and boundaries.

    A text longer than `size` makes a chunk of its own; texts are never cut.
    """
    data, bounds = flat_texts(texts)
    first, n = 0, len(bounds) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1)
        yield first, last, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        first = last


def is_space(data: np.ndarray) -> np.ndarray:
    """The ASCII white space that separates words: space and tab to carriage return."""
    return (data == 32) | ((data >= 9) & (data <= 13))


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word in the bytes, and word boundaries of the texts (as for bytes)."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~is_space(data)
    edge = bounds[1:-1]
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    inner = edge[(edge > 0) & (edge < len(data))]  # a word never runs on into the next text
    starts[inner] = inside[1:-1][inner]
    ends[inner - 1] = inside[1:-1][inner - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes; spans are in order, apart and not empty."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    powers = np.multiply.accumulate(np.full(int(lengths.max()), _ODD | np.uint64(2), np.uint64))
    codes = BYTE_CODES[data[place + np.repeat(starts, lengths)]] * powers[place]
    return mix(np.add.reduceat(codes, first) + lengths.astype(np.uint64))


def hash_runs(tokens: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every `length` consecutive tokens, by joining hashes of shorter runs."""
    if len(tokens) < length:
        return np.zeros(0, np.uint64)
    done, total, run, size = 0, None, tokens, 1
    while True:
        if length & size:
            if total is None:
                total = run[:len(tokens) - length + 1] if size == length else run
            else:
                total = total[:len(run) - done] * _factor(size) + run[done:done + len(total)][:max(0, len(run) - done)]
            done += size
        if done == length:
            return mix(total[:len(tokens) - length + 1])
        run = run[:-size] * _factor(size) + run[size:]
        size *= 2


def _factor(size: int) -> np.uint64:
    return np.uint64(pow(0xBF58476D1CE4E5B9, size, 1 << 64))


def sampled_runs(hashes: np.ndarray, width: int) -> np.ndarray:
    """For every `width` consecutive hashes the place of the smallest, the first one if several are.

    The choice depends on the hashes in the window alone, so equal windows of
    different texts choose the same place within them.
    """
    low = ((hashes >> np.uint64(32)) << np.uint64(32)) | np.arange(len(hashes), dtype=np.uint64)
    size = 1
    while size * 2 <= width:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    if width > size:
        low = np.minimum(low[:size - width], low[width - size:])
    return (low & np.uint64(0xFFFFFFFF)).astype(np.int64)


def stretches(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For stretches of the given lengths laid end to end: the stretch and the place within it of each item."""
    owner = np.repeat(np.arange(len(lengths)), lengths)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
