"""Vectorised NumPy and Arrow helpers for processing batches of text on executors."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]

# 2**64 divided by the golden ratio: an odd increment that maximally spreads consecutive integers before hashing.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def random_uint64(seeds: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the pseudorandom uint64 at the given zero-based index of each seed's stream."""
    return mix64(seeds + (indices + 1).astype(np.uint64) * GOLDEN_GAMMA)


def owners(counts: np.ndarray) -> np.ndarray:
    """Expand group sizes into a group index per element: ``[2, 0, 1]`` gives ``[0, 0, 2]``."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + count)``: ``[10, 20]`` and ``[2, 1]`` give ``[10, 11, 20]``."""
    return np.arange(counts.sum()) + np.repeat(
        starts - counts_to_offsets(counts)[:-1], counts
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """Dictionary-encode values as zero-based integer codes, in order of first appearance.

    Each row of a 2-D byte array is treated as one value.
    """
    if isinstance(values, np.ndarray) and values.ndim == 2:
        data = pa.py_buffer(np.ascontiguousarray(values))
        values = pa.Array.from_buffers(
            pa.binary(values.shape[1]), len(values), [None, data]
        )
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def group_min(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the group minimum for each element. Group ids must be small non-negative integers."""
    minima = np.full(
        group_ids.max(initial=0) + 1, np.iinfo(values.dtype).max, values.dtype
    )
    np.minimum.at(minima, group_ids, values)
    return minima[group_ids]


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the offsets of a string array, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of ``data`` between consecutive ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def split_batches(
    batches: Batches, max_bytes: int = 2**20, max_rows: int = 4096
) -> Iterator[pa.RecordBatch]:
    """Split batches to at most ``max_rows`` rows and ``max_bytes`` of ``text``. An oversized row gets its own batch."""
    for batch in batches:
        offsets = counts_to_offsets(pc.binary_length(batch["text"]).to_numpy())
        start = 0
        while start < len(batch):
            rows_within_limit = (
                int(np.searchsorted(offsets, offsets[start] + max_bytes, "right"))
                - 1
                - start
            )
            num_rows = min(max(rows_within_limit, 1), max_rows)
            yield batch.slice(start, num_rows)
            start += num_rows
        # Python workers are reused across tasks, and Arrow's allocator would otherwise retain the task's peak memory.
        pa.default_memory_pool().release_unused()
