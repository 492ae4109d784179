"""Arrays and priority queues that spill to disk when a task exceeds its memory budget."""

import tempfile
import weakref
from collections.abc import Iterator

import numpy as np

from forgelens.llm.arrays import counts_to_offsets, concat_ranges

BLOCK_SIZE = 2**16


class Workspace:
    """Allocates arrays in memory up to a total of ``memory_bytes``, then falls back to memory-mapped files.

    Spill files are anonymous temporary files in ``spill_dir``, deleted when the array is freed or the process exits.
    Without a spill directory, everything stays in memory. Arrays are processed ``block`` items at a time.
    """

    def __init__(
        self, spill_dir: str | None, memory_bytes: int, block: int = BLOCK_SIZE
    ):
        self.block = block
        self._folder, self._free = spill_dir, memory_bytes

    def zeros(self, length: int, dtype: np.dtype | type) -> np.ndarray:
        """Allocate a zero-filled array."""
        num_bytes = int(length) * np.dtype(dtype).itemsize
        if self._folder and num_bytes > max(self._free, 0):
            with tempfile.TemporaryFile(dir=self._folder) as file:
                return np.memmap(file, dtype, "w+", shape=int(length)).view(np.ndarray)
        array = np.zeros(length, dtype)
        self._free -= num_bytes
        weakref.finalize(array, self._give_back, num_bytes)
        return array

    def blocks(self, length: int) -> list[slice]:
        """Split ``length`` items into blocks and return a slice for each."""
        return [
            slice(start, min(start + self.block, length))
            for start in range(0, length, self.block)
        ]

    def _give_back(self, num_bytes: int) -> None:
        self._free += num_bytes


class BucketQueue:
    """A priority queue of records with one fixed-capacity bucket per priority.

    Each bucket is a contiguous segment of a single array, written and read sequentially for efficient disk I/O.
    Records within a bucket keep their insertion order.
    """

    def __init__(self, capacities: np.ndarray, dtype: np.dtype, workspace: Workspace):
        offsets = counts_to_offsets(capacities)
        self._records = workspace.zeros(offsets[-1], dtype)
        self._heads = offsets[:-1]
        self._tails = offsets[:-1].copy()
        self._block = workspace.block

    def push(self, buckets: np.ndarray, records: np.ndarray) -> None:
        """Append records, which must be sorted by bucket."""
        counts = np.bincount(buckets, minlength=len(self._tails))
        self._records[concat_ranges(self._tails, counts)] = records
        self._tails += counts

    def whole(self, bucket: int) -> np.ndarray:
        """Return all records currently in a bucket, in insertion order."""
        return self._records[self._heads[bucket] : self._tails[bucket]]

    def oldest_first(self, bucket: int) -> Iterator[np.ndarray]:
        """Yield blocks of a bucket's records in FIFO order, including records pushed during iteration."""
        offset = 0
        while len(block := self.whole(bucket)[offset : offset + self._block]):
            offset += len(block)
            yield block

    def newest_first(self, bucket: int) -> Iterator[np.ndarray]:
        """Iterate over blocks of a bucket's records in LIFO order."""
        records = self.whole(bucket)[::-1]
        return (
            records[start : start + self._block]
            for start in range(0, len(records), self._block)
        )
