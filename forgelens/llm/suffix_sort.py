"""Induced suffix sorting in external memory (Nong, Zhang and Chan, 2009; Bingmann, Fischer and Osipov, 2013).

A suffix is *S-type* (``rises``) if it is smaller than the next suffix, and *L-type* otherwise. An *LMS* (leftmost
S-type, or valley) suffix is an S-type suffix preceded by an L-type one. Given the sorted LMS suffixes, an ascending
sweep through a priority queue sorts all L-type suffixes, and a descending sweep then sorts all S-type suffixes: each
dequeued suffix enqueues its predecessor. LMS suffixes are sorted by recursing on the reduced text of LMS substring
names.

Queue entries carry the length of the longest common prefix (LCP) with their neighbour, so the last two sweeps also
induce the LCP values. All text-sized arrays are stored in a :class:`Workspace` and processed block by block.
"""

from collections.abc import Iterable, Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from forgelens.llm.arrays import counts_to_offsets, concat_ranges, run_starts
from forgelens.llm.disk_queue import BucketQueue, Workspace

SUFFIX_DTYPE = np.dtype([("start", np.int32), ("common", np.int32)])

Blocks = Iterable[np.ndarray]

_SUFFIXES_PER_SHARED_BUCKET = 4096


def sorted_suffixes(
    text: np.ndarray, depth: int, workspace: Workspace
) -> Iterator[np.ndarray]:
    """Yield all suffixes in blocks, in descending order. The text must be under 2 GiB.

    ``common`` is the LCP length in bytes with the previous suffix in the output, capped at ``depth``.
    """
    if len(text) > np.iinfo(SUFFIX_DTYPE["start"]).max - depth:
        raise ValueError("The text is too long for 32-bit positions.")
    if len(text):
        yield from _ByteLevel(text, depth, workspace).descending()


def prefix_classes(text: np.ndarray, depth: int, workspace: Workspace) -> np.ndarray:
    """Return a 1-based class id per position. Ids are equal if and only if the next ``depth`` bytes are equal."""
    classes = workspace.zeros(len(text), np.int32)
    num_classes = 0
    for block in sorted_suffixes(text, depth, workspace):
        class_ids = num_classes + np.cumsum(block["common"] < depth)
        classes[block["start"]], num_classes = class_ids, class_ids[-1]
    return classes


def _build_suffix_records(starts: np.ndarray, lcp: np.ndarray | int = 0) -> np.ndarray:
    records = np.empty(len(starts), SUFFIX_DTYPE)
    records["start"], records["common"] = starts, lcp
    return records


class _Level:
    """One recursion level of the sort. Bucket i of its queues covers the symbols in ``[edges[i], edges[i + 1])``."""

    def __init__(self, text: np.ndarray, edges: np.ndarray, workspace: Workspace):
        self.text = text
        self.edges = edges
        self.workspace = workspace
        self.rises = workspace.zeros(len(text), bool)
        self.sizes = np.zeros(len(edges) - 1, np.int64)
        for block in reversed(workspace.blocks(len(text))):
            self.sizes += np.bincount(self.buckets(block), minlength=len(self.sizes))
            # A run of equal symbols takes its type from the next different symbol, or from the suffix after the block.
            diffs = np.diff(text[block.start : block.stop + 1].astype(np.int64))
            changes = np.flatnonzero(diffs)
            is_s_type = np.append(
                diffs[changes] > 0, self.rises[block.stop : block.stop + 1].any()
            )
            self.rises[block] = np.repeat(
                is_s_type,
                np.diff(changes + 1, prepend=0, append=block.stop - block.start),
            )

    def buckets(self, starts: np.ndarray | slice) -> np.ndarray:
        return np.searchsorted(self.edges, self.text[starts], "right") - 1

    def descending(self) -> Iterator[np.ndarray]:
        return self.induce(self._sorted_valleys(), is_final=True)

    def induce(self, lms_blocks: Blocks, is_final: bool) -> Iterator[np.ndarray]:
        """Induce a descending order of all suffixes, which is exact if ``lms_blocks`` is in descending order."""
        seeds, l_type_queue = self._queue(), self._queue()
        for starts in lms_blocks:
            self.push(seeds, starts)
        self.push(l_type_queue, np.array([len(self.text) - 1]))
        for _ in self.sweep(l_type_queue, seeds, upward=True, is_final=is_final):
            pass
        del seeds
        return self.sweep(self._queue(), l_type_queue, upward=False, is_final=is_final)

    def sweep(
        self, queue: BucketQueue, seeds: BucketQueue, upward: bool, is_final: bool
    ) -> Iterator[np.ndarray]:
        """Scan the suffixes in order. In each bucket, queued suffixes precede the seeds from the previous sweep."""
        for bucket in np.flatnonzero(self.sizes)[:: 1 if upward else -1]:
            if self.edges[bucket + 1] - self.edges[bucket] > 1:
                sources = [
                    [
                        self._settle(
                            bucket,
                            queue.whole(bucket),
                            seeds.whole(bucket)[::-1],
                            upward,
                        )
                    ]
                ]
            else:
                sources = [queue.oldest_first(bucket), seeds.newest_first(bucket)]
            for block in (
                block for source in sources for block in source if len(block)
            ):
                self.push(
                    queue, block["start"][self.inducing(block["start"], upward)] - 1
                )
                yield block

    def inducing(self, starts: np.ndarray, upward: bool) -> np.ndarray:
        """Return the indices of the suffixes whose predecessor is induced in this sweep."""
        return np.flatnonzero((starts > 0) & (self.rises[starts - 1] != upward))

    def push(self, queue: BucketQueue, starts: np.ndarray) -> None:
        buckets = self.buckets(starts)
        order = np.argsort(buckets, kind="stable")
        queue.push(buckets[order], _build_suffix_records(starts[order]))

    def _queue(self) -> BucketQueue:
        return BucketQueue(self.sizes, SUFFIX_DTYPE, self.workspace)

    def _settle(
        self, bucket: int, queued: np.ndarray, seeds: np.ndarray, upward: bool
    ) -> np.ndarray:
        """Sort a bucket shared by several rare symbols, including all suffixes induced within the bucket."""

        def sort_by_symbol(*parts: np.ndarray) -> np.ndarray:
            starts = np.concatenate(parts)
            return starts[
                np.argsort(
                    self.text[starts] if upward else -self.text[starts], kind="stable"
                )
            ]

        queued = sort_by_symbol(queued["start"])
        seeds = sort_by_symbol(seeds["start"])
        prev_induced = queued[:0]
        while True:
            starts = sort_by_symbol(queued, prev_induced, seeds)
            induced = starts[self.inducing(starts, upward)] - 1
            symbols = self.text[induced]
            induced = induced[
                (symbols >= self.edges[bucket]) & (symbols < self.edges[bucket + 1])
            ]
            if len(induced) == len(prev_induced):
                return _build_suffix_records(starts)
            prev_induced = induced

    def _valleys_among(self, starts: np.ndarray) -> np.ndarray:
        return starts[(starts > 0) & self.rises[starts] & ~self.rises[starts - 1]]

    def _sorted_valleys(self) -> Iterator[np.ndarray]:
        """Yield the LMS positions in descending suffix order."""
        workspace, length = self.workspace, len(self.text)
        # LMS positions are never adjacent, so position // 2 is a unique key for looking up an LMS index.
        lms_starts, lms_indices = (
            workspace.zeros(length // 2 + 1, np.int32) for _ in range(2)
        )
        count = 0
        for block in workspace.blocks(length):
            block_lms = self._valleys_among(np.arange(block.start, block.stop))
            lms_starts[count : count + len(block_lms)], lms_indices[block_lms // 2] = (
                block_lms,
                np.arange(count, count + len(block_lms)),
            )
            count += len(block_lms)
        if not count:
            return
        lms_starts[count] = length

        # Inducing from unsorted LMS suffixes sorts them by LMS substring, so equal substrings become adjacent.
        names = workspace.zeros(count, np.int32)
        min_name = count
        num_seen = 0
        prev_lms = lms_starts[:0]
        pivots = [np.array([-1, count - 1])]
        for block in self.induce(
            (lms_starts[part] for part in workspace.blocks(count)), is_final=False
        ):
            block_lms = lms_indices[self._valleys_among(block["start"]) // 2]
            if len(block_lms):
                block_names = min_name - np.cumsum(
                    self._is_new_stretch(lms_starts, np.append(prev_lms, block_lms))[
                        len(prev_lms) :
                    ]
                )
                names[block_lms] = block_names
                pivots.append(
                    block_names[
                        -num_seen
                        % _SUFFIXES_PER_SHARED_BUCKET :: _SUFFIXES_PER_SHARED_BUCKET
                    ].copy()
                )
                min_name = block_names[-1]
                num_seen = num_seen + len(block_lms)
                prev_lms = block_lms[-1:]

        if min_name == 0:
            for part in workspace.blocks(count):
                lms_indices[count - 1 - names[part]] = lms_starts[part]
            yield from (lms_indices[part] for part in workspace.blocks(count))
        else:
            # Give each pivot its own bucket, which bounds the size of the buckets in between.
            edges = np.unique(np.concatenate(pivots)[:, None] + [0, 1])
            yield from (
                lms_starts[block["start"]]
                for block in _Level(names, edges, workspace).descending()
            )

    def _is_new_stretch(
        self, lms_starts: np.ndarray, lms_indices: np.ndarray
    ) -> np.ndarray:
        """Return whether each LMS substring in ``lms_indices`` differs from the one listed before it."""
        starts = lms_starts[lms_indices]
        ends = lms_starts[lms_indices + 1]
        lengths = np.where(ends < len(self.text), ends - starts + 1, 0)
        is_new = run_starts(lengths)
        same_length = np.flatnonzero(~is_new)
        current, previous = (
            self.text[concat_ranges(starts[same_length - lag], lengths[same_length])]
            for lag in (0, 1)
        )
        is_new[same_length] = np.logical_or.reduceat(
            current != previous, counts_to_offsets(lengths[same_length])[:-1]
        )
        return is_new


class _ByteLevel(_Level):
    """The top recursion level, with one bucket per byte value. Its final sweeps also induce the LCP values."""

    def __init__(self, text: np.ndarray, depth: int, workspace: Workspace):
        padded = workspace.zeros(len(text) + depth, np.uint8)
        padded[: len(text)] = text
        self._depth = depth
        self._prefixes = sliding_window_view(padded, depth)
        super().__init__(padded[: len(text)], np.arange(257), workspace)

    def buckets(self, starts: np.ndarray | slice) -> np.ndarray:
        return self.text[starts]

    def sweep(
        self, queue: BucketQueue, seeds: BucketQueue, upward: bool, is_final: bool
    ) -> Iterator[np.ndarray]:
        if not is_final:
            yield from super().sweep(queue, seeds, upward, is_final)
            return
        # For each byte, the minimum LCP since the last push to its bucket, or -1 before the first push.
        min_lcp = np.array(
            [0 if len(queue.whole(byte)) else -1 for byte in range(256)], np.int32
        )
        prev_start = len(self.text)
        for bucket in np.flatnonzero(self.sizes)[:: 1 if upward else -1]:
            for are_seeds, blocks in enumerate(
                (queue.oldest_first(bucket), seeds.newest_first(bucket))
            ):
                for block in blocks:
                    if are_seeds:
                        # Seeds are read in reverse, so each holds the next one's LCP. LMS seeds have no LCP yet.
                        block = _build_suffix_records(
                            block["start"], np.roll(block["common"], 1)
                        )
                        missing_lcp = block[: len(block) if upward else 1]
                        missing_lcp["common"] = self._compare(
                            np.append(prev_start, missing_lcp["start"])
                        )
                    self._push_with_common(queue, block, upward, min_lcp)
                    prev_start = block["start"][-1]
                    yield block

    def _compare(self, starts: np.ndarray) -> np.ndarray:
        """Return the LCP length of each consecutive pair of suffixes."""
        prefixes = self._prefixes[starts]
        mismatches = prefixes[1:] != prefixes[:-1]
        lcp = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), self._depth)
        return np.minimum(lcp, len(self.text) - np.maximum(starts[1:], starts[:-1]))

    def _push_with_common(
        self, queue: BucketQueue, block: np.ndarray, upward: bool, min_lcp: np.ndarray
    ) -> None:
        """Push induced suffixes. The LCP of bucket neighbours is 1 + the minimum LCP between their inducing suffixes."""
        inducing = self.inducing(block["start"], upward)
        buckets = self.text[block["start"][inducing] - 1]
        order = np.argsort(buckets, kind="stable")
        inducing = inducing[order]
        buckets = buckets[order]
        is_first = run_starts(buckets)
        is_last = np.roll(is_first, -1)

        lcp = np.append(block["common"], np.int32(self._depth))
        range_min = np.roll(np.minimum.reduceat(lcp, inducing + 1), 1)
        range_min[is_first] = np.minimum(
            min_lcp[buckets[is_first]], np.minimum.accumulate(lcp)[inducing[is_first]]
        )
        tail_min = np.minimum.accumulate(lcp[::-1])[::-1]
        np.minimum(min_lcp, tail_min[0], out=min_lcp)
        min_lcp[buckets[is_last]] = tail_min[inducing[is_last] + 1]
        queue.push(
            buckets,
            _build_suffix_records(
                block["start"][inducing] - 1, np.minimum(range_min + 1, self._depth)
            ),
        )
