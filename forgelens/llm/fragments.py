"""Split texts into overlapping fragments so that identical byte windows always land in the same shard.

A window's *anchor* is its minimizer: the fixed-length substring with the lowest hash. It depends only on the window.
Adjacent windows usually share an anchor, and a *fragment* is a run of such windows. Partitioning fragments by anchor
co-locates all identical windows while shuffling each byte about four times instead of once per window.
"""

import pickle
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from forgelens.llm.arrays import (
    GOLDEN_GAMMA,
    counts_to_offsets,
    factorize,
    group_min,
    mix64,
    owners,
    concat_ranges,
    run_starts,
    utf8_bytes,
)

_POSITION_BITS = 17
_WINDOWS_PER_CHUNK = 2**16


class WindowConfig(NamedTuple):
    """Window size (at most 128) and anchor size (at least 8), in bytes. Longer anchors are rarer but cost more."""

    window: int = 50
    anchor: int = 16

    @property
    def margin(self) -> int:
        """The maximum number of bytes a fragment can extend on either side of its anchor."""
        return self.window - self.anchor


class Spans(NamedTuple):
    """Byte ranges within documents; ``end`` is exclusive."""

    doc_id: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def merged(self) -> "Spans":
        """Merge overlapping and adjacent spans and return them sorted."""
        ids, doc_idx = np.unique(self.doc_id, return_inverse=True)
        starts = np.sort(doc_idx << 32 | self.start)
        ends = np.sort(doc_idx << 32 | self.end)
        is_new_span = starts > np.append(-1, ends[:-1])
        starts = starts[is_new_span]
        ends = ends[np.roll(is_new_span, -1)]
        return Spans(ids[starts >> 32], starts & 0xFFFFFFFF, ends & 0xFFFFFFFF)

    def packed(self) -> bytes:
        """Serialize and compress the spans for transfer between tasks of the same job."""
        return _compress(tuple(self))

    @staticmethod
    def unpacked(payload: bytes) -> "Spans":
        """Deserialize the output of :meth:`packed`."""
        return Spans(*_decompress(payload))


class Fragments(NamedTuple):
    """Fragments stored as byte rows centered on the anchor and zero-padded outside ``[first, end)``.

    Each fragment belongs to one document, where it occurs ``copies`` times. ``origins`` holds the document offset of
    each occurrence's padded row, flattened in fragment order.
    """

    route: np.ndarray
    doc_id: np.ndarray
    first: np.ndarray
    end: np.ndarray
    rows: np.ndarray
    copies: np.ndarray
    origins: np.ndarray

    def is_text(self) -> np.ndarray:
        """Return a mask of the non-padding bytes in ``rows``."""
        columns = np.arange(self.rows.shape[1], dtype=np.uint8)
        return (columns >= self.first[:, None]) & (columns < self.end[:, None])

    def packed(self) -> bytes:
        """Serialize the fragments for transfer between tasks. Text compresses best separately and without padding."""
        metadata = _compress((self.rows.shape, *self._replace(rows=None)))
        return pickle.dumps((metadata, zstandard.compress(self.rows[self.is_text()])))

    @staticmethod
    def unpacked(payload: bytes) -> "Fragments":
        """Deserialize the output of :meth:`packed`."""
        metadata, text = pickle.loads(payload)
        shape, *columns = _decompress(metadata)
        fragments = Fragments(*columns)._replace(rows=np.zeros(shape, np.uint8))
        fragments.rows[fragments.is_text()] = np.frombuffer(
            zstandard.decompress(text), np.uint8
        )
        return fragments

    def take(self, indices: np.ndarray) -> "Fragments":
        """Select the fragments at the given indices."""
        origins = self.origins[
            concat_ranges(counts_to_offsets(self.copies)[indices], self.copies[indices])
        ]
        return Fragments(
            *(column.take(indices, axis=0) for column in self[:-1]), origins
        )

    def split(self, keys: np.ndarray) -> Iterator[tuple[int, "Fragments"]]:
        """Group the fragments by key and yield ``(key, fragments)`` pairs."""
        order = np.argsort(keys, kind="stable")
        ordered, keys = self.take(order), keys[order]
        bounds = np.append(np.flatnonzero(run_starts(keys)), len(keys))
        offsets = counts_to_offsets(ordered.copies)
        for start, stop in zip(bounds, bounds[1:]):
            origins = ordered.origins[offsets[start] : offsets[stop]]
            yield int(keys[start]), Fragments(
                *(column[start:stop] for column in ordered[:-1]), origins
            )

    def spans(self, indices: np.ndarray, start: np.ndarray, end: np.ndarray) -> Spans:
        """Map columns ``[start, end)`` of the selected fragments to document spans, one per occurrence."""
        counts = self.copies[indices]
        origins = self.origins[
            concat_ranges(counts_to_offsets(self.copies)[indices], counts)
        ].astype(np.int64)
        return Spans(
            self.doc_id[indices].repeat(counts),
            origins + start.repeat(counts),
            origins + end.repeat(counts),
        )

    def collapsed(self) -> tuple["Fragments", Spans]:
        """Deduplicate fragments, keeping the lowest ``doc_id``. Also return the duplicate spans in other documents."""
        group_ids = factorize(np.column_stack((self.rows, self.first, self.end)))
        is_duplicate = self.doc_id > group_min(group_ids, self.doc_id)
        duplicate_idx = np.flatnonzero(is_duplicate)
        canonical_idx = np.flatnonzero(~is_duplicate)
        canonical_idx = canonical_idx[
            np.argsort(group_ids[canonical_idx], kind="stable")
        ]
        group_starts = np.flatnonzero(run_starts(group_ids[canonical_idx]))
        counts = self.copies[canonical_idx]
        distinct = self.take(canonical_idx[group_starts])._replace(
            copies=np.add.reduceat(counts, group_starts, dtype=np.int32),
            origins=self.origins[
                concat_ranges(counts_to_offsets(self.copies)[canonical_idx], counts)
            ],
        )
        return (
            distinct,
            self.spans(
                duplicate_idx, self.first[duplicate_idx], self.end[duplicate_idx]
            ).merged(),
        )


def joined[Columns: (Fragments, Spans)](parts: Sequence[Columns]) -> Columns:
    """Concatenate several batches of fragments or spans."""
    return type(parts[0])(*map(np.concatenate, zip(*parts)))


def extract_fragments(
    batch: pa.RecordBatch, config: WindowConfig, hot_keys: np.ndarray
) -> Iterator[Fragments]:
    """Yield the fragments of the texts in bounded chunks. Each window belongs to exactly one fragment.

    A fragment's partition key (``route``) is a hash of its anchor. For keys in the sorted ``hot_keys`` array, each
    window becomes its own fragment keyed by all its bytes, which spreads a skewed anchor across all shards.
    """
    content, offsets = utf8_bytes(batch["text"])
    window, margin = config.window, config.margin
    padded = np.concatenate(
        (np.zeros(margin, np.uint8), content, np.zeros(window + margin, np.uint8))
    )
    row_view = sliding_window_view(padded, window + margin)
    columns = np.arange(window + margin, dtype=np.uint8)
    window_counts = np.maximum(np.diff(offsets) - window + 1, 0)
    doc_ids = batch["doc_id"].to_numpy()
    bounds = np.column_stack((offsets[:-1], offsets[:-1] + window_counts)).ravel()

    for chunk_start in range(0, len(content) - window + 1, _WINDOWS_PER_CHUNK):
        hashes, mins = _compute_minimizers(
            content[chunk_start : chunk_start + _WINDOWS_PER_CHUNK + window - 1], config
        )
        is_start = run_starts(mins)
        is_start[
            bounds[(bounds >= chunk_start) & (bounds < chunk_start + len(mins))]
            - chunk_start
        ] = True
        starts = np.flatnonzero(is_start)
        counts = np.diff(starts, append=len(mins))
        doc_idx, crosses_boundary = np.divmod(
            np.searchsorted(bounds, chunk_start + starts, "right") - 1, 2
        )
        anchors = (mins[starts] % 2**_POSITION_BITS).astype(np.int64)
        keys = mix64(hashes[anchors])

        is_hot = np.searchsorted(hot_keys, keys, "right") > np.searchsorted(
            hot_keys, keys
        )
        fragment_counts = np.where(crosses_boundary, 0, np.where(is_hot, counts, 1))
        run = owners(fragment_counts)
        doc_idx = doc_idx[run]
        anchors = anchors[run]
        keys = keys[run]
        is_hot = is_hot[run]
        counts = counts[run]
        first = (concat_ranges(starts, fragment_counts) - anchors + margin).astype(
            np.uint8
        )
        end = (first + np.where(is_hot, 1, counts) + window - 1).astype(np.uint8)
        rows = row_view[chunk_start + anchors] * (
            (columns >= first[:, None]) & (columns < end[:, None])
        )
        keys[is_hot] = mix64(
            rows[is_hot] @ mix64(columns.astype(np.uint64) + GOLDEN_GAMMA)
        )
        origins = (chunk_start + anchors - margin - offsets[doc_idx]).astype(np.int32)
        yield Fragments(
            keys,
            doc_ids[doc_idx],
            first,
            end,
            rows,
            np.ones(len(rows), np.int32),
            origins,
        )


def _compress(columns: tuple) -> bytes:
    return zstandard.compress(pickle.dumps(columns, protocol=5))


def _decompress(payload: bytes) -> tuple:
    return pickle.loads(zstandard.decompress(payload))


def _compute_minimizers(
    content: np.ndarray, config: WindowConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash at each offset and each window's minimum hash, with its leftmost offset in the low bits."""
    uint64_view = np.ndarray(len(content) - 7, "<u8", content, strides=(1,))
    hashes = np.zeros(len(content) - config.anchor + 1, np.uint64)
    for offset in (*range(0, config.anchor - 8, 8), config.anchor - 8):
        hashes ^= hashes >> 32
        hashes += uint64_view[offset : offset + len(hashes)]
        hashes *= GOLDEN_GAMMA
    mins = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    width = 1
    while width <= config.margin:
        step = min(width, config.margin + 1 - width)
        mins = np.minimum(mins[:-step], mins[step:])
        width = width + step
    return hashes, mins
