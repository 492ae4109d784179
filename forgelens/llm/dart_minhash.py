"""Weighted word shingles and their DartMinHash signatures (Christiani, 2020).

Each shingle defines a region of the weight-rank plane, bounded by its weight and unbounded in rank. Random points
("darts") are drawn from a Poisson process seeded only by the shingle, and each is assigned to one signature
coordinate. For each coordinate, a text's signature holds the minimum rank of the darts inside its regions. The
probability that two signatures match at a coordinate is exactly the weighted Jaccard similarity of their texts. A
signature of length k takes about k log k darts plus one per shingle, rather than k per shingle.
"""

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forgelens.llm.arrays import (
    GOLDEN_GAMMA,
    counts_to_offsets,
    random_uint64,
    mix64,
    owners,
    concat_ranges,
    run_starts,
)
from forgelens.llm.words import hash_words

SHINGLE_WORDS = 5

_NO_DART = np.iinfo(np.uint64).max
# Poisson CDF of the number of darts in a unit-area cell, scaled by 2**32.
_POISSON_CDF = (
    np.cumsum([1 / (math.e * math.factorial(count)) for count in range(12)]) * 2**32
).astype(np.uint64)


class Shingles(NamedTuple):
    """The sorted, distinct shingles of each text, stored in flat arrays; ``offsets`` marks the text boundaries."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-shingle values for each text."""
        return np.add.reduceat(values, self.offsets[:-1])


def weighted_shingles(
    texts: pa.Array, words_per_shingle: int = SHINGLE_WORDS
) -> Shingles:
    """Build weighted shingles from lowercased words. An empty or too-short text produces a single shingle.

    A shingle that occurs n times has weight ``1 + ln n``, so repetition counts without dominating the text.
    """
    word_hashes, word_counts = hash_words(pc.utf8_lower(texts))
    text_starts = counts_to_offsets(word_counts + words_per_shingle)
    padded = np.zeros(text_starts[-1] + words_per_shingle, np.uint64)
    padded[concat_ranges(text_starts[:-1], word_counts)] = word_hashes
    rolling_hashes = np.zeros(text_starts[-1], np.uint64)
    for shift in range(words_per_shingle):
        rolling_hashes = (
            rolling_hashes * GOLDEN_GAMMA + padded[shift : shift + len(rolling_hashes)]
        )

    counts = np.maximum(word_counts - words_per_shingle + 1, 1)
    hashes = mix64(rolling_hashes[concat_ranges(text_starts[:-1], counts)])
    offsets = counts_to_offsets(counts)
    for start, end in pairwise(offsets):
        hashes[start:end].sort()
    is_run_start = run_starts(hashes)
    is_run_start[offsets[:-1]] = True
    starts = np.flatnonzero(is_run_start)
    return Shingles(
        hashes[starts],
        1 + np.log(np.diff(starts, append=len(hashes))),
        np.searchsorted(starts, offsets),
    )


def signatures(shingles: Shingles, num_hashes: int) -> np.ndarray:
    """Compute the minimum dart rank for each text and signature coordinate.

    Each shingle's region is divided into unit-area cells. Whole rows of cells are scanned in rank order until every
    coordinate of a text has a dart, at which point no later row can contain a lower rank.
    """
    total_weights = shingles.sums(shingles.weights)
    widths = np.ceil(shingles.weights).astype(np.int64)
    col_offsets = concat_ranges(0, widths)
    seeds = random_uint64(np.repeat(shingles.hashes, widths), col_offsets)
    coverage = np.repeat(shingles.weights, widths) - col_offsets
    text_idx = np.repeat(owners(np.diff(shingles.offsets)), widths)

    min_ranks = np.full((len(total_weights), num_hashes), _NO_DART)
    rows_scanned = np.zeros(len(total_weights), np.int64)
    expected_darts = num_hashes * (math.log(num_hashes) + 0.5)
    while len(text_idx):
        row_counts = np.ceil(expected_darts / total_weights).astype(np.int64)
        col_idx = owners(row_counts[text_idx])
        row_idx = concat_ranges(rows_scanned[text_idx], row_counts[text_idx])
        cell_hashes = random_uint64(seeds[col_idx], row_idx)
        dart_counts = np.searchsorted(_POISSON_CDF, cell_hashes >> 32, "right")
        cell_idx = owners(dart_counts)
        darts = random_uint64(cell_hashes[cell_idx], concat_ranges(0, dart_counts))
        col_idx = col_idx[cell_idx]

        # Dart bit layout, low to high: weight offset in the cell (16), coordinate (16), rank offset in the cell (32).
        hits = (darts & 0xFFFF) < coverage[col_idx] * 2**16
        coordinate = ((darts >> 16 & 0xFFFF) * num_hashes >> 16).astype(np.int64)
        rank = row_idx[cell_idx].astype(np.uint64) << 32 | darts >> 32
        np.minimum.at(
            min_ranks.ravel(),
            text_idx[col_idx] * num_hashes + coordinate,
            np.where(hits, rank, _NO_DART),
        )

        rows_scanned = rows_scanned + row_counts
        expected_darts = 2 * num_hashes
        is_incomplete = (min_ranks == _NO_DART).any(axis=1)[text_idx]
        seeds = seeds[is_incomplete]
        coverage = coverage[is_incomplete]
        text_idx = text_idx[is_incomplete]
    return min_ranks


def band_keys(signature: np.ndarray, num_bands: int) -> np.ndarray:
    """Compute an LSH key per text and band. Texts that match on every coordinate of a band get the same key."""
    salted = random_uint64(signature, np.arange(signature.shape[1]))
    return salted.reshape(len(signature), num_bands, -1).sum(axis=2).view(np.int64)


def weighted_jaccard(left: Shingles, right: Shingles) -> np.ndarray:
    """Compute the weighted Jaccard similarity between corresponding texts in ``left`` and ``right``."""
    intersection = np.zeros(len(left.offsets) - 1)
    for i, ((start, end), (lo, hi)) in enumerate(
        zip(pairwise(left.offsets), pairwise(right.offsets))
    ):
        right_idx = np.minimum(
            lo + np.searchsorted(right.hashes[lo:hi], left.hashes[start:end]), hi - 1
        )
        is_shared = right.hashes[right_idx] == left.hashes[start:end]
        intersection[i] = np.minimum(left.weights[start:end], right.weights[right_idx])[
            is_shared
        ].sum()
    return intersection / (
        left.sums(left.weights) + right.sums(right.weights) - intersection
    )
