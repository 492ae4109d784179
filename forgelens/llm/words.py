"""Vectorized word splitting, counting and hashing over UTF-8 bytes."""

import re

import numpy as np
import pyarrow as pa

from forgelens.llm.arrays import (
    counts_to_offsets,
    random_uint64,
    concat_ranges,
    utf8_bytes,
)


def byte_class(pattern: bytes) -> bytes:
    """Build a 256-entry lookup table with 1 for each byte that matches ``pattern`` and 0 otherwise."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")


def count_bytes(texts: pa.Array, counted: bytes) -> np.ndarray:
    """Count the bytes in each text that belong to the given :func:`byte_class`."""
    content, offsets = utf8_bytes(texts)
    return np.diff(
        np.searchsorted(np.flatnonzero(_byte_class_mask(content, counted)), offsets)
    )


def count_words(texts: pa.Array) -> np.ndarray:
    """Count the whitespace-separated words in each text."""
    return np.diff(_find_words(*utf8_bytes(texts), NOT_SPACE)[2])


def hash_words(
    texts: pa.Array, word_byte_class: bytes = NOT_SPACE
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each word (a run of ``word_byte_class`` bytes) in order, and the word count per text."""
    content, offsets = utf8_bytes(texts)
    starts, ends, word_offsets = _find_words(content, offsets, word_byte_class)
    padded = np.concatenate((content, np.zeros(8, np.uint8)))
    uint64_view = np.ndarray(len(content), "<u8", padded, strides=(1,))

    chunk_counts = (ends - starts + 7) // 8
    chunk_offsets = 8 * concat_ranges(0, chunk_counts)
    remaining_bytes = np.repeat(ends - starts, chunk_counts) - chunk_offsets
    excess_bits = (8 * np.maximum(8 - remaining_bytes, 0)).astype(np.uint64)
    chunk_hashes = random_uint64(
        uint64_view[np.repeat(starts, chunk_counts) + chunk_offsets] << excess_bits,
        remaining_bytes,
    )
    return np.add.reduceat(chunk_hashes, counts_to_offsets(chunk_counts)[:-1]), np.diff(
        word_offsets
    )


def _byte_class_mask(content: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(content.tobytes().translate(table), bool)


def _find_words(
    content: np.ndarray, offsets: np.ndarray, word_byte_class: bytes
) -> tuple[np.ndarray, ...]:
    """Return the start and end positions of all words, and each text's offsets into those arrays."""
    is_word_byte = _byte_class_mask(content, word_byte_class)
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & is_word_byte)
    ends = np.flatnonzero(is_boundary[1:] & is_word_byte) + 1
    return starts, ends, np.searchsorted(starts, offsets)
