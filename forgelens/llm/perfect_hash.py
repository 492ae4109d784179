"""A minimal perfect hash function over distinct digests, using about 3.3 bits per key.

Keys are hashed into a bitmap with two bits per key. Keys that do not collide set their bit, and the rest are rehashed
into a smaller bitmap. A key's slot is the rank of its bit among all set bits (Limasset et al., 2017).
"""

from collections.abc import Sequence

import numpy as np

from forgelens.llm.arrays import mix64

_BITS_PER_UNPLACED_KEY = 2


def build(keys: np.ndarray) -> list[bytes]:
    """Build the hash function's bitmaps. ``keys`` must have one row of 64-bit words per key, with no duplicates."""
    bitmaps = []
    while len(keys):
        num_bits = 64 * (_BITS_PER_UNPLACED_KEY * len(keys) // 64 + 1)
        positions = _hash_positions(keys, len(bitmaps), num_bits)
        is_unique = np.bincount(positions, minlength=num_bits) == 1
        bitmaps.append(np.packbits(is_unique).tobytes())
        keys = keys[~is_unique[positions]]
    return bitmaps


def lookup_slots(bitmaps: Sequence[bytes], keys: np.ndarray) -> np.ndarray:
    """Return each key's slot. The n original keys map to 0 through n - 1; any other key maps to one of those or -1."""
    slots = np.full(len(keys), -1)
    unresolved, slot_offset = np.arange(len(keys)), 0
    for level, bitmap in enumerate(bitmaps):
        bits = np.unpackbits(np.frombuffer(bitmap, np.uint8)).view(bool)
        ranks = np.cumsum(bits)
        positions = _hash_positions(keys[unresolved], level, len(bits))
        is_hit = bits[positions]
        slots[unresolved[is_hit]] = slot_offset + ranks[positions[is_hit]] - 1
        unresolved = unresolved[~is_hit]
        slot_offset = slot_offset + ranks[-1]
    return slots


def _hash_positions(keys: np.ndarray, level: int, num_bits: int) -> np.ndarray:
    hashes = np.full(len(keys), level, np.uint64)
    for word in keys.T:
        hashes = mix64(hashes + word)
    return (hashes % np.uint64(num_bits)).astype(np.int64)
