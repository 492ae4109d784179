"""Normalisation, blocking keys and similarity scoring for fuzzy matching of personal names."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _build_accent_map() -> dict[str, str]:
    """Map each lowercase Latin letter with a diacritic to the base letter in its Unicode name."""
    unicode_names = (
        (letter, unicodedata.name(letter, "").split())
        for letter in map(chr, range(0xC0, 0x1F00))
    )
    return {
        letter: words[3].lower()
        for letter, words in unicode_names
        if words[:3] == ["LATIN", "SMALL", "LETTER"]
        and words[4:5] == ["WITH"]
        and len(words[3]) == 1
    }


_ACCENT_MAP = _build_accent_map()


def tokenize_name(name: Column) -> Column:
    """Split a name in any script into lowercase tokens, stripping accents, punctuation and a Jr or Sr suffix."""
    unaccented = F.translate(
        F.lower(name), "".join(_ACCENT_MAP), "".join(_ACCENT_MAP.values())
    )
    cleaned = F.regexp_replace(
        unaccented, r"['’\p{InCombiningDiacriticalMarks}]| [js]r\.? *$", ""
    )
    return F.regexp_extract_all(cleaned, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def name_key(tokens: Column) -> Column:
    """Build a match key from sorted tokens, so that ``Doe, Jo`` matches ``Jo Doe``."""
    return F.array_join(F.array_sort(tokens), " ")


def near_spellings(key: Column) -> Column:
    """Hash the key and each of its single-character deletions. Keys one typo apart share a hash."""
    positions = F.sequence(F.lit(1), F.length(key) + 1)
    return F.array_distinct(
        F.transform(
            positions, lambda pos: F.xxhash64(F.overlay(key, F.lit(""), pos, 1))
        )
    )


def thirds(key: Column) -> Column:
    """Hash the prefix, suffix and middle segment of a key, each together with the key's length."""
    return F.array(*_prefix_suffix_hashes(key, F.length(key)), _middle_hash(key, 0))


def near_thirds(key: Column) -> Column:
    """Return probe hashes that overlap the :func:`thirds` of every key sharing a :func:`near_spellings` hash.

    Such a key differs in length by at most one and has the same prefix or suffix, unless a character was
    deleted at one end and inserted at the other, which shifts the middle segment by one position.
    """
    affix_hashes = (
        affix
        for delta in (-1, 0, 1)
        for affix in _prefix_suffix_hashes(key, F.length(key) + delta)
    )
    return F.array(*affix_hashes, _middle_hash(key, -1), _middle_hash(key, 1))


def name_similarity(left: Column, right: Column) -> Column:
    """Compute normalised Levenshtein similarity: 1 - edit distance / length of the longer key.

    Returns 0 if the digits differ, since ``build 17`` is not a typo of ``build 18``.
    """
    has_same_digits = F.regexp_replace(left, r"\D", "") == F.regexp_replace(
        right, r"\D", ""
    )
    max_length = F.greatest(F.length(left), F.length(right), F.lit(1))
    return F.when(
        has_same_digits, (max_length - F.levenshtein(left, right)) / max_length
    ).otherwise(0.0)


def _prefix_suffix_hashes(key: Column, length: Column) -> list[Column]:
    width = F.floor(length / 3).cast("int")
    return [
        F.xxhash64(length, F.lit(side), slice_fn(key, width))
        for side, slice_fn in enumerate((F.left, F.right))
    ]


def _middle_hash(key: Column, shift: int) -> Column:
    length = F.length(key)
    width = F.floor(length / 3).cast("int")
    return F.xxhash64(length, F.substr(key, width + 1 + shift, length - 2 * width))
