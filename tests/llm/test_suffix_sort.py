"""Tests for induced suffix sorting against Python's built-in sort, in memory and on disk."""

import tracemalloc
from itertools import pairwise
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from forgelens.llm.disk_queue import Workspace
from forgelens.llm.suffix_sort import prefix_classes, sorted_suffixes
from tests.llm.samples import generate_text


def assert_suffixes_sorted(text: bytes, depth: int, workspace: Workspace) -> None:
    suffix_array = sorted(
        range(len(text)), key=lambda start: text[start:], reverse=True
    )
    prefixes = [b"", *(text[start : start + depth] for start in suffix_array)]
    blocks = sorted_suffixes(np.frombuffer(text, np.uint8), depth, workspace)
    assert [entry for block in blocks for entry in block.tolist()] == [
        (start, len(commonprefix(pair)))
        for start, pair in zip(suffix_array, pairwise(prefixes))
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([b"\x00", b"a", b"ab", b"aab", b"ba", b"\xff"]), max_size=60
    ),
    st.integers(1, 4),
    st.sampled_from([1, 5, 50]),
    st.sampled_from([3, 1_000]),
)
def test_suffix_order_and_common_prefix_lengths(parts, repeats, depth, block_size):
    assert_suffixes_sorted(
        b"".join(parts) * repeats, depth, Workspace(None, 0, block_size)
    )


def test_external_sort_handles_deep_recursion(tmp_path):
    previous, text = b"b", b"a"
    while len(text) < 15_000:
        previous, text = text, text + previous
    assert_suffixes_sorted(
        text, 50, Workspace(str(tmp_path), memory_bytes=0, block=500)
    )
    assert list(tmp_path.iterdir()) == []


def test_external_sort_reduces_peak_memory(tmp_path):
    def measure_peak_memory(text: bytes, spill_dir: str | None) -> int:
        tracemalloc.start()
        classes = prefix_classes(
            np.frombuffer(text, np.uint8),
            8,
            Workspace(spill_dir, memory_bytes=0, block=2_048),
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        assert classes.max() == len(
            {text[start : start + 8] for start in range(len(text))}
        )
        return peak_bytes

    text = generate_text(0, 40_000).encode()
    assert 5 * measure_peak_memory(text, str(tmp_path)) < measure_peak_memory(
        text, None
    )
