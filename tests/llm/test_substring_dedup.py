"""Tests for substring deduplication against a brute-force sliding-window reference."""

import re
from hashlib import sha256
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from forgelens.llm import substring_dedup
from forgelens.llm.fragments import WindowConfig, extract_fragments, joined
from forgelens.llm.substring_dedup import ShardingConfig, remove_duplicate_substrings
from tests.compare import collect_sorted_rows
from tests.llm.samples import (
    corpus,
    generate_text,
    replace_words,
    load_sample_texts,
    count_shuffles,
)


def reference_substring_dedup(
    texts: dict[int, str | None], window_size: int = 50
) -> dict[int, tuple]:
    """Return each document's size in bytes, removed spans and remaining bytes."""
    first_doc_by_window, results = {}, {}
    for doc_id in sorted(texts):
        content = (texts[doc_id] or "").encode()
        removal_mask = bytearray(len(content))
        for start in range(len(content) - window_size + 1):
            if (
                first_doc_by_window.setdefault(
                    content[start : start + window_size], doc_id
                )
                < doc_id
            ):
                removal_mask[start : start + window_size] = b"\x01" * window_size
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\x01+", removal_mask)
        ]
        results[doc_id] = (
            len(content),
            spans,
            bytes(
                byte
                for byte, is_removed in zip(content, removal_mask)
                if not is_removed
            ),
        )
    return results


def test_substring_dedup_query_matches_reference(spark, sample_dir):
    assert collect_sorted_rows(
        substring_dedup.query_substring_dedup(spark, sample_dir)
    ) == [
        (
            doc_id,
            size,
            size - len(remaining_bytes),
            len(spans),
            sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, (size, spans, remaining_bytes) in reference_substring_dedup(
            load_sample_texts(sample_dir)
        ).items()
    ]


@pytest.mark.parametrize(
    "geometry, sharding",
    [
        (WindowConfig(), ShardingConfig()),
        (
            WindowConfig(),
            ShardingConfig(
                text_bytes=20_000, fan_out=3, shards_per_task=1, memory_bytes=0
            ),
        ),
        (
            WindowConfig(),
            ShardingConfig(text_bytes=7_000, fan_out=3, shards_per_task=4),
        ),
        (WindowConfig(window=21, anchor=8), ShardingConfig(text_bytes=30_000)),
    ],
    ids=[
        "usual",
        "three shuffles, on disk",
        "two shuffles, shared tasks",
        "short windows",
    ],
)
def test_handles_window_boundaries_periodic_texts_and_edge_case_rows(
    spark, geometry, sharding
):
    rng = Random(0)
    digits = "".join(map(str, range(100, 200)))
    texts = [
        digits[:50],
        digits[:49] + "x",
        f"é{digits[:50]}é",
        digits[60:90],
        digits[90:120],
        digits[60:120],
    ]
    texts += [None, "", generate_text(1) * 2, replace_words(generate_text(1), 7, 30)]
    texts += ["a" * 70_000, "a" * 60, "\x00" * 55, "\x00" * 70, "ab" * 99, "ba" * 40]
    texts += [
        generate_text(2, 12_000),
        generate_text(3, 40) + generate_text(2, 12_000)[65_000:66_000],
        "🦀" * 13,
        "🦁" + "🦀" * 12 + "🦂",
    ]
    texts += [
        "".join(rng.choices(["abcdefghij", "0123456789abc", "é", " "], k=60))
        for _ in range(60)
    ]
    rows = list(enumerate(texts, -5))
    expected = reference_substring_dedup(dict(rows), geometry.window)

    result_df = remove_duplicate_substrings(
        corpus(spark, [*rows[::-1], rows[2], rows[8], (None, digits)]),
        geometry,
        sharding,
    )
    assert collect_sorted_rows(result_df) == [
        (doc_id, *expected[doc_id]) for doc_id, _ in sorted([*rows, rows[2], rows[8]])
    ]


def test_splitting_hot_anchors_reduces_skew_and_preserves_results(spark):
    texts = {
        doc_id: f"{generate_text(doc_id // 2, 5)}a phrase that every text has{generate_text(-doc_id, 5)}"
        for doc_id in range(90)
    }
    docs_df = corpus(spark, texts)
    sharding = ShardingConfig(text_bytes=500)
    hot_anchors = substring_dedup._find_hot_anchors(docs_df, WindowConfig(), sharding)

    def max_fragments_per_route(hot_anchors: np.ndarray) -> int:
        batch = pa.record_batch({"doc_id": list(texts), "text": list(texts.values())})
        fragments, _ = joined(
            list(extract_fragments(batch, WindowConfig(), hot_anchors))
        ).collapsed()
        return np.unique(fragments.route, return_counts=True)[1].max()

    assert (
        max_fragments_per_route(hot_anchors)
        < 13
        < max_fragments_per_route(hot_anchors[:0])
    )
    assert collect_sorted_rows(
        remove_duplicate_substrings(docs_df, sharding=sharding)
    ) == [
        (doc_id, *result) for doc_id, result in reference_substring_dedup(texts).items()
    ]


@pytest.mark.parametrize(
    "gibibytes, reaches", [(1, [1]), (30, [15]), (128, [64]), (129, [2**15, 64])]
)
def test_shards_per_task_increase_before_adding_a_shuffle(gibibytes, reaches):
    assert (
        ShardingConfig().reaches(gibibytes * 2**30 // ShardingConfig().text_bytes)
        == reaches
    )


def test_task_separates_shards_across_arrow_batches_without_extra_shuffle(
    spark, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    texts = {
        doc_id: f"{generate_text(doc_id, 30)} {generate_text(doc_id // 3 + 100, 20)}"
        for doc_id in range(60)
    }
    docs_df = corpus(spark, texts)
    sharding = ShardingConfig(text_bytes=1_000, fan_out=3)

    assert (
        count_shuffles(
            substring_dedup._shard_fragments(docs_df, WindowConfig(), sharding)
        )
        == 1
    )
    expected = [
        (doc_id, *result) for doc_id, result in reference_substring_dedup(texts).items()
    ]
    assert (
        collect_sorted_rows(remove_duplicate_substrings(docs_df, sharding=sharding))
        == expected
    )


def test_duplicate_doc_ids_do_not_corrupt_other_texts(spark):
    docs_df = corpus(
        spark,
        [
            (1, generate_text(1)),
            (2, "short"),
            (2, f"a new start: {generate_text(1)}"),
            (3, generate_text(3)),
        ],
        partitions=1,
    )
    assert collect_sorted_rows(
        remove_duplicate_substrings(docs_df).filter("doc_id > 1"), "doc_id", "kept"
    ) == [
        (2, b"a new start: "),
        (2, b"short"),
        (3, generate_text(3).encode()),
    ]


def test_empty_corpus_and_short_texts_are_unchanged(spark):
    assert remove_duplicate_substrings(corpus(spark, [])).isEmpty()
    assert (
        collect_sorted_rows(
            remove_duplicate_substrings(corpus(spark, {1: "short", 2: "short"})), "kept"
        )
        == [(b"short",)] * 2
    )
