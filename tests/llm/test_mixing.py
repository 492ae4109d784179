"""Tests for schedule fairness and document selection in source mixing."""

from collections import Counter
from fractions import Fraction
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import strategies as st

from forgelens.llm import mixing
from tests.compare import collect_sorted_rows
from tests.llm.samples import corpus, load_sample_texts


def assert_proportional_to_weights(schedule: list, weights: dict) -> None:
    slot_counts = Counter()
    for num_slots, source in enumerate(schedule, 1):
        slot_counts[source] += 1
        assert all(
            abs(slot_counts[name] - Fraction(num_slots * weight, sum(weights.values())))
            < 1
            for name, weight in weights.items()
        )


def make_equal_size_documents(spark, **counts: int):
    """Create the given number of documents per source. Each has nine bytes of text, so its computed size is ten."""
    return corpus(
        spark,
        [
            (doc_id, "x" * 9, source)
            for doc_id, source in enumerate(Counter(counts).elements())
        ],
    )


@given(st.lists(st.integers(0, 25), min_size=1, max_size=7).filter(any))
def test_pfair_keeps_each_source_within_one_block_of_its_share(weights):
    source_by_slot = {
        slot: source
        for source, slots in enumerate(mixing.pfair_period(weights))
        for slot in slots
    }
    assert_proportional_to_weights(
        [source_by_slot[slot] for slot in range(sum(weights))] * 2,
        dict(enumerate(weights)),
    )


def test_mixture_follows_weights_until_a_source_is_exhausted(spark):
    weights = {"web": 5, "code": 2, "books": 1}
    sizes = mixing.compute_document_sizes(
        make_equal_size_documents(spark, web=900, code=60, books=200, unwanted=5)
    )
    schedule_df = mixing.schedule_documents(
        sizes, {**weights, "absent": 3}, block_size=30
    )

    blocks = collect_sorted_rows(
        schedule_df.filter("kept")
        .select("slot", "source", "release", "deadline")
        .distinct()
    )
    assert [slot for slot, *_ in blocks] == list(range(len(blocks)))
    assert all(release <= slot < deadline for slot, _, release, deadline in blocks)
    assert_proportional_to_weights([source for _, source, *_ in blocks], weights)
    counts = Counter(collect_sorted_rows(schedule_df, "source", "kept"))
    assert (
        counts["code", True],
        counts["books", True],
        counts["unwanted", False],
        counts.total(),
    ) == (60, 30, 5, 1_165)


def test_small_source_repeats_each_epoch(spark):
    sizes = mixing.compute_document_sizes(
        make_equal_size_documents(spark, large=100, small=4)
    )
    schedule_df = mixing.schedule_documents(
        sizes, {"small": 1, None: 1}, block_size=10, epochs=3
    ).filter("kept")
    assert Counter(collect_sorted_rows(schedule_df, "source", "epoch")) == {
        ("large", 0): 12,
        **{("small", epoch): 4 for epoch in range(3)},
    }


def test_query_assigns_contiguous_offsets_within_each_source(spark, sample_dir):
    schedule_rows = collect_sorted_rows(
        mixing.query_source_mixing(spark, sample_dir),
        "source",
        "start",
        "size",
        "doc_id",
    )
    assert {row[3]: row[2] for row in schedule_rows} == {
        doc_id: len(text.encode()) + 1
        for doc_id, text in load_sample_texts(sample_dir).items()
    }
    for source in {row[0] for row in schedule_rows}:
        _, starts, sizes, _ = zip(*(row for row in schedule_rows if row[0] == source))
        assert list(starts) == [0, *accumulate(sizes[:-1])]


def test_default_weights_downsample_only_oversized_sources(spark):
    docs = make_equal_size_documents(spark, hot=600, a=200, b=199, tiny=1)
    results = [
        mixing.mix_documents(docs.repartition(partitions), block_size=10).collect()
        for partitions in (1, 4)
    ]
    assert results[0] == results[1] and list(results[0][0].asDict()) == docs.columns
    assert_proportional_to_weights(
        [row.source for row in results[0]], {"hot": 200, "a": 200, "b": 199, "tiny": 1}
    )
    assert len(results[0]) == 600


def test_small_sources_are_fully_retained_at_high_block_counts(spark):
    large_docs = [
        (doc_id, "x" * 9_999, source)
        for doc_id, source in enumerate(["hot"] * 20 + list("abcde") * 6)
    ]
    small_docs = [
        (doc_id, "", source)
        for doc_id, source in enumerate(["tiny", None, *["small"] * 9], 100)
    ]
    sizes = mixing.compute_document_sizes(corpus(spark, [*large_docs, *small_docs]))
    schedule_df = mixing.schedule_documents(
        sizes, mixing.capped_weights(sizes, block_size=1), block_size=1
    )

    retained_rows = collect_sorted_rows(
        schedule_df.filter("kept"), "source", "release", "slot", "deadline"
    )
    assert Counter(row[0] for row in retained_rows) == {
        "hot": 11,
        **dict.fromkeys("abcde", 6),
        "tiny": 1,
        None: 1,
        "small": 9,
    }
    assert all(
        release <= slot < deadline for _, release, slot, deadline in retained_rows
    )


def test_schedule_is_invariant_to_weight_scaling(spark):
    sizes = mixing.compute_document_sizes(make_equal_size_documents(spark, a=30, b=10))
    unscaled, scaled = (
        collect_sorted_rows(
            mixing.schedule_documents(sizes, {"a": 3 * n, "b": 2 * n}, block_size=10)
        )
        for n in (1, 10**12)
    )
    assert unscaled == scaled


def test_many_small_sources_get_separate_blocks_without_dropping_documents(spark):
    counts = {f"site{i}": 1 + i % 2 for i in range(5_000)}
    docs = make_equal_size_documents(spark, **counts).union(
        corpus(spark, [(7_500, "x" * 9, None)])
    )
    assert collect_sorted_rows(mixing.mix_documents(docs, block_size=10), "doc_id") == [
        (doc_id,) for doc_id in range(7_501)
    ]

    sizes = mixing.compute_document_sizes(docs)
    schedule_rows = mixing.schedule_documents(
        sizes, mixing.capped_weights(sizes, block_size=10), block_size=10
    ).collect()
    assert sorted(row.slot for row in schedule_rows) == list(range(7_501))
    assert all(row.release <= row.slot < row.deadline for row in schedule_rows)
    assert {
        (counts.get(row.source, 1), row.block, row.release, row.deadline)
        for row in schedule_rows
    } == {(1, 0, 0, 7_501), (2, 0, 0, 3_751), (2, 1, 3_750, 7_501)}


def test_handles_edge_cases(spark):
    rows = [
        (1, None, None),
        (2, "", "a"),
        (2, "", "a"),
        (None, "no id", "a"),
        (3, "long " * 500_000, "b"),
    ]
    assert collect_sorted_rows(mixing.mix_documents(corpus(spark, rows)), "doc_id") == [
        (1,),
        (2,),
        (3,),
    ]
    assert mixing.mix_documents(corpus(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="negative"):
        mixing.mix_documents(corpus(spark, rows), {"a": -1})
