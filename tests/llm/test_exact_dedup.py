"""Tests for the minimal perfect hash, the persisted index, and exact deduplication against its SQL equivalent."""

from hashlib import sha256

import numpy as np
import pytest

from forgelens.catalog import get_equivalent_sql
from forgelens.llm import exact_dedup, perfect_hash
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm.samples import corpus, generate_text, fetch_sql_rows


@pytest.mark.parametrize("count", [1, 2, 63, 20_000])
def test_hash_is_perfect_minimal_and_compact(count):
    keys = np.random.default_rng(count).integers(0, 2**64, (count, 4), np.uint64)
    keys[:, :3] = keys[0, :3]
    bitmaps = perfect_hash.build(keys)
    assert sorted(perfect_hash.lookup_slots(bitmaps, keys)) == list(range(count))
    assert 8 * sum(map(len, bitmaps)) < 3.5 * count + 512


def test_query_matches_equivalent_sql(spark, sample_dir):
    query = exact_dedup.query_exact_dedup
    assert_rows_equal(
        collect_sorted_rows(query(spark, sample_dir)),
        fetch_sql_rows(sample_dir, get_equivalent_sql(query)),
    )


def test_handles_edge_cases(spark):
    long_text = generate_text(0, 200_000)
    rows = [
        (9, "a b"),
        (-2, "a \t\r\n b"),
        (-2, "a \t\r\n b"),
        (3, "a\x0bb"),
        (4, " a b"),
        (5, "a\xa0b"),
        (6, None),
    ]
    result_df = exact_dedup.find_exact_duplicates(
        corpus(
            spark,
            [*rows, (7, ""), (None, "a b"), (8, long_text), (10, long_text + ".")],
        )
    )

    assert collect_sorted_rows(
        result_df, "doc_id", "keep_id", "group_size", "kept"
    ) == [
        (-2, -2, 3, True),
        (3, -2, 3, False),
        (4, 4, 1, True),
        (5, 5, 1, True),
        (6, 6, 2, True),
        (7, 6, 2, False),
        (8, 8, 1, True),
        (9, -2, 3, False),
        (10, 10, 1, True),
    ]
    assert collect_sorted_rows(result_df.filter("doc_id = 3"), "text_sha256") == [
        (sha256(b"a b").hexdigest(),)
    ]
    assert exact_dedup.find_exact_duplicates(corpus(spark, [])).isEmpty()


def test_persisted_index_takes_precedence_and_unmatched_documents_are_deduplicated_separately(
    spark, tmp_path
):
    history = exact_dedup.digest_documents(
        corpus(spark, {1_000 + i: f"text {i}" for i in range(300)})
    )
    exact_dedup.build_index(history, digests_per_shard=20).write.parquet(
        str(tmp_path / "index")
    )
    incoming_df = exact_dedup.digest_documents(
        corpus(spark, {doc_id: f"text {doc_id // 2 + 150}" for doc_id in range(600)})
    )

    result_df = exact_dedup.mark_duplicates(
        incoming_df, spark.read.parquet(str(tmp_path / "index")), lookups_per_task=10
    )
    matched_rows = [(doc_id, 1_150 + doc_id // 2, True) for doc_id in range(300)]
    unmatched_rows = [(doc_id, doc_id // 2 * 2, False) for doc_id in range(300, 600)]
    assert (
        collect_sorted_rows(result_df, "doc_id", "keep_id", "in_history")
        == matched_rows + unmatched_rows
    )


def test_extend_index_preserves_existing_keep_ids_and_adds_new_digests(spark):
    index = exact_dedup.build_index(exact_dedup.digest_documents(corpus(spark, [])))
    for batch in ({50: "a", 51: "b"}, {1: "a", 2: "c", 3: "c"}):
        index = exact_dedup.extend_index(
            index, exact_dedup.digest_documents(corpus(spark, batch))
        )

    result_df = exact_dedup.find_exact_duplicates(
        corpus(spark, {-4: "a", -3: "b", -2: "c", -1: "d", 2: "c"}), index
    )
    assert collect_sorted_rows(
        result_df, "doc_id", "keep_id", "kept", "in_history"
    ) == [
        (-4, 50, False, True),
        (-3, 51, False, True),
        (-2, 2, False, True),
        (-1, -1, True, False),
        (2, 2, True, True),
    ]
