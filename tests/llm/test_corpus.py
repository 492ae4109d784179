"""Tests for filtering documents by their keep flags."""

import pytest
from pyspark.sql import functions as F

from forgelens.llm.corpus import filter_kept_documents
from tests.compare import collect_sorted_rows
from tests.llm.samples import corpus, count_shuffles


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_filter_deduplicates_ids_keeping_min_text(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr("forgelens.llm.corpus.MAX_BROADCAST_BYTES", broadcast_bytes)
    rows = [
        (1, "b", "x"),
        (1, "a", "y"),
        (2, None),
        (2, None),
        (3, "c"),
        (4, "d"),
        (4, "d"),
        (5, "e"),
        (None, "f"),
    ]
    docs = corpus(spark, rows).select(
        F.lit(0).alias("count"), "*", F.lit(0).alias("a.b")
    )
    keep_flags = spark.createDataFrame(
        [(1, True), (2, True), (3, True), (4, False)], "doc_id long, kept boolean"
    )

    filtered_df = filter_kept_documents(docs, keep_flags)
    assert filtered_df.columns == docs.columns
    assert collect_sorted_rows(filtered_df, "doc_id", "text", "source") == [
        (1, "a", "y"),
        (2, None, None),
        (3, "c", None),
    ]


def test_dropping_few_documents_avoids_shuffle(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    keep_flags = spark.createDataFrame(
        [(1, True), (2, False)], "doc_id long, kept boolean"
    )
    assert (
        count_shuffles(
            filter_kept_documents(corpus(spark, {1: "a", 2: "b"}), keep_flags)
        )
        == 0
    )
