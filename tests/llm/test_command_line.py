"""Tests for running an operator by name from the command line."""

from forgelens.llm.__main__ import main
from tests.compare import collect_sorted_rows
from tests.llm.samples import corpus, generate_text


def test_writes_result_as_parquet(spark, tmp_path):
    corpus(spark, {1: generate_text(1), 2: "too short"}).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    main(
        ["quality_rules", "--tables", str(tmp_path), "--output", str(tmp_path / "out")],
        spark,
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out")), "doc_id", "kept"
    ) == [(1, True), (2, False)]
