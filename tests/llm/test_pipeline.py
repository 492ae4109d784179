"""End-to-end tests for the corpus pipeline, where each stage consumes the previous stage's output."""

from collections import Counter

import corpus_pipeline
from forgelens.llm.corpus import store
from tests.compare import collect_sorted_rows
from tests.llm.samples import corpus, generate_text, replace_words


def test_each_stage_drops_only_expected_documents(spark):
    sources = ["hot"] * 6 + ["a", "b", "c", None]
    clean_rows = [
        (doc_id, generate_text(doc_id, 400), sources[doc_id % 10])
        for doc_id in range(200)
    ]
    low_quality_rows = [
        (300, None, "a"),
        (301, "", "a"),
        (302, "again and again " * 99, "a"),
    ]
    exact_dedup_rows = [
        (400, clean_rows[6][1].replace(" ", "\t "), "b"),
        clean_rows[7],
        (None, generate_text(401), "b"),
    ]
    near_dedup_rows = [(500, replace_words(clean_rows[8][1], 50, 200), "a")]
    docs = corpus(
        spark, [*clean_rows, *low_quality_rows, *exact_dedup_rows, *near_dedup_rows]
    )

    ids_by_stage, columns = {}, docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = store(stage(spark, docs, "unused"), name)
        ids_by_stage[name] = Counter(
            doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")
        )

    assert ids_by_stage["quality_rules"] == Counter(
        row[0] for row in [*clean_rows, *exact_dedup_rows, *near_dedup_rows]
    )
    assert ids_by_stage["exact_dedup"] == Counter(
        row[0] for row in [*clean_rows, *near_dedup_rows]
    )
    assert ids_by_stage["near_dedup"] == Counter(row[0] for row in clean_rows)
    dropped_ids = ids_by_stage["near_dedup"] - ids_by_stage["source_mixing"]
    assert {sources[doc_id % 10] for doc_id in dropped_ids} == {"hot"} and 60 < len(
        dropped_ids
    ) < 90
    assert ids_by_stage["best_fit_packing"] == ids_by_stage["source_mixing"]


def test_empty_input_produces_no_sequences(spark, tmp_path):
    corpus(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.isEmpty() and packed_df.columns[-3:] == [
        "sequence_id",
        "offset",
        "ids",
    ]
