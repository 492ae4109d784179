"""Tests for the toxicity classifier's held-out accuracy, sparsity and edge cases. All insults are made up."""

import numpy as np
from pyspark.sql import functions as F

from forgelens.llm import toxicity
from forgelens.llm.corpus import read_documents, read_labels
from tests.compare import collect_sorted_rows
from tests.llm.samples import corpus, generate_text

# The toxic phrases are a unigram, a bigram and a skip-gram; the rest are hard negatives or empty.
PHRASES = {
    "snarf": 1,
    "grub face": 1,
    "you {} wug": 1,
    "face grub": 0,
    "wug {} you": 0,
    "you": 0,
    "": 0,
}


def examples(seeds: range) -> list[tuple]:
    phrases = list(PHRASES)
    seed_phrase_pairs = ((seed, phrases[seed % len(phrases)]) for seed in seeds)
    return [
        (
            f"{generate_text(seed, 15)} {phrase.format(seed)} {generate_text(-seed - 1, 15)}",
            PHRASES[phrase],
        )
        for seed, phrase in seed_phrase_pairs
    ]


def test_sparse_model_learns_unigrams_bigrams_and_skip_grams_across_shards(spark):
    train_df = spark.createDataFrame(examples(range(1_400)), "text string, label int")
    model = toxicity.train(train_df, shard_bytes=100_000)
    held_out = examples(range(2_000, 2_140))
    scores = collect_sorted_rows(
        toxicity.score(
            corpus(
                spark, [(doc_id, text) for doc_id, (text, _) in enumerate(held_out)]
            ),
            model,
        )
    )

    assert [int(score >= toxicity.TOXICITY_THRESHOLD) for _, score in scores] == [
        label for _, label in held_out
    ]
    assert len(model.features) < 20
    retrained_model = toxicity.train(
        train_df.union(train_df).repartition(5), shard_bytes=100_000
    )
    assert np.array_equal(retrained_model.features, model.features) and np.allclose(
        retrained_model.weights, model.weights
    )


def test_learns_rare_word_spread_across_many_shards(spark):
    rare_examples = [
        (f"{generate_text(seed, 30)} blorp", 1) for seed in range(5_000, 5_008)
    ]
    train_df = spark.createDataFrame(
        [*examples(range(700)), *rare_examples], "text string, label int"
    )
    model = toxicity.train(train_df, shard_bytes=10_000)
    scores = collect_sorted_rows(
        toxicity.score(
            corpus(
                spark,
                {1: f"{generate_text(6_000, 30)} blorp", 2: generate_text(6_000, 30)},
            ),
            model,
        )
    )

    assert [score >= toxicity.TOXICITY_THRESHOLD for _, score in scores] == [
        True,
        False,
    ]


def test_ranks_held_out_documents_accurately_without_label_leakage(
    spark, sample_dir, tmp_path
):
    scored_df = toxicity.query_toxicity(spark, sample_dir)
    labels_df = read_labels(spark, sample_dir)
    score, predicted, toxic = np.array(
        collect_sorted_rows(
            scored_df.filter("held_out").join(labels_df, "doc_id"),
            "score",
            "predicted",
            "toxic",
        )
    ).T
    assert (score[toxic == 1, None] > score[toxic == 0]).mean() > 0.75
    assert predicted[toxic == 1].mean() >= 0.5 and predicted[toxic == 0].mean() <= 0.03

    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    flipped_labels_df = labels_df.withColumn(
        "toxic", F.when(is_held_out, 1 - F.col("toxic")).otherwise(F.col("toxic"))
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    read_documents(spark, sample_dir).select("doc_id", "text").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert collect_sorted_rows(
        toxicity.query_toxicity(spark, str(tmp_path))
    ) == collect_sorted_rows(scored_df)


def test_labels_are_sampled_deterministically_only_above_max_examples(spark):
    docs_df = corpus(spark, {doc_id: f"text {doc_id}" for doc_id in range(400)})
    label_rows = [(doc_id, doc_id // 200) for doc_id in range(300)]
    labels_df = spark.createDataFrame(
        [*label_rows, *label_rows[:50], (None, 1), (300, None), (301, 7)],
        "doc_id long, label int",
    )

    all_examples = collect_sorted_rows(
        toxicity.labelled_texts(docs_df, labels_df, max_examples=300)
    )
    assert all_examples == sorted(
        (f"text {doc_id}", label) for doc_id, label in label_rows
    )
    sample, repartitioned_sample = (
        collect_sorted_rows(
            toxicity.labelled_texts(docs_df, labels_df.repartition(num_partitions), 90)
        )
        for num_partitions in (1, 5)
    )
    assert sample == repartitioned_sample and set(sample) < set(all_examples)
    assert 70 <= len(sample) <= 90 and 20 <= sum(label for _, label in sample) <= 40


def test_model_write_read_round_trip(spark, tmp_path):
    model = toxicity.Model(np.array([0, 5, 2**39]), np.array([-3.5, 0.25, 9.0]))
    toxicity.write_model(spark, model, str(tmp_path / "model"))
    assert np.array_equal(toxicity.read_model(spark, str(tmp_path / "model")), model)


def test_training_and_scoring_handle_edge_case_rows(spark):
    train_rows = [*examples(range(280)), (None, 0), ("snarf", None), ("snarf", 7)]
    model = toxicity.train(spark.createDataFrame(train_rows, "text string, label int"))
    docs_df = corpus(
        spark,
        [
            (None, "SNARF!"),
            (1, None),
            (2, ""),
            (2, ""),
            (3, f"{generate_text(9_999, 200_000)} snarf"),
        ],
    )

    scores = collect_sorted_rows(toxicity.score(docs_df, model))
    assert [(doc_id, score > 0.7) for doc_id, score in scores] == [
        (None, True),
        (1, False),
        (2, False),
        (2, False),
        (3, True),
    ]
    assert toxicity.score(corpus(spark, []), model).isEmpty()
    untrained_model = toxicity.train(
        spark.createDataFrame([], "text string, label int")
    )
    assert (
        collect_sorted_rows(toxicity.score(docs_df, untrained_model), "score")
        == [(0.5,)] * 5
    )
