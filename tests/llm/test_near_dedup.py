"""Tests for MinHash signatures against exact weighted Jaccard, and duplicate clusters against all-pairs comparison."""

import math
from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from forgelens.llm import dart_minhash, near_dedup
from forgelens.sources.scratch import ScratchTables
from tests.compare import collect_sorted_rows
from tests.llm.samples import corpus, generate_text, replace_words, load_sample_texts


def weights(text: str | None) -> dict[tuple, float]:
    words = (text or "").lower().encode().split()
    counts = Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def similarity(left: dict, right: dict) -> float:
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection / (sum(left.values()) + sum(right.values()) - intersection)


def classes(texts: dict[int, str | None]) -> list[tuple]:
    """Compute near-duplicate clusters by comparing every pair of texts that share a shingle."""
    doc_weights = {doc_id: weights(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, shingle_weights in doc_weights.items():
        for shingle in shingle_weights:
            inverted_index[shingle].append(doc_id)
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for left_id, right_id in {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }:
        if similarity(doc_weights[left_id], doc_weights[right_id]) >= 0.8:
            merged = clusters[left_id] | clusters[right_id]
            clusters |= dict.fromkeys(merged, merged)
    return sorted(
        (doc_id, min(ids), len(ids), doc_id == min(ids))
        for doc_id, ids in clusters.items()
    )


@pytest.mark.parametrize(
    "one, other",
    [
        (generate_text(1), replace_words(generate_text(1), 20, 60)),
        (generate_text(2, 6), generate_text(2, 7)),
        (f"{generate_text(3, 9)} " * 30, f"{generate_text(3, 9)} " * 3),
        (generate_text(4, 60_000), generate_text(4, 20_000)),
        (generate_text(5), generate_text(6)),
    ],
    ids=["edited", "tiny", "weighted", "long", "unrelated"],
)
def test_signature_match_rate_approximates_weighted_jaccard(one, other):
    shingles = [
        dart_minhash.weighted_shingles(pa.array([text])) for text in (one, other)
    ]
    expected = similarity(weights(one), weights(other))
    left_signature, right_signature = (
        dart_minhash.signatures(doc_shingles, 4_096) for doc_shingles in shingles
    )
    assert dart_minhash.weighted_jaccard(*shingles) == pytest.approx([expected])
    assert (left_signature == right_signature).mean() == pytest.approx(
        expected, abs=0.025
    )


def test_signatures_are_independent_of_batching():
    texts = ["", "few words", generate_text(1), generate_text(2, 3_000)]
    batched = dart_minhash.signatures(
        dart_minhash.weighted_shingles(pa.array(texts)), 64
    )
    unbatched = [
        dart_minhash.signatures(dart_minhash.weighted_shingles(pa.array([text])), 64)[0]
        for text in texts
    ]
    assert (batched == unbatched).all()


def test_query_matches_brute_force_clusters(spark, sample_dir):
    assert collect_sorted_rows(
        near_dedup.query_near_dedup(spark, sample_dir)
    ) == classes(load_sample_texts(sample_dir))


def test_handles_transitive_matches_large_clusters_threshold_and_edge_cases(spark):
    rng = Random(0)
    words = generate_text(1, 400).split()
    texts = [" ".join(words[start : start + 104]) for start in range(0, 290, 10)]
    texts += [
        replace_words(
            generate_text(2), *rng.sample(range(120), rng.randint(1, 3)), word=f"w{n}"
        )
        for n in range(120)
    ]
    texts += [
        f"{generate_text(3)} {generate_text(100 + n // 2, 30)} {n}" for n in range(40)
    ]
    texts += [
        generate_text(4, 84),
        generate_text(4, 104),
        generate_text(5, 83),
        generate_text(5, 104),
        generate_text(6, 50_000),
        generate_text(6, 50_001).upper(),
    ]
    texts += [None, "", " \n", "few words", "FEW  words", "few other words"]
    rng.shuffle(texts)
    rows = list(enumerate(texts, -20))

    result_df = near_dedup.find_near_duplicates(
        corpus(spark, [*rows, *rows[:9], (None, generate_text(2))])
    )
    assert collect_sorted_rows(result_df) == classes(dict(rows))
    assert near_dedup.find_near_duplicates(corpus(spark, [])).isEmpty()


def test_prefix_filter_skips_boilerplate_overlap_and_already_clustered_pairs(spark):
    boilerplate_texts = {
        doc_id: f"{generate_text(1)} {generate_text(doc_id, 25)}"
        for doc_id in range(100, 200)
    }
    cluster_texts = {
        doc_id: replace_words(generate_text(2), doc_id) for doc_id in range(100)
    }
    cluster_id = F.when(F.col("doc_id") < 99, 0).otherwise(F.col("doc_id"))
    docs = corpus(spark, boilerplate_texts | cluster_texts).withColumn(
        "hub", cluster_id
    )
    with ScratchTables() as tables:
        pairs = collect_sorted_rows(
            near_dedup._prefix_filter_pairs(docs, near_dedup.SimilarityConfig(), tables)
        )
    assert pairs == [(99, doc_id) for doc_id in range(99)]
