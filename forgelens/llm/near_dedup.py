"""Cluster near-duplicate documents using locality-sensitive hashing (LSH) on banded DartMinHash signatures.

Documents that match on a whole band share a bucket. Buckets are never expanded into all pairs, and never capped:

1. Documents with identical shingles are deduplicated.
2. Each document is compared with one *hub*, the most central document in its buckets. This resolves nearly every
   bucket, even a very large group of near duplicates, with one comparison per document.
3. For buckets that still have multiple hubs and more than two documents, an exact prefix filter generates candidate
   pairs. Documents that only share a passage have no prefix overlap.

Every edge is verified against the full texts, and the clusters are the connected components of the resulting graph.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgelens.llm import dart_minhash
from forgelens.llm.arrays import Batches, binary_array, mix64, owners, split_batches
from forgelens.llm.corpus import (
    broadcast_if_small,
    freeing_shuffles,
    select_id_and_text,
    read_documents,
    store,
)
from forgelens.llm.dart_minhash import SHINGLE_WORDS, weighted_shingles
from forgelens.operators.graphs import connected_components
from forgelens.operators.joins import join_skewed
from forgelens.sources.scratch import ScratchTables

_FLOAT_TOLERANCE = 1e-9


class SimilarityConfig(NamedTuple):
    """Near-duplicate detection settings. With the defaults, 6 in 100,000 pairs at the threshold share no bucket."""

    threshold: float = 0.8
    words_per_shingle: int = SHINGLE_WORDS
    bands: int = 32
    coordinates_per_band: int = 6


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each ``doc_id`` with its ``class_id`` (the smallest id in its near-duplicate cluster) and ``class_size``.

    The document with the smallest id is marked ``kept``. Similarity is the weighted Jaccard similarity of all word
    shingles, regardless of text length, and the threshold is inclusive. Null and empty texts form one cluster, and a
    text shorter than a shingle matches only its duplicates. Duplicate rows count once, rows with a null id are dropped,
    other columns are ignored, and empty input returns no rows.
    """
    texts = select_id_and_text(docs)
    with ScratchTables() as tables, freeing_shuffles(docs.sparkSession):
        sketches = tables.store("sketches", sketch(texts, config))
        canonical_docs = tables.store(
            "originals", sketches.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
        )
        edges = _build_similarity_edges(
            sketches.join(canonical_docs, "doc_id", "left_semi"), texts, config, tables
        )

        endpoints = edges.select(
            F.explode(F.array("doc_id", "other_id")).alias("node"),
            F.col("other_id").alias("member"),
        )
        clusters = canonical_docs.join(
            connected_components(endpoints), F.col("doc_id") == F.col("node"), "left"
        )
        clusters = clusters.select(
            "digest", F.coalesce("component", "doc_id").alias("class_id")
        )
        members = store(
            join_skewed(
                sketches.select("doc_id", "digest").distinct(), clusters, ["digest"]
            ),
            "classes",
        )
    cluster_sizes = members.groupBy("class_id").agg(F.count("*").alias("class_size"))
    return join_skewed(members, cluster_sizes, ["class_id"]).select(
        "doc_id",
        "class_id",
        "class_size",
        (F.col("doc_id") == F.col("class_id")).alias("kept"),
    )


def sketch(
    texts: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each ``doc_id`` with a 128-bit ``digest`` of its weighted shingles and its LSH ``buckets``."""

    def compute_sketches(batches: Batches) -> Batches:
        for batch in split_batches(batches, max_bytes=2**18, max_rows=64):
            shingles = weighted_shingles(batch["text"], config.words_per_shingle)
            signatures = dart_minhash.signatures(
                shingles, config.bands * config.coordinates_per_band
            )
            buckets = dart_minhash.band_keys(signatures, config.bands).ravel()
            weighted_hashes = mix64(
                shingles.hashes
                + mix64(
                    shingles.weights.astype(np.float32)
                    .view(np.uint32)
                    .astype(np.uint64)
                )
            )
            digests = np.column_stack(
                (shingles.sums(shingles.hashes), shingles.sums(weighted_hashes))
            )
            row_offsets = np.arange(len(batch) + 1, dtype=np.int32)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "digest": binary_array(digests, 16 * row_offsets),
                    "buckets": pa.ListArray.from_arrays(
                        config.bands * row_offsets, buckets
                    ),
                }
            )

    return texts.mapInArrow(
        compute_sketches, "doc_id long, digest binary, buckets array<long>"
    )


def _build_similarity_edges(
    sketches: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
    tables: ScratchTables,
) -> DataFrame:
    """Return verified (``doc_id``, ``other_id``) edges that connect all similar documents sharing a bucket."""
    collisions = tables.store("collisions", _find_bucket_collisions(sketches))
    candidate_ids = broadcast_if_small(
        collisions.select("doc_id").distinct(), bytes_per_row=16
    )
    candidates = tables.store(
        "suspects", texts.join(candidate_ids, "doc_id", "left_semi")
    )
    hub_edges = tables.store(
        "hubs", _filter_similar_pairs(_hub_pairs(collisions), candidates, config)
    )

    bucket_pairs, large_bucket_docs = _find_multi_hub_buckets(collisions, hub_edges)
    remaining_pairs = bucket_pairs.union(
        _prefix_filter_pairs(
            candidates.join(large_bucket_docs, "doc_id"), config, tables
        )
    ).distinct()
    return tables.store(
        "links",
        hub_edges.union(_filter_similar_pairs(remaining_pairs, candidates, config)),
    )


def _find_bucket_collisions(sketches: DataFrame) -> DataFrame:
    """Return each ``doc_id`` in each multi-document ``bucket``, with its total collision count as ``centrality``."""
    members = sketches.select("doc_id", F.explode("buckets").alias("bucket"))
    shared_buckets = (
        members.groupBy("bucket")
        .agg((F.count("*") - 1).alias("others"))
        .filter(F.col("others") > 0)
    )
    centrality = F.sum("others").over(Window.partitionBy("doc_id")).alias("centrality")
    return join_skewed(members, shared_buckets, ["bucket"]).select(
        "bucket", "doc_id", centrality
    )


def _hub_pairs(collisions: DataFrame) -> DataFrame:
    """Pair each document with the most central document across its buckets, excluding self-pairs."""
    sort_key = F.struct((-F.col("centrality")).alias("order"), "doc_id")
    hubs = collisions.groupBy("bucket").agg(F.min(sort_key).alias("hub"))
    pairs = (
        join_skewed(collisions, hubs, ["bucket"])
        .groupBy("doc_id")
        .agg(F.min("hub")["doc_id"].alias("other_id"))
    )
    return pairs.filter(F.col("doc_id") != F.col("other_id"))


def _find_multi_hub_buckets(
    collisions: DataFrame, hub_edges: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return multi-hub buckets as pairs if they have two documents, and otherwise as documents with their ``hub``.

    A document with no edge to a hub is its own hub.
    """
    hub = F.coalesce("other_id", "doc_id").alias("hub")
    members = collisions.join(hub_edges, "doc_id", "left").select(
        "bucket", "doc_id", hub
    )
    pair = F.struct(F.max("doc_id").alias("doc_id"), F.min("doc_id").alias("other_id"))
    buckets = members.groupBy("bucket").agg(
        _has_multiple_hubs(), F.when(F.count("*") == 2, pair).alias("pair")
    )
    large_bucket_docs = join_skewed(
        members, buckets.filter("is_mixed AND pair IS NULL"), ["bucket"], "left_semi"
    )
    return (
        buckets.filter("is_mixed AND pair IS NOT NULL").select("pair.*"),
        large_bucket_docs.select("doc_id", "hub").distinct(),
    )


def _has_multiple_hubs() -> Column:
    return (F.min("hub") < F.max("hub")).alias("is_mixed")


def _prefix_filter_pairs(
    texts: DataFrame, config: SimilarityConfig, tables: ScratchTables
) -> DataFrame:
    """Return all candidate pairs of texts with different hubs that may reach the threshold t (Xiao et al., 2008).

    With shingles ordered rarest first, the overlap of two texts lies within the suffix starting at their first common
    shingle. The suffix weight, ``rest``, must be at least t / (1 + t) of their combined weight, and therefore at least
    2t / (1 + t) of the lower-weight text.
    """
    threshold = config.threshold - _FLOAT_TOLERANCE
    shingles = tables.store(
        "shingles", _explode_shingles(texts, config.words_per_shingle)
    )
    prefixes = tables.store("shingles", _prefixes(shingles, threshold))
    hub_counts = prefixes.groupBy("shingle", "hub").count()
    main_hubs = hub_counts.groupBy("shingle").agg(
        F.max(F.struct("count", "hub"))["hub"].alias("main_hub")
    )
    prefixes = join_skewed(prefixes, main_hubs, ["shingle"]).withColumn(
        "is_main", F.col("hub") == F.col("main_hub")
    )

    # Texts in a shingle's main hub are already connected. The second join key avoids pairing them with each other.
    left = prefixes.filter(
        F.col("rest") >= 2 * threshold / (1 + threshold) * F.col("total")
    )
    join_flags = F.when(F.col("is_main"), F.lit([False])).otherwise(
        F.lit([False, True])
    )
    right = prefixes.select(
        "shingle",
        F.explode(join_flags).alias("is_main"),
        F.struct(*prefixes.columns).alias("other"),
    )
    can_match = (
        (F.col("hub") != F.col("other.hub"))
        & (F.col("total") <= F.col("other.total"))
        & (
            F.least("rest", "other.rest")
            >= threshold / (1 + threshold) * (F.col("total") + F.col("other.total"))
        )
    )
    id_cols = ("doc_id", "other.doc_id")
    pairs = join_skewed(left, right, ["shingle", "is_main"]).filter(can_match)
    return pairs.select(
        F.greatest(*id_cols).alias("doc_id"), F.least(*id_cols).alias("other_id")
    ).distinct()


def _explode_shingles(texts: DataFrame, words_per_shingle: int) -> DataFrame:
    """Return one row per ``shingle`` of each text, with its ``weight`` and the text's ``total`` weight."""

    def extract_shingles(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            shingles = weighted_shingles(batch["text"], words_per_shingle)
            docs = batch.select(["doc_id", "hub"]).append_column(
                "total", pa.array(shingles.sums(shingles.weights))
            )
            rows = docs.take(owners(np.diff(shingles.offsets))).append_column(
                "weight", pa.array(shingles.weights)
            )
            yield rows.append_column(
                "shingle", pa.array(shingles.hashes.view(np.int64))
            )

    return texts.mapInArrow(
        extract_shingles,
        "doc_id long, hub long, total double, weight double, shingle long",
    )


def _prefixes(shingles: DataFrame, threshold: float) -> DataFrame:
    """Return multi-hub shingles whose suffix weight (``rest``) is at least ``threshold`` of their text's ``total``."""
    shingle_stats = shingles.groupBy("shingle").agg(
        F.count("*").alias("holders"), _has_multiple_hubs()
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(
        F.desc("holders"), "shingle"
    )
    suffix_weights = join_skewed(
        shingles, shingle_stats.filter("is_mixed"), ["shingle"]
    ).select(
        "shingle",
        "doc_id",
        "hub",
        "total",
        F.sum("weight").over(frequency_window).alias("rest"),
    )
    return suffix_weights.filter(F.col("rest") >= threshold * F.col("total"))


def _filter_similar_pairs(
    pairs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep the (``doc_id``, ``other_id``) pairs whose full texts meet the similarity threshold."""

    def verify_pairs(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            pair_shingles = (
                weighted_shingles(batch[column], config.words_per_shingle)
                for column in ("text", "other_text")
            )
            is_similar = (
                dart_minhash.weighted_jaccard(*pair_shingles)
                >= config.threshold - _FLOAT_TOLERANCE
            )
            yield batch.select(["doc_id", "other_id"]).filter(is_similar)

    with_texts = join_skewed(
        join_skewed(pairs, texts.toDF("other_id", "other_text"), ["other_id"]),
        texts,
        ["doc_id"],
    )
    return with_texts.mapInArrow(verify_pairs, "doc_id long, other_id long")


def query_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using five-word shingles and a similarity threshold of 0.8."""
    return find_near_duplicates(read_documents(spark, data_dir))
