"""A toxicity classifier: sparse logistic regression over hashed unigrams, bigrams and skip-grams.

Labelled texts are hash-partitioned into shards, each shard is fitted with FTRL-proximal, and the weights are averaged.
Features too rare to learn within a shard are then selected and fitted using residuals over all examples. L1
regularization keeps the model small enough to broadcast, so scoring needs no shuffle.
"""

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelens.llm.arrays import (
    GOLDEN_GAMMA,
    Batches,
    counts_to_offsets,
    mix64,
    owners,
    run_starts,
    split_batches,
)
from forgelens.llm.corpus import (
    freeing_shuffles,
    select_id_and_text,
    read_documents,
    read_labels,
    store,
    text_or_empty,
)
from forgelens.llm.ftrl import Ftrl
from forgelens.llm.words import byte_class, hash_words

TOXICITY_THRESHOLD = 0.7
MAX_EXAMPLES = 1_000_000
SHARD_BYTES = 8 * 2**20
MAX_WEIGHTS = 2**20

_FEATURE_BITS = 40
_LETTERS = byte_class(rb"[a-z0-9\x80-\xFF]")
# Distance 1 gives bigrams; distances 2 and 3 give skip-grams.
_PAIR_DISTANCES = (1, 2, 3)
_BIAS = 0
_PREFILTER_BITS = 22


class Model(NamedTuple):
    """A sparse model: sorted feature hashes and their weights."""

    features: np.ndarray
    weights: np.ndarray


def labelled_texts(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Return ``text`` and ``label`` for labelled documents, deterministically sampled to at most ``max_examples``.

    ``labels`` has ``doc_id`` and ``label`` columns. The limit allows a broadcast join, so the corpus is never shuffled.
    Labels are deduplicated, and those with a null id or a value other than 0 or 1 are ignored.
    """
    valid_labels = labels.filter(F.isnotnull("doc_id") & F.col("label").isin(0, 1))
    valid_labels = valid_labels.select(
        F.col("doc_id").cast("long"), F.col("label").cast("int")
    ).distinct()
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(max(valid_labels.count(), 1)))
    sampled_labels = (
        valid_labels.filter(sample_key < max_examples)
        .orderBy(sample_key, "doc_id", "label")
        .limit(max_examples)
    )
    return (
        select_id_and_text(docs)
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("text", "label")
    )


def train(
    examples: DataFrame,
    learner: Ftrl = Ftrl(),
    shard_bytes: int = SHARD_BYTES,
    max_weights: int = MAX_WEIGHTS,
) -> Model:
    """Fit a model on all ``text`` and ``label`` rows, keeping at most the ``max_weights`` largest weights by magnitude.

    Null text is treated as empty, examples are deduplicated, and labels other than 0 or 1 are ignored. With no
    examples, the model is empty and scores every text 0.5.
    """
    labelled = examples.filter(F.col("label").isin(0, 1)).select(
        text_or_empty().alias("text"), "label"
    )
    labelled = store(labelled.distinct(), "examples")
    num_examples, total_bytes = labelled.agg(
        F.count("*"), F.sum(F.octet_length("text"))
    ).first()
    num_shards = max(1, math.ceil((total_bytes or 0) / shard_bytes))
    shard_id = F.pmod(F.xxhash64("text"), F.lit(num_shards))

    def fit_shard(table: pa.Table) -> pa.Table:
        table = table.sort_by([("text", "ascending"), ("label", "ascending")])
        features, feature_indices = _index_shared_features(table)
        weights = learner.fit(
            feature_indices, table["label"].to_pylist(), len(features)
        )
        nonzero = np.flatnonzero(weights)
        return pa.table(
            {
                "feature": features[nonzero],
                "share": weights[nonzero] * len(table) / num_examples,
            }
        )

    def aggregate_weights(partial_weights: DataFrame) -> Model:
        return _build_top_k_model(
            partial_weights.groupBy("feature").agg(
                F.round(F.sum("share"), 9).alias("weight")
            ),
            max_weights,
        )

    partial_weights = (
        labelled.withColumn("shard", shard_id)
        .groupBy("shard")
        .applyInArrow(fit_shard, "feature long, share double")
    )
    if num_shards == 1:
        return aggregate_weights(partial_weights)
    partial_weights = store(partial_weights, "shares")
    return aggregate_weights(
        partial_weights.union(
            _fit_residuals(labelled, aggregate_weights(partial_weights), learner)
        )
    )


def write_model(spark: SparkSession, model: Model, path: str) -> None:
    """Write a model as a new Parquet table of ``feature`` and ``weight``, so that later jobs can skip training."""
    spark.createDataFrame(
        pa.table({"feature": model.features, "weight": model.weights})
    ).write.parquet(path)


def read_model(spark: SparkSession, path: str, max_weights: int = MAX_WEIGHTS) -> Model:
    """Load a model saved by :func:`write_model`, keeping at most the ``max_weights`` largest weights by magnitude."""
    return _build_top_k_model(spark.read.parquet(path), max_weights)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Return each row's ``doc_id`` and a ``score`` from 0 to 1, computed on the full text without truncation.

    Null or empty text is scored on the bias alone. Duplicate rows and rows with a null id are scored like any other,
    other columns are ignored, and empty input returns no rows.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score_batches(batches: Batches) -> Batches:
        vocabulary, weights = model_bc.value
        prefilter = np.zeros(2**_PREFILTER_BITS, bool)
        prefilter[vocabulary >> _FEATURE_BITS - _PREFILTER_BITS] = True
        for batch in split_batches(batches, max_bytes=2**18):
            text_indices, features = hashed_features(batch["text"])
            candidates = np.flatnonzero(
                prefilter[features >> _FEATURE_BITS - _PREFILTER_BITS]
            )
            text_indices, features = _deduplicate_features(
                text_indices[candidates], features[candidates]
            )
            positions = np.minimum(
                np.searchsorted(vocabulary, features), len(vocabulary) - 1
            )
            logits = np.bincount(
                text_indices,
                weights[positions] * (vocabulary[positions] == features),
                len(batch),
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": (1 + np.tanh(logits / 2)) / 2}
            )

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(score_batches, "doc_id long, score double")


def hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every feature occurrence, including one bias feature per text."""
    word_hashes, counts = hash_words(pc.utf8_lower(texts), _LETTERS)
    word_to_text = owners(counts)
    text_indices = [np.arange(len(texts)), word_to_text]
    hashes = [np.full(len(texts), _BIAS, np.uint64), word_hashes]
    for distance in _PAIR_DISTANCES:
        is_same_text = word_to_text[:-distance] == word_to_text[distance:]
        text_indices.append(word_to_text[distance:][is_same_text])
        hashes.append(
            mix64(
                (word_hashes[:-distance] + distance) * GOLDEN_GAMMA
                + word_hashes[distance:]
            )[is_same_text]
        )
    return np.concatenate(text_indices), (
        np.concatenate(hashes) >> 64 - _FEATURE_BITS
    ).view(np.int64)


def _fit_residuals(examples: DataFrame, model: Model, learner: Ftrl) -> DataFrame:
    """Fit a weight update (``share``) for each ``feature`` whose residuals over all examples and epochs exceed ``l1``.

    A single learner is fitted on the examples containing any of these features; the rest do not affect these weights.
    """
    broadcast = examples.sparkSession.sparkContext.broadcast
    model_bc = broadcast(model)

    def select_features(
        df: DataFrame, candidates: np.ndarray | None = None
    ) -> np.ndarray:
        candidates_bc = None if candidates is None else broadcast(candidates)

        def sum_residuals(batches: Batches) -> Batches:
            for batch in split_batches(batches):
                text_indices, features, logits = _score_texts(
                    batch["text"], model_bc.value
                )
                residuals = (
                    batch["label"].cast(pa.float64()).to_numpy()
                    - (1 + np.tanh(logits / 2)) / 2
                )
                selection = (
                    slice(None)
                    if candidates_bc is None
                    else _look_up(features, candidates_bc.value)[0]
                )
                unique_features, inverse = np.unique(
                    features[selection], return_inverse=True
                )
                yield pa.record_batch(
                    {
                        "feature": unique_features,
                        "error": np.bincount(
                            inverse, residuals[text_indices[selection]]
                        ),
                    }
                )

        by_feature = df.mapInArrow(sum_residuals, "feature long, error double").groupBy(
            "feature"
        )
        selected_df = by_feature.agg(
            (F.sum("error") * learner.epochs).alias("pull")
        ).filter(F.round("pull", 9) > learner.l1)
        with freeing_shuffles(df.sparkSession):
            return np.union1d(
                selected_df.select("feature").toArrow()["feature"].to_numpy(), [_BIAS]
            )

    # Only toxic texts have positive residuals. Taking candidates from them avoids shuffling the many other features.
    selected_features_bc = broadcast(
        select_features(
            examples, candidates=select_features(examples.filter(F.col("label") == 1))
        )
    )

    def index_features(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            text_indices, features, logits = _score_texts(batch["text"], model_bc.value)
            found, feature_indices = _look_up(features, selected_features_bc.value)
            indices_per_text = pa.ListArray.from_arrays(
                counts_to_offsets(np.bincount(text_indices[found])),
                feature_indices.astype(np.int32),
            )
            yield pa.record_batch(
                {
                    "lot": batch["lot"],
                    "label": batch["label"],
                    "logit": logits,
                    "numbers": indices_per_text,
                }
            )

    def fit_updates(table: pa.Table) -> pa.Table:
        table = table.sort_by([("lot", "ascending"), ("label", "ascending")])
        feature_indices, labels, logits = (
            table[name].to_numpy() for name in ("numbers", "label", "logit")
        )
        weights = learner.fit(
            feature_indices, labels, len(selected_features_bc.value), logits
        )
        nonzero = np.flatnonzero(weights)
        return pa.table(
            {"feature": selected_features_bc.value[nonzero], "share": weights[nonzero]}
        )

    keyed_df = examples.select(
        F.xxhash64("text").alias("lot"), F.col("label").cast("int"), "text"
    )
    scored_df = keyed_df.mapInArrow(
        index_features, "lot long, label int, logit double, numbers array<int>"
    )
    return (
        scored_df.filter(F.size("numbers") > 1)
        .groupBy()
        .applyInArrow(fit_updates, "feature long, share double")
    )


def _score_texts(
    texts: pa.Array, model: Model
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (text index, feature) pairs and the logit of each text."""
    text_indices, features = _deduplicate_features(*hashed_features(texts))
    found, feature_indices = _look_up(features, model.features)
    return (
        text_indices,
        features,
        np.bincount(
            text_indices[found], model.weights[feature_indices], len(texts)
        ).astype(float),
    )


def _look_up(
    features: np.ndarray, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the features found in the sorted ``vocabulary``, and their positions in it."""
    positions = np.searchsorted(vocabulary, features)
    found = np.append(vocabulary, -1)[positions] == features
    return found, positions[found]


def _build_top_k_model(weights: DataFrame, k: int) -> Model:
    top_k = (
        weights.orderBy(F.abs("weight").desc(), "feature")
        .limit(k)
        .toArrow()
        .sort_by("feature")
    )
    return Model(top_k["feature"].to_numpy(), top_k["weight"].to_numpy())


def _deduplicate_features(
    text_indices: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    packed = np.sort(text_indices << _FEATURE_BITS | features)
    packed = packed[run_starts(packed)]
    return packed >> _FEATURE_BITS, packed & 2**_FEATURE_BITS - 1


def _index_shared_features(table: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the features found in multiple texts (the rest cannot generalize) and each text's indices into them."""
    features_per_text = []
    for batch in split_batches(table.to_batches()):
        text_indices, features = _deduplicate_features(*hashed_features(batch["text"]))
        features_per_text += [
            features[start:end]
            for start, end in pairwise(counts_to_offsets(np.bincount(text_indices)))
        ]
    all_features = np.concatenate(features_per_text)
    all_features.sort()
    vocabulary = np.union1d(all_features[~run_starts(all_features)], [_BIAS])
    positions = (
        np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
        for hashes in features_per_text
    )
    return vocabulary, [
        indices[vocabulary[indices] == hashes]
        for indices, hashes in zip(positions, features_per_text)
    ]


def query_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out one third of the documents from training."""
    docs = read_documents(spark, data_dir)
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = (
        read_labels(spark, data_dir)
        .filter(~is_held_out)
        .select("doc_id", F.col("toxic").alias("label"))
    )
    scores = score(docs, train(labelled_texts(docs, labels)))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
