"""Exact deduplication against an index of previously seen texts.

Texts are duplicates if they are identical after collapsing each whitespace run to one space. The index is a table of
shards, each a minimal perfect hash whose slots hold a full SHA-256 digest and the id of the canonical document. It
takes just over 40 bytes per distinct text and can be saved as Parquet for later runs to reuse and extend.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelens.llm import perfect_hash
from forgelens.llm.arrays import Batches, binary_array, utf8_bytes
from forgelens.llm.corpus import select_id_and_text, read_documents, store
from forgelens.operators.joins import join_skewed
from forgelens.session import get_parallelism

DIGESTS_PER_SHARD = 2**17

_INDEX_SCHEMA = "shard long, shard_count long, bitmaps array<binary>, digests binary, winners binary"
# Matches whitespace runs that are not already a single space.
_IRREGULAR_WHITESPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def digest_documents(docs: DataFrame) -> DataFrame:
    """Return each ``doc_id`` with the ``digest`` of its text. This is the only step that reads the texts."""
    digest = F.unhex(F.sha2(F.regexp_replace("text", _IRREGULAR_WHITESPACE, " "), 256))
    return store(
        select_id_and_text(docs).select("doc_id", digest.alias("digest")).distinct(),
        "digests",
    )


def build_index(
    digests: DataFrame, digests_per_shard: int = DIGESTS_PER_SHARD
) -> DataFrame:
    """Build the digest index, one row per shard. The lowest ``doc_id`` per digest is its canonical id (``winner``)."""
    shard_count = max(
        get_parallelism(digests.sparkSession),
        math.ceil(digests.count() / digests_per_shard),
    )

    def build_shard(entries: pa.Table) -> pa.Table:
        keys = _to_uint64_matrix(entries["digest"])
        bitmaps = perfect_hash.build(keys)
        slot_order = np.argsort(perfect_hash.lookup_slots(bitmaps, keys))
        shard = {
            "shard": entries["shard"][0].as_py(),
            "shard_count": shard_count,
            "bitmaps": bitmaps,
            "digests": keys[slot_order].tobytes(),
            "winners": entries["winner"].to_numpy()[slot_order].astype("<i8").tobytes(),
        }
        return pa.Table.from_pylist([shard])

    canonical_ids = digests.groupBy("digest").agg(F.min("doc_id").alias("winner"))
    shards = canonical_ids.withColumn("shard", _shard_of_digest(shard_count)).groupBy(
        "shard"
    )
    return store(shards.applyInArrow(build_shard, _INDEX_SCHEMA), "digest-index")


def extend_index(
    index: DataFrame, digests: DataFrame, digests_per_shard: int = DIGESTS_PER_SHARD
) -> DataFrame:
    """Return a new index with ``digests`` merged in. Existing canonical ids take precedence, even over lower ids.

    A perfect hash does not support inserts, so the shards are rebuilt from their slots without rereading any text.
    """
    existing = index.select("digests", "winners").mapInArrow(
        _explode_slots, "digest binary, winner long"
    )
    candidates = existing.unionByName(
        digests.select("digest", "doc_id"), allowMissingColumns=True
    )
    canonical_ids = candidates.groupBy("digest").agg(
        F.coalesce(F.min("winner"), F.min("doc_id")).alias("doc_id")
    )
    return build_index(store(canonical_ids, "winners"), digests_per_shard)


def mark_duplicates(
    digests: DataFrame, index: DataFrame, lookups_per_task: int = DIGESTS_PER_SHARD
) -> DataFrame:
    """Annotate each document with its canonical id (``keep_id``) and whether it is the canonical one (``kept``).

    Texts found in the index (``in_history``) use the canonical id stored there. Other texts are grouped by digest
    and use the lowest id in their group. ``group_size`` counts the input documents with the same ``text_sha256``.

    Duplicates are aggregated before the lookup, so each digest is looked up once. Shards are replicated across
    several tasks if they would otherwise receive more than ``lookups_per_task`` lookups.
    """
    shard_count = index.agg(F.max("shard_count")).first()[0] or 1
    num_salts = max(1, math.ceil(digests.count() / shard_count / lookups_per_task))
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("group_size")
    )
    lookups = groups.withColumns(
        {
            "shard": _shard_of_digest(shard_count),
            "slice": F.pmod(F.hash("digest"), num_salts),
        }
    )
    shards = index.withColumn(
        "slice", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    lookup_results = (
        lookups.groupBy("shard", "slice")
        .cogroup(shards.groupBy("shard", "slice"))
        .applyInArrow(
            _look_up, "digest binary, first_id long, group_size long, winner long"
        )
    )
    keep_id = F.coalesce("winner", "first_id")
    return join_skewed(digests, lookup_results, ["digest"]).select(
        "doc_id",
        keep_id.alias("keep_id"),
        "group_size",
        (F.col("doc_id") == keep_id).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        F.isnotnull("winner").alias("in_history"),
    )


def find_exact_duplicates(docs: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """Hash documents and run :func:`mark_duplicates`. By default, ``index`` is built from the lower half of the ids.

    In that case, the lowest id in each duplicate group is kept. Texts are compared in full regardless of length, and
    null text is treated as empty. Duplicate rows count once, rows with a null id are dropped, other columns are
    ignored, and empty input returns no rows.
    """
    digests = digest_documents(docs)
    if index is None:
        median_id = digests.agg(F.percentile_approx("doc_id", 0.5, 100)).first()[0]
        index = build_index(digests.filter(F.col("doc_id") <= F.lit(median_id)))
    return mark_duplicates(digests, index)


def _shard_of_digest(shard_count: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(shard_count))


def _to_uint64_matrix(digests: pa.ChunkedArray) -> np.ndarray:
    return utf8_bytes(digests.combine_chunks())[0].view("<u8").reshape(-1, 4)


def _explode_slots(batches: Batches) -> Batches:
    for batch in batches:
        canonical_ids = utf8_bytes(batch["winners"])[0].view("<i8")
        digests = binary_array(
            utf8_bytes(batch["digests"])[0], 32 * np.arange(len(canonical_ids) + 1)
        )
        yield pa.record_batch({"digest": digests, "winner": canonical_ids})


def _look_up(lookups: pa.Table, shards: pa.Table) -> pa.Table:
    """Add each digest's canonical id as ``winner``. Unknown keys also hash to a slot, so all 32 bytes are compared."""
    keys = _to_uint64_matrix(lookups["digest"])
    canonical_ids = pa.nulls(len(keys), pa.int64())
    for shard in shards.to_pylist():
        slots = perfect_hash.lookup_slots(shard["bitmaps"], keys)
        is_missing = (
            np.frombuffer(shard["digests"], "<u8").reshape(-1, 4)[slots] != keys
        ).any(axis=1)
        canonical_ids = pa.array(
            np.frombuffer(shard["winners"], "<i8")[slots], mask=is_missing
        )
    return lookups.select(["digest", "first_id", "group_size"]).append_column(
        "winner", canonical_ids
    )


def query_exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical id, duplicate group size and text digest."""
    return find_exact_duplicates(read_documents(spark, data_dir)).drop("in_history")
