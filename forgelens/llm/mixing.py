"""Mix sources to target weights using proportionate-fair (Pfair) scheduling (Baruah et al., 1996).

Each source is a stream of shuffled documents, split into fixed-size blocks. The mixture is a sequence of slots that
hold one block each. After any number of slots, every source is less than one block away from its target share.
"""

import heapq
import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import batched, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelens.llm.arrays import Batches, run_starts
from forgelens.llm.corpus import (
    broadcast_if_small,
    deduplicate_by_id,
    read_documents,
    store,
    text_or_empty,
)
from forgelens.llm.streams import with_stream_offset
from forgelens.session import get_parallelism

Weights = Mapping[str | None, int] | DataFrame

BLOCK_BYTES = 16_384
MAX_SOURCE_SHARE = 0.2

_TEXT_BYTES_PER_TASK = 64 * 2**20
_SLOTS_PER_BATCH = 2**16


def generate_pfair_slots(
    weights: np.ndarray,
) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield (slot, stream, block index, release, deadline) for each of the first ``sum(weights)`` slots.

    For a stream with share w, block j (0-based) is released at slot ``floor(j / w)`` and due before
    ``ceil((j + 1) / w)``. Released blocks are scheduled earliest deadline first, with ties going to the lower stream
    index. Streams of equal weight therefore run round-robin, so only one block per distinct weight has to be queued.
    """
    period = int(weights.sum())
    releases: dict[int, list[tuple]] = defaultdict(list)
    ready: list[tuple] = []

    def generate_blocks(streams: np.ndarray) -> Iterator[tuple]:
        weight = int(weights[streams[0]])
        for turn in range(weight):
            for stream in streams.data:
                yield -(
                    -(turn + 1) * period // weight
                ), stream, turn, turn * period // weight

    def enqueue_next_block(blocks: Iterator[tuple], earliest_slot: int) -> None:
        if block := next(blocks, None):
            releases[max(earliest_slot, block[-1])].append((*block, blocks))

    by_weight = np.argsort(weights, kind="stable")
    for streams in np.split(by_weight, np.flatnonzero(run_starts(weights[by_weight])))[
        1:
    ]:
        enqueue_next_block(generate_blocks(streams), 0)
    for slot in range(period):
        for released in releases.pop(slot, []):
            heapq.heappush(ready, released)
        deadline, stream, turn, release, blocks = heapq.heappop(ready)
        yield slot, stream, turn, release, deadline
        enqueue_next_block(blocks, slot + 1)


def pfair_period(weights: Sequence[int]) -> list[list[int]]:
    """Return each stream's slots in one period. The schedule repeats every ``sum(weights)`` slots."""
    slots: list[list[int]] = [[] for _ in weights]
    for slot, stream, *_ in generate_pfair_slots(np.array(weights, np.int64)):
        slots[stream].append(slot)
    return slots


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return each ``doc_id`` with its ``source`` and ``size``: the text length in bytes plus one for a terminator.

    Null text is treated as empty, duplicate rows count once, and rows with a null id are dropped.
    """
    size = (F.octet_length(text_or_empty()).cast("long") + 1).alias("size")
    sizes = docs.filter(F.isnotnull("doc_id")).select(
        "doc_id", F.col("source").cast("string"), size
    )
    return store(sizes.distinct(), "sizes")


def capped_weights(
    sizes: DataFrame, max_share: float = MAX_SOURCE_SHARE, block_size: int = BLOCK_BYTES
) -> DataFrame:
    """Return the ``weight`` of each ``source``: its size in blocks, capped at ``max_share`` of the corpus.

    Documents with a null source are grouped as one source and weighted like any other.
    """
    corpus_size = sizes.agg(F.sum("size")).first()[0] or 0
    capped_size = F.least(F.sum("size"), F.lit(max_share * corpus_size))
    return store(
        sizes.groupBy("source").agg(F.ceil(capped_size / block_size).alias("weight")),
        "weights",
    )


def schedule_documents(
    sizes: DataFrame,
    weights: Weights,
    block_size: int = BLOCK_BYTES,
    epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Assign each document in ``sizes`` a position in the mixture, which is ordered by ``slot`` and then ``start``.

    ``weights`` are integers, given as a mapping or a DataFrame with one ``weight`` per ``source``. The source ``None``
    covers null and unlisted sources; without it they get no slot. Weights for sources with no documents are ignored.

    A document belongs to the ``block`` that contains its ``start`` offset in its stream. The mixture ends when a source
    would need more than ``epochs`` passes over its documents; documents past that point are returned with ``kept`` set
    to false. Later passes add rows with a higher ``epoch``.
    """
    streams = store(_build_streams(sizes, weights), "streams")
    sizes = sizes.join(streams, "source", "left")
    if default_stream := streams.filter(F.isnull("source")).drop("source").first():
        sizes = sizes.fillna(default_stream.asDict())

    active_streams = streams.filter("weight > 0")
    end_blocks = active_streams.withColumn(
        "block", F.expr(f"({epochs} * length + {block_size - 1}) div {block_size}")
    )
    period = active_streams.agg(F.sum("weight")).first()[0] or 0
    schedule = broadcast_if_small(
        store(_build_period_table(end_blocks), "turns"), bytes_per_row=128
    )

    def assign_slots(blocks: DataFrame) -> DataFrame:
        in_period = blocks.withColumn("turn", F.try_mod("block", "weight")).join(
            schedule, ["stream", "turn"], "left"
        )
        period_start = F.expr(f"block div nullifzero(weight) * {period}")
        return in_period.withColumns(
            {
                name: period_start + F.col(name)
                for name in ("release", "deadline", "slot")
            }
        )

    end_slot = assign_slots(end_blocks).agg(F.min("slot")).first()[0] or 0
    blocks = (
        with_stream_offset(sizes, "stream", ["doc_id"], F.col("size"), "start", seed)
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))
        .withColumn("start", F.col("start") + F.col("epoch") * F.col("length"))
        .withColumn("block", F.expr(f"start div {block_size}"))
    )
    scheduled = assign_slots(blocks).select(
        *(
            "doc_id",
            "source",
            "size",
            "epoch",
            "start",
            "block",
            "release",
            "deadline",
            "slot",
        ),
        F.coalesce(F.col("slot") < end_slot, F.lit(False)).alias("kept"),
    )
    return scheduled.filter(F.col("kept") | (F.col("epoch") == 0))


def mix_documents(
    docs: DataFrame, weights: Weights | None = None, block_size: int = BLOCK_BYTES
) -> DataFrame:
    """Return the mixture's documents in order, with all their columns. ``weights`` defaults to :func:`capped_weights`.

    Null text is treated as empty. A document longer than a block is not split and consumes the blocks it spans.
    Documents are shuffled by id, so there are no ties. Duplicate rows count once, rows with a null id are dropped,
    other columns pass through regardless of name, and empty input returns no rows.
    """
    docs = deduplicate_by_id(docs)
    sizes = compute_document_sizes(docs)
    weights = (
        capped_weights(sizes, block_size=block_size) if weights is None else weights
    )
    positions = store(
        schedule_documents(sizes, weights, block_size)
        .filter("kept")
        .select("doc_id", "slot", "start"),
        "mixture",
    )
    scheduled = docs.select("doc_id", F.struct("*").alias("row")).join(
        positions, "doc_id"
    )
    # Slots hold equal amounts of text, so they can be range-partitioned evenly without a sampling pass.
    num_slots = (positions.agg(F.max("slot")).first()[0] or 0) + 1
    num_partitions = max(
        get_parallelism(docs.sparkSession),
        math.ceil(num_slots * block_size / _TEXT_BYTES_PER_TASK),
    )
    partitioned = scheduled.repartitionById(
        num_partitions, F.expr(f"int(slot * {num_partitions} div {num_slots})")
    )
    return partitioned.sortWithinPartitions("slot", "start").select("row.*")


def _build_streams(sizes: DataFrame, weights: Weights) -> DataFrame:
    """Return the ``length`` and ``weight`` of each ``stream``, numbered in ``source`` order with nulls last."""
    if isinstance(weights, Mapping):
        weights = sizes.sparkSession.createDataFrame(
            list(weights.items()), "source string, weight long"
        )
    if not weights.filter("weight < 0").isEmpty():
        raise ValueError("Weights must not be negative.")
    weights = weights.select(
        F.col("source").alias("name"), F.col("weight").cast("long")
    )
    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("size"))
    with_weights = source_sizes.join(weights, F.col("source") == F.col("name"), "left")
    lengths = with_weights.groupBy(F.col("name").alias("source")).agg(
        F.sum("size").alias("length")
    )
    ordered = lengths.join(weights, F.expr("source <=> name"), "left").orderBy(
        F.asc_nulls_last("source")
    )
    stream = F.monotonically_increasing_id().alias("stream")
    return ordered.select(
        stream, "source", "length", F.zeroifnull("weight").alias("weight")
    )


def _build_period_table(streams: DataFrame) -> DataFrame:
    """Build one period of the schedule: the turns of each ``stream``, given its ``weight``, up to its ``block``.

    Each slot depends on the previous ones, so a single task assigns them all. It keeps only a few numbers per stream
    in memory and emits the slots in batches.
    """

    def generate_schedule(batches: Batches) -> Batches:
        if not (batches := list(batches)):
            return
        stream_ids, weights, last_blocks = (
            column.to_numpy()
            for column in pa.Table.from_batches(batches).sort_by("stream").columns
        )
        entries = (
            entry
            for entry in generate_pfair_slots(weights)
            if entry[2] <= last_blocks[entry[1]]
        )
        for chunk in batched(
            islice(entries, int(np.minimum(weights, last_blocks + 1).sum())),
            _SLOTS_PER_BATCH,
        ):
            slot, stream, *block = np.array(chunk, np.int64).T
            yield pa.record_batch(
                [slot, stream_ids[stream], *block],
                ["slot", "stream", "turn", "release", "deadline"],
            )

    single_partition = streams.select("stream", "weight", "block").repartition(1)
    return single_partition.mapInArrow(
        generate_schedule,
        "slot long, stream long, turn long, release long, deadline long",
    )


def query_source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's block and slot in a mixture with source weights capped at 20% of the corpus."""
    sizes = compute_document_sizes(read_documents(spark, data_dir))
    return schedule_documents(sizes, capped_weights(sizes))
