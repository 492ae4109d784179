"""Exact substring deduplication across documents, using suffix arrays over shards of the corpus.

1. Split texts into fragments and shard them so that identical windows are co-located (``fragments``). Duplicate
   fragments are collapsed at every stage, including before the shuffle, so frequent passages do not cause skew.
2. In each shard, filter out fragments that provably share no window with another document, and sort the suffixes of
   the rest (``suffix_sort``). Suffixes whose common prefix covers a full window start with the same window.
3. Join the spans of windows that also occur in an earlier document back to their documents, and remove them.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from typing import NamedTuple
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelens.llm.arrays import (
    Batches,
    binary_array,
    counts_to_offsets,
    factorize,
    group_min,
    mix64,
    owners,
    concat_ranges,
    run_starts,
    split_batches,
    utf8_bytes,
)
from forgelens.llm.corpus import select_id_and_text, read_documents, store
from forgelens.llm.disk_queue import Workspace
from forgelens.llm.fragments import (
    Fragments,
    WindowConfig,
    Spans,
    extract_fragments,
    joined,
)
from forgelens.llm.suffix_sort import prefix_classes
from forgelens.session import get_parallelism
from forgelens.sources import filesystem
from forgelens.sources.scratch import scratch_path

_SHUFFLE_BLOCK_SCHEMA = pa.schema(
    {"shard": pa.int32(), "is_spans": pa.bool_(), "content": pa.binary()}
)
_SHUFFLE_BLOCK_DDL = "shard int, is_spans boolean, content binary"
_FRAGMENTS_PER_BATCH = 2**18
_MAX_HOT_ANCHORS = 2**22
_SAMPLES_PER_HOT_ANCHOR = 100


class ShardingConfig(NamedTuple):
    """Partitioning and memory settings. These do not affect the result.

    Each shard holds the fragments of about ``text_bytes`` of the corpus. A shuffle writes to at most ``fan_out`` shard
    ranges, since smaller blocks are slow to serialize and compress poorly. For larger corpora, each task receives up
    to ``shards_per_task`` shards and splits them locally; beyond that, an additional shuffle narrows the ranges. With
    the defaults, one shuffle handles 128 GiB of text and two handle 64 TiB.

    The suffix sorter keeps ``memory_bytes`` in memory and spills the rest to ``spill_dir``, a mounted directory. This
    defaults to the shared scratch directory if it is mounted. If neither is available, the sorter runs in memory.
    """

    text_bytes: int = 4 * 2**20
    fan_out: int = 512
    shards_per_task: int = 64
    memory_bytes: int = 64 * 2**20
    spill_dir: str | None = None

    def reaches(self, num_shards: int) -> list[int]:
        """Return the number of consecutive shards per block for each shuffle. The last is also the shards per task."""
        if self.fan_out < 2:
            raise ValueError("A shuffle must send to at least two ranges of shards.")
        range_sizes = [min(self.shards_per_task, math.ceil(num_shards / self.fan_out))]
        while range_sizes[0] * self.fan_out < num_shards:
            range_sizes.insert(0, range_sizes[0] * self.fan_out)
        return range_sizes


def remove_duplicate_substrings(
    docs: DataFrame,
    window_config: WindowConfig = WindowConfig(),
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Return each ``doc_id`` with its original size ``n_bytes``, the ``removed`` spans and the ``kept`` bytes.

    A byte is removed if it lies in a window that also occurs in an input document with a smaller id. Spans are
    maximal and sorted, and may split a multi-byte character. Null text is treated as empty, text shorter than a window
    is unchanged, and very long text is searched in full, in chunks. Duplicate rows produce duplicate results. Rows
    that share only an id are treated as one document, and all of its spans are removed from each. Rows with a null id
    are dropped, other columns are ignored, and empty input returns no rows.
    """
    texts = select_id_and_text(docs)
    spans = find_duplicate_spans(texts, window_config, sharding)
    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return texts.join(spans, "doc_id", "left").mapInArrow(_remove_spans, schema)


def find_duplicate_spans(
    texts: DataFrame,
    window_config: WindowConfig = WindowConfig(),
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Return the duplicate ``spans`` for each ``doc_id`` that has any. Spans may overlap."""
    if not 8 <= window_config.anchor <= window_config.window <= 128:
        raise ValueError(
            "A window has at most 128 bytes, and its anchor from 8 bytes to the whole window."
        )
    spark = texts.sparkSession
    blocks_df = _shard_fragments(texts, window_config, sharding)
    with filesystem.temporary_folder(
        spark, scratch_path(spark, "suffix-queues")
    ) as temp_dir:
        spill_dir = sharding.spill_dir or (
            temp_dir.removeprefix("file:")
            if urlparse(temp_dir).scheme == "file"
            else None
        )

        def find_shard_duplicates(shard: pa.Table) -> pa.Table:
            span_batches = _opened(shard, Spans)
            if fragments := _opened(shard, Fragments):
                fragments = joined(fragments)
                fragments, duplicate_spans = fragments.collapsed()
                span_batches += [
                    duplicate_spans,
                    *_find_duplicate_windows(
                        fragments,
                        window_config,
                        Workspace(spill_dir, sharding.memory_bytes),
                    ),
                ]
            return pa.table(joined(span_batches).merged()._asdict())

        spans = _map_shards(
            blocks_df, find_shard_duplicates, "doc_id long, start long, end long"
        )
        # A document's spans are spread across all shards, so map-side aggregation would not help.
        by_document = spans.repartition("doc_id").groupBy("doc_id")
        return store(
            by_document.agg(F.collect_list(F.struct("start", "end")).alias("spans")),
            "repeats",
        )


def _shard_fragments(
    texts: DataFrame, window_config: WindowConfig, sharding: ShardingConfig
) -> DataFrame:
    """Pack all fragments into single-shard blocks, partitioned so that no shard is split across tasks."""
    spark = texts.sparkSession
    corpus_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_shards = max(
        get_parallelism(spark), math.ceil(corpus_bytes / sharding.text_bytes)
    )
    range_sizes = sharding.reaches(num_shards)
    shards_per_task = range_sizes[-1]
    hot_anchors_bc = spark.sparkContext.broadcast(
        _find_hot_anchors(texts, window_config, sharding)
    )

    def route_fragments(batches: Batches) -> Batches:
        for fragments in _iter_fragment_batches(
            batches, window_config, hot_anchors_bc.value
        ):
            routed = fragments._replace(
                route=(fragments.route % np.uint64(num_shards)).astype(np.uint32)
            )
            yield _build_shuffle_blocks(routed, range_sizes[0])

    def repartition_by_shard(blocks_df: DataFrame) -> DataFrame:
        """Distribute shards evenly across tasks, which hash partitioning would not guarantee."""
        return blocks_df.repartitionById(
            math.ceil(num_shards / shards_per_task),
            F.expr(f"int(shard div {shards_per_task})"),
        )

    # Sort so that a retried task emits the same blocks regardless of input row order.
    blocks_df = repartition_by_shard(
        texts.sortWithinPartitions("doc_id").mapInArrow(
            route_fragments, _SHUFFLE_BLOCK_DDL
        )
    )
    for range_size in range_sizes[1:]:
        blocks_df = repartition_by_shard(_split_shuffle_blocks(blocks_df, range_size))
    return _split_shuffle_blocks(blocks_df, 1) if shards_per_task > 1 else blocks_df


def _find_hot_anchors(
    texts: DataFrame, window_config: WindowConfig, sharding: ShardingConfig
) -> np.ndarray:
    """Return the routing keys of anchors whose distinct fragments would fill half a shard, estimated from a sample.

    Missing a hot anchor only makes its shard larger.
    """
    threshold = max(2, sharding.text_bytes // (window_config.margin + 2))
    fraction = min(1.0, _SAMPLES_PER_HOT_ANCHOR / threshold)

    def extract_routes(batches: Batches) -> Batches:
        for fragments in _iter_fragment_batches(
            batches, window_config, np.zeros(0, np.uint64)
        ):
            yield pa.record_batch(
                {"route": fragments.collapsed()[0].route.view(np.int64)}
            )

    counts = (
        texts.sample(fraction, seed=0)
        .mapInArrow(extract_routes, "route long")
        .groupBy("route")
        .count()
    )
    hot_anchors = counts.filter(F.col("count") >= threshold * fraction).limit(
        _MAX_HOT_ANCHORS
    )
    return np.sort(
        hot_anchors.select("route").toArrow()["route"].to_numpy().view(np.uint64)
    )


def _iter_fragment_batches(
    batches: Batches, window_config: WindowConfig, hot_anchors: np.ndarray
) -> Iterator[Fragments]:
    """Yield the fragments of all texts in batches of bounded size."""
    pending, count = [], 0
    for batch in split_batches(batches):
        for fragments in extract_fragments(batch, window_config, hot_anchors):
            pending.append(fragments)
            count += len(fragments.rows)
            if count >= _FRAGMENTS_PER_BATCH:
                fragment_batch = joined(pending)
                pending = []
                count = 0
                yield fragment_batch
    if count:
        yield joined(pending)


def _build_shuffle_blocks(fragments: Fragments, range_size: int) -> pa.RecordBatch:
    """Build one block per ``range_size`` consecutive shards, keyed by any of them, plus one for duplicate spans."""

    def build_block(shard_id: int, columns: Fragments | Spans) -> dict:
        return {
            "shard": shard_id,
            "is_spans": isinstance(columns, Spans),
            "content": columns.packed(),
        }

    fragments, duplicate_spans = fragments.collapsed()
    salt = int(mix64(fragments.doc_id.view(np.uint64)).sum())
    rows = [
        build_block(range_id * range_size + salt % range_size, part)
        for range_id, part in fragments.split(fragments.route // range_size)
    ]
    return pa.RecordBatch.from_pylist(
        [*rows, build_block(rows[salt % len(rows)]["shard"], duplicate_spans)],
        _SHUFFLE_BLOCK_SCHEMA,
    )


def _map_shards(
    blocks_df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to each shard in turn. Spark sorts within partitions, spilling if needed, without a shuffle."""

    def split_by_shard(batches: Batches) -> Batches:
        for batch in batches:
            boundaries = [
                *np.flatnonzero(run_starts(batch["shard"].to_numpy())),
                len(batch),
            ]
            yield from (batch[start:end] for start, end in pairwise(boundaries))

    def process_partition(batches: Batches) -> Batches:
        for _, shard_batches in groupby(
            split_by_shard(batches), lambda batch: batch["shard"][0].as_py()
        ):
            yield from func(pa.Table.from_batches(shard_batches)).to_batches()

    return blocks_df.sortWithinPartitions("shard").mapInArrow(process_partition, schema)


def _split_shuffle_blocks(blocks_df: DataFrame, range_size: int) -> DataFrame:
    """Repack the blocks received by each shard into blocks for narrower shard ranges."""

    def repack(shard: pa.Table) -> pa.Table:
        fragment_batches = _opened(shard, Fragments)
        repacked = pa.Table.from_batches(
            (
                [_build_shuffle_blocks(joined(fragment_batches), range_size)]
                if fragment_batches
                else []
            ),
            _SHUFFLE_BLOCK_SCHEMA,
        )
        return pa.concat_tables(
            [repacked, shard.filter(shard["is_spans"]).cast(_SHUFFLE_BLOCK_SCHEMA)]
        )

    return _map_shards(blocks_df, repack, _SHUFFLE_BLOCK_DDL)


def _opened[Columns: (Fragments, Spans)](
    shard: pa.Table, payload_type: type[Columns]
) -> list[Columns]:
    payloads = shard["content"].filter(
        shard["is_spans"].to_numpy() == (payload_type is Spans)
    )
    return [payload_type.unpacked(payload.as_py()) for payload in payloads]


def _filter_candidate_fragments(
    fragments: Fragments, window_config: WindowConfig
) -> Fragments:
    """Return the fragments that may share a window with another document.

    A window extends half the margin past its anchor on at least one side, so two fragments that share a window must
    match over that range.
    """
    margin = window_config.margin
    window = window_config.window
    half_margin = (window_config.margin + 1) // 2
    is_candidate = np.zeros(len(fragments.rows), bool)
    for start, end in ((margin - half_margin, window), (margin, window + half_margin)):
        covering_indices = np.flatnonzero(
            (fragments.first <= start) & (fragments.end >= end)
        )
        group_ids = factorize(fragments.rows[covering_indices, start:end])
        doc_ids = fragments.doc_id[covering_indices]
        is_candidate[covering_indices] |= (
            np.bincount(group_ids, doc_ids > group_min(group_ids, doc_ids))[group_ids]
            > 0
        )
    return fragments.take(np.flatnonzero(is_candidate))


def _find_duplicate_windows(
    fragments: Fragments, window_config: WindowConfig, workspace: Workspace
) -> Iterable[Spans]:
    """Yield the spans of windows that also occur in a fragment of an earlier document."""
    fragments = _filter_candidate_fragments(fragments, window_config)
    lengths = (fragments.end - fragments.first).astype(np.int64)
    text = fragments.rows[fragments.is_text()]
    offsets = counts_to_offsets(lengths)
    classes = prefix_classes(text, window_config.window, workspace)

    def iter_windows() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each window's fragment index and position in the text, block by block."""
        for block in workspace.blocks(len(lengths)):
            counts = lengths[block] - window_config.window + 1
            yield block.start + owners(counts), concat_ranges(offsets[block], counts)

    min_doc_ids = workspace.zeros(len(text) + 1, np.int64)
    min_doc_ids[:] = np.iinfo(np.int64).max
    for fragment_indices, positions in iter_windows():
        np.minimum.at(
            min_doc_ids, classes[positions], fragments.doc_id[fragment_indices]
        )
    for fragment_indices, positions in iter_windows():
        is_duplicate = (
            fragments.doc_id[fragment_indices] > min_doc_ids[classes[positions]]
        )
        fragment_indices = fragment_indices[is_duplicate]
        positions = positions[is_duplicate]
        starts = (
            fragments.first[fragment_indices] + positions - offsets[fragment_indices]
        )
        yield fragments.spans(
            fragment_indices, starts, starts + window_config.window
        ).merged()


def _remove_spans(batches: Batches) -> Batches:
    for batch in split_batches(batches):
        content, offsets = utf8_bytes(batch["text"])
        flat_spans = batch["spans"].flatten()
        rows = batch["spans"].value_parent_indices().to_numpy()
        starts, ends = (
            np.minimum(flat_spans.field(name).to_numpy(), np.diff(offsets)[rows])
            for name in ("start", "end")
        )
        rows, starts, ends = Spans(
            *(column[starts < ends] for column in (rows, starts, ends))
        ).merged()
        span_offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
        kept_bytes = np.delete(
            content, concat_ranges(offsets[rows] + starts, ends - starts)
        )
        removed_spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "removed": pa.ListArray.from_arrays(
                    span_offsets.astype(np.int32), removed_spans
                ),
                "kept": binary_array(
                    kept_bytes, offsets - counts_to_offsets(ends - starts)[span_offsets]
                ),
            }
        )


def query_substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document deduplication statistics for 50-byte windows, and a SHA-256 digest of the remaining bytes."""
    return remove_duplicate_substrings(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
