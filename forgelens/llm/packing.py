"""Best-fit packing of token pieces into training sequences.

Pieces of the same length are interchangeable, so packing is planned on a length histogram whose size is bounded by
the capacity. The plan matches what a single pass over all pieces would produce, regardless of corpus size. Executors
then rank the pieces of each length and look up their positions in the plan.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelens.llm.corpus import read_documents, store
from forgelens.llm.streams import with_stream_offset
from forgelens.llm.tokens import SEQUENCE_TOKENS, tokenize_and_split, default_tokenizer


class PlacementRun(NamedTuple):
    """Pieces of one ``length``, starting at ``first_rank``, assigned ``per_sequence`` each to consecutive sequences."""

    length: int
    first_rank: int
    first_sequence: int
    per_sequence: int
    offset: int


class _OpenSequences(NamedTuple):
    """Consecutive sequences (bins) with the same remaining capacity, ``room``."""

    room: int
    first_sequence: int
    sequences: int


class _PackingPlan:
    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.runs: list[PlacementRun] = []
        self._counts, self._capacity = counts, capacity
        self._waiting = dict(counts)
        self._gaps: list[_OpenSequences] = []
        self._opened = 0

    def match_large(self, lengths: list[int]) -> None:
        """Repeatedly open a sequence for the longest unplaced piece and pair it with the longest one that fits."""
        while lengths:
            longest = lengths[-1]
            num_fitting = bisect_right(lengths, self._capacity - longest)
            if num_fitting == len(lengths) and self._waiting[longest] == 1:
                num_fitting -= 1
            piece_lengths = (
                [longest, lengths[num_fitting - 1]] if num_fitting else [longest]
            )
            bins = self._open(
                min(
                    self._waiting[length] // piece_lengths.count(length)
                    for length in piece_lengths
                )
            )
            for length in piece_lengths:
                bins = self._put(length, 1, bins)
                if not self._waiting[length]:
                    del lengths[bisect_left(lengths, length)]
            insort(self._gaps, bins)

    def fit_small(self, length: int) -> None:
        """Assign each piece of the given length to the best-fitting open sequence, or to a new one if none fits."""
        while remaining := self._waiting[length]:
            best_fit_index = bisect_left(self._gaps, (length,))
            if best_fit_index < len(self._gaps):
                bins = self._gaps.pop(best_fit_index)
            else:
                bins = self._open(max(1, remaining // (self._capacity // length)))
            # Adding a piece makes a sequence an even better fit, so it is filled before moving to the next one.
            per_sequence = min(bins.room // length, remaining)
            num_used = min(bins.sequences, remaining // per_sequence)
            insort(
                self._gaps,
                self._put(length, per_sequence, bins._replace(sequences=num_used)),
            )
            if num_used < bins.sequences:
                insort(
                    self._gaps,
                    _OpenSequences(
                        bins.room,
                        bins.first_sequence + num_used,
                        bins.sequences - num_used,
                    ),
                )

    def _open(self, num_sequences: int) -> _OpenSequences:
        self._opened += num_sequences
        return _OpenSequences(
            self._capacity, self._opened - num_sequences, num_sequences
        )

    def _put(
        self, length: int, per_sequence: int, bins: _OpenSequences
    ) -> _OpenSequences:
        first_rank = self._counts[length] - self._waiting[length]
        self.runs.append(
            PlacementRun(
                length,
                first_rank,
                bins.first_sequence,
                per_sequence,
                self._capacity - bins.room,
            )
        )
        self._waiting[length] -= per_sequence * bins.sequences
        return bins._replace(room=bins.room - per_sequence * length)


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PlacementRun]:
    """Build a packing plan, sorted by length and rank, from the number of pieces of each length.

    At most two pieces longer than a third of the capacity fit in a sequence, so those are paired first. The rest are
    packed using best-fit decreasing.
    """
    if not all(length is not None and 0 < length <= capacity for length in counts):
        raise ValueError(f"Every piece must have a length from 1 to {capacity}.")
    plan = _PackingPlan(counts, capacity)
    plan.match_large(sorted(length for length in counts if 3 * length > capacity))
    for length in sorted(counts, reverse=True):
        plan.fit_small(length)
    return sorted(plan.runs)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset`` in that sequence, replacing existing columns with those names.

    Requires ``doc_id``, ``piece`` and ``length``. Sequences are filled contiguously from 0. Pieces of equal length are
    assigned in a deterministic random order, and duplicate rows are each packed. Sequences with nearby ids contain
    pieces of similar lengths, so shuffle them before training.
    """
    pieces = store(pieces.drop("sequence_id", "offset"), "pieces")
    counts = dict(pieces.groupBy("length").count().limit(capacity + 1).collect())
    runs = np.array(plan_sequences(counts, capacity), np.int64).reshape(
        -1, len(PlacementRun._fields)
    )
    broadcast_plan = pieces.sparkSession.sparkContext.broadcast(runs)
    max_count = max(counts.values(), default=0)

    @F.arrow_udf("sequence_id long, offset long")
    def lookup_placement(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        plan = PlacementRun(*broadcast_plan.value.T)
        length = lengths.to_numpy()
        rank = ranks.to_numpy()
        run_index = (
            np.searchsorted(
                plan.length * max_count + plan.first_rank,
                length * max_count + rank,
                "right",
            )
            - 1
        )
        sequence_index, piece_index = np.divmod(
            rank - plan.first_rank[run_index], plan.per_sequence[run_index]
        )
        placement = [
            plan.first_sequence[run_index] + sequence_index,
            plan.offset[run_index] + piece_index * length,
        ]
        return pa.StructArray.from_arrays(placement, ["sequence_id", "offset"])

    wrapped = pieces.select(F.col("length").cast("long"), F.struct("*").alias("row"))
    ranked = with_stream_offset(
        wrapped, "length", ["row.doc_id", "row.piece"], F.lit(1), "rank"
    )
    return ranked.select(
        "row", lookup_placement("length", "rank").alias("place")
    ).select("row.*", "place.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces with ``ids`` into one row per sequence: concatenated ``ids`` and ``pieces`` metadata."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    keep_ids: bool = True,
) -> DataFrame:
    """Tokenize, split and pack documents. Without ``keep_ids``, the token ids are dropped before the shuffle.

    Their checksum, ``ids_crc32``, is always kept. A null or empty text yields one single-token piece, and a long text
    yields as many pieces as needed. Duplicate rows are each packed, rows with a null id are dropped, other columns are
    ignored, and empty input returns no rows.
    """
    pieces = tokenize_and_split(docs, tokenizer_path, capacity).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    packed = pack_pieces(pieces if keep_ids else pieces.drop("ids"), capacity)
    return packed.select(sorted(packed.columns, key=lambda name: name == "ids"))


def query_best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of every document piece when packed into sequences of 4,096 tokens."""
    return pack_documents(
        read_documents(spark, data_dir), default_tokenizer(), keep_ids=False
    )
