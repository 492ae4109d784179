"""Tests for tokenization and packing plans against reference implementations, and for packing round trips."""

import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from forgelens.llm import packing, tokens
from forgelens.llm.encoder import WordEncoder, open_encoder
from tests.compare import collect_sorted_rows
from tests.llm.samples import corpus, generate_text, load_sample_texts

SNIPPETS = [
    *"aZéÉßİΣ .,!?:'\"()]#&|1\n\t\x1c\xa0́ 🦀語",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(tokens.default_tokenizer())


@pytest.fixture(scope="module")
def encoder():
    return open_encoder(Path(tokens.default_tokenizer()).read_text(encoding="utf-8"))


def encode_token_bytes(
    tokenizer: Tokenizer, text: str | None, *suffix_ids: int
) -> bytes:
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, *suffix_ids],
        "<u4",
    ).tobytes()


def assert_contiguous(placements: list[tuple], capacity: int) -> list[int]:
    """Assert that sorted ``(sequence, offset, length)`` rows are contiguous and within capacity.

    Return the sequence lengths in ascending order.
    """
    sequence_lengths = defaultdict(int)
    for sequence, offset, length in placements:
        assert offset == sequence_lengths[sequence] <= capacity - length
        sequence_lengths[sequence] += length
    return sorted(sequence_lengths.values())


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(SNIPPETS), max_size=25).map("".join),
        min_size=1,
        max_size=8,
    )
)
def test_word_encoder_matches_full_text_tokenization(tokenizer, encoder, texts):
    assert isinstance(encoder, WordEncoder)
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        encode_token_bytes(tokenizer, text) for text in texts
    ]


@given(st.lists(st.integers(1, 30), max_size=80))
def test_plan_matches_sequential_packing(lengths):
    large_lengths, loads = (
        sorted((length for length in lengths if length > 10), reverse=True),
        [],
    )
    while large_lengths:
        loads.append(large_lengths.pop(0))
        if paired_length := next(
            (length for length in large_lengths if loads[-1] + length <= 30), None
        ):
            large_lengths.remove(paired_length)
            loads[-1] += paired_length
    for length in sorted((length for length in lengths if length <= 10), reverse=True):
        best_fit_load = max((load for load in loads if load + length <= 30), default=0)
        loads = [
            *(Counter(loads) - Counter([best_fit_load])).elements(),
            best_fit_load + length,
        ]

    runs = packing.plan_sequences(Counter(lengths), 30)
    placements = []
    for length, count in Counter(lengths).items():
        for rank in range(count):
            run = max(run for run in runs if run[:2] <= (length, rank))
            sequence, position = divmod(rank - run.first_rank, run.per_sequence)
            placements.append(
                (run.first_sequence + sequence, run.offset + position * length, length)
            )
    assert assert_contiguous(sorted(placements), 30) == sorted(loads)


def test_query_packs_all_pieces_near_optimally(spark, small_dir, tokenizer):
    expected = []
    for doc_id, text in sorted(load_sample_texts(small_dir).items()):
        ids = encode_token_bytes(tokenizer, text, 1)
        pieces = [
            ids[start : start + 4 * 4096] for start in range(0, len(ids), 4 * 4096)
        ]
        expected += [
            (doc_id, n, n * 4096, len(piece) // 4, zlib.crc32(piece))
            for n, piece in enumerate(pieces)
        ]

    packed_df = packing.query_best_fit_packing(spark, small_dir)
    assert (
        collect_sorted_rows(
            packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
        )
        == expected
    )
    sequence_lengths = assert_contiguous(
        collect_sorted_rows(packed_df, "sequence_id", "offset", "length"), 4096
    )
    assert len(sequence_lengths) <= sum(sequence_lengths) // 4096 + 2


@pytest.mark.parametrize("file", [tokens.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_edge_case_rows_round_trip_through_packing(spark, file):
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    rows = [
        (1, None),
        (2, ""),
        (3, "a " * 63),
        (4, "a " * 64),
        (5, generate_text(5, 5_000)),
        (6, "tie"),
        (7, "tie"),
        (7, "tie"),
    ]
    packed_df = packing.pack_pieces(
        tokens.tokenize_and_split(
            corpus(spark, [*rows, (None, "no id")]), path, capacity=64
        ),
        capacity=64,
    )

    pieces = sorted(
        (
            piece.doc_id,
            piece.piece,
            bytes(sequence.ids[4 * piece.offset : 4 * (piece.offset + piece.length)]),
        )
        for sequence in packing.assemble_sequences(packed_df).collect()
        for piece in sequence.pieces
    )
    tokenizer = Tokenizer.from_file(path)
    assert b"".join(ids for *_, ids in pieces) == b"".join(
        encode_token_bytes(tokenizer, text, 1) for _, text in rows
    )
    assert_contiguous(
        collect_sorted_rows(packed_df, "sequence_id", "offset", "length"), 64
    )


def test_packing_skewed_lengths_is_independent_of_partitioning(spark):
    pieces = spark.range(3_000).selectExpr(
        "id doc_id", "0 piece", "if(id % 3 = 0, 3, 7) length", "1 rank", "2 offset"
    )
    results = [
        collect_sorted_rows(
            packing.pack_pieces(pieces.repartition(partitions), 17),
            "sequence_id",
            "offset",
            "length",
            "doc_id",
        )
        for partitions in (1, 5)
    ]
    assert (
        results[0] == results[1]
        and assert_contiguous([row[:3] for row in results[0]], 17) == [17] * 1_000
    )


def test_handles_empty_input_and_rejects_oversized_piece(spark):
    assert packing.pack_documents(
        corpus(spark, []), tokens.default_tokenizer()
    ).isEmpty()
    with pytest.raises(ValueError, match="from 1 to 8"):
        packing.plan_sequences({9: 1}, 8)
