"""Tokenize documents and split the token ids into pieces that fit in a training sequence."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from forgelens.llm.arrays import (
    Batches,
    binary_array,
    counts_to_offsets,
    owners,
    concat_ranges,
    split_batches,
    utf8_bytes,
)
from forgelens.llm.corpus import select_id_and_text
from forgelens.llm.encoder import TOKEN_ID, open_encoder

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SEQUENCE_TOKENS = 4096

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def default_tokenizer() -> str:
    """Return the path of the default tokenizer in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    eod_token_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize each document, append ``eod_token_id``, and split it into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, the 0-based ``piece`` index, the piece's ``start`` and ``length`` in tokens, and its ``ids`` as
    little-endian uint32 values. Null or empty text produces only the end-of-document token, duplicate rows produce
    duplicate pieces, and rows with a null id are dropped. The tokenizer file is read only on the driver.
    """
    tokenizer_json_bc = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    eod_bytes = np.array([eod_token_id], TOKEN_ID).tobytes()

    def tokenize_batches(batches: Batches) -> Batches:
        encoder = None
        for batch in split_batches(batches, max_bytes=4 * 2**20):
            encoder = encoder or open_encoder(tokenizer_json_bc.value)
            content, offsets = utf8_bytes(
                pc.binary_join_element_wise(
                    encoder.encode(batch["text"]), eod_bytes, b""
                )
            )
            token_counts = np.diff(offsets) // TOKEN_ID.itemsize
            piece_counts = -(-token_counts // capacity)
            doc_indices = owners(piece_counts)
            piece_indices = concat_ranges(0, piece_counts)
            lengths = np.minimum(
                token_counts[doc_indices] - piece_indices * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": lengths,
                    "ids": binary_array(
                        content, counts_to_offsets(lengths) * TOKEN_ID.itemsize
                    ),
                }
            )

    return select_id_and_text(docs).mapInArrow(tokenize_batches, _PIECES_SCHEMA)
