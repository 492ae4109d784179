"""Batch tokenization, with per-word caching for tokenizers where it produces identical token ids."""

import json
import os
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from forgelens.llm.arrays import binary_array, counts_to_offsets

TOKEN_ID = np.dtype("<u4")

# Normalizers and pre-tokenizers of lowercasing word tokenizers, as serialized in their JSON files. They drop
# whitespace and split letters from other characters, so a word's token ids do not depend on its context.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRETOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

_LATIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_TRAILING_PUNCTUATION = '!"#$%&)*,.:;?]'
_MAX_CACHED_WORDS = 2_000_000
_ENCODE_BATCH_SIZE = 256


class TextEncoder:
    """Encodes full texts as binary-packed token ids, without special tokens."""

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text."""
        ids, counts = self.run(texts.to_pylist())
        return binary_array(ids, counts_to_offsets(counts) * TOKEN_ID.itemsize)

    def run(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each."""
        chunks, counts = [np.zeros(0, TOKEN_ID)], []
        for batch in batched(texts, _ENCODE_BATCH_SIZE):
            ids = [
                encoding.ids
                for encoding in self.tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            chunks.append(np.fromiter(chain.from_iterable(ids), TOKEN_ID))
            counts += map(len, ids)
        return np.concatenate(chunks), np.array(counts, np.int64)


class WordEncoder(TextEncoder):
    """Produces the same ids several times faster for word tokenizers by concatenating cached per-word encodings."""

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        vocabulary = self.tokenizer.get_vocab()
        suffix = self.tokenizer.model.end_of_word_suffix
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text."""
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        stems = pc.ascii_rtrim(words.dictionary, _TRAILING_PUNCTUATION)
        is_latin = pc.match_substring_regex(stems, _LATIN_WORD)
        punct = pc.replace_substring_regex(
            words.dictionary, _LATIN_WORD.removesuffix("$"), "", max_replacements=1
        )
        letters = pc.if_else(is_latin, pc.ascii_lower(stems), "")
        tails = pc.if_else(is_latin, punct, words.dictionary)
        ids = self._look_up(pa.concat_arrays([letters, tails]))
        ids = pc.binary_join_element_wise(ids[: len(letters)], ids[len(letters) :], b"")
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids.take(words.indices)), b""
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        if len(self._words) > _MAX_CACHED_WORDS:
            self._words, self._ids = self._words[:0], self._ids[:0]
        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        uncached = dict_encoded.dictionary[num_cached:]
        is_latin = pc.match_substring_regex(uncached, _LATIN_WORD)
        ids = pa.nulls(len(uncached), pa.binary())
        for mask, encode in (
            (is_latin, self._encode_in_lines),
            (pc.invert(is_latin), super().encode),
        ):
            ids = pc.replace_with_mask(ids, mask, encode(uncached.filter(mask)))
        self._words, self._ids = dict_encoded.dictionary, pa.concat_arrays(
            [self._ids, ids]
        )
        return self._ids.take(dict_encoded.indices[num_cached:])

    def _encode_in_lines(self, words: pa.Array) -> pa.Array:
        """Encode alphabetic words in space-joined batches, then split on each word's single end-of-word token."""
        ids, _ = self.run(
            [
                " ".join(batch)
                for batch in batched(words.to_numpy(zero_copy_only=False), 32)
            ]
        )
        return binary_array(
            ids,
            np.append(0, np.flatnonzero(self._ends_word[ids]) + 1) * TOKEN_ID.itemsize,
        )


def open_encoder(tokenizer_json: str) -> TextEncoder:
    """Create the fastest encoder that supports the given tokenizer definition."""
    config = json.loads(tokenizer_json)
    supports_word_cache = (
        (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_PRETOKENIZERS
        and config["model"].get("end_of_word_suffix")
        and all(
            token["content"].endswith(">") and " " not in token["content"]
            for token in config["added_tokens"]
        )
    )
    return (
        WordEncoder(tokenizer_json)
        if supports_word_cache
        else TextEncoder(tokenizer_json)
    )
