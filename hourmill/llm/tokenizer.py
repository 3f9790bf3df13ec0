"""Batched byte-level BPE tokenization inside Spark tasks, using the ``tokenizers`` library.

The tokenizer pre-tokenizes text with a fixed pattern before applying merges. The pattern always
starts a new match at a space or line feed followed by non-whitespace, and at punctuation that
follows a letter. This module calls those positions anchors. Splitting a text at anchors does not
change its token ids, so the library only has to encode each distinct word once.
"""

import json
import os
import string
from collections.abc import Iterable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from hourmill.llm.arrays import (
    Batches,
    Ragged,
    flatten,
    lengths_to_offsets,
    pack_binary,
    slice_batches,
    unpack_binary,
)
from hourmill.llm.frames import select_id_and_text

DEFAULT_FILE = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<i4")

# Bytes that map to themselves in a byte-level vocabulary; the rest map to U+0100 onwards.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# UTF-8 lead bytes of all whitespace characters.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
_MAX_CACHE_BYTES = 32 << 20
_BLOCK_BYTES = 256 << 10
_WORDS_PER_CALL = 2_000


def _build_byte_mask(byte_values: Iterable[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


def _is_plain_byte_bpe(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type")
        == (definition["decoder"] or {}).get("type")
        == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type", "BPE") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(
            set(" \n") & set(token["content"]) or token["lstrip"] or token["rstrip"]
            for token in definition["added_tokens"]
        )
    )


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a tokenizer file, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
    text = Path(path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_FILE).read_text(
        "utf-8"
    )
    if not _is_plain_byte_bpe(json.loads(text)):
        raise ValueError(
            "only byte-level BPE that leaves the text unchanged is supported"
        )
    return spark.sparkContext.broadcast({"definition": text})


def unpack_token_ids(column: pa.Array) -> Ragged:
    """Extract non-null token ids and row offsets from integer lists or packed binary values."""
    if pa.types.is_list(column.type):
        ids, offsets = flatten(column)
        return (
            ids.drop_null().to_numpy(),
            lengths_to_offsets(ids.is_valid().to_numpy(False))[offsets],
        )
    return unpack_binary(column, ID_TYPE)


class BatchTokenizer:
    """Encodes and decodes batches of byte rows, matching the library's output for each row."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._library = tokenizers.Tokenizer.from_str(definition)
        self._library.no_truncation()
        self._library.no_padding()
        self._forget()

        remapped_bytes = [byte for byte in range(256) if byte not in _VISIBLE_BYTES]
        unicode_to_byte = {
            0x100 + rank: byte for rank, byte in enumerate(remapped_bytes)
        }
        added = {
            i: t.content.encode()
            for i, t in self._library.get_added_tokens_decoder().items()
        }
        id_to_bytes = added | {
            token_id: token.translate(unicode_to_byte).encode("latin-1")
            for token, token_id in self._library.get_vocab().items()
            if token_id not in added
        }
        tokens = [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
        ]
        self._tokens = pa.array(tokens, pa.large_binary())
        self._token_sizes = np.array([len(token) for token in tokens], np.int32)
        self._opens_word = ~_build_byte_mask(
            [*_WHITESPACE_LEAD_BYTES, *(token[0] for token in added.values())]
        )
        self._is_letter = _build_byte_mask(string.ascii_letters.encode())
        self._is_sign = _build_byte_mask(
            set(string.punctuation.encode()).difference(*added.values())
        )

    def anchors(self, content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the sorted offsets where the text can be safely split, including row boundaries."""
        is_anchor = np.zeros(len(content) + 1, bool)
        spaces = np.flatnonzero(
            (content[:-1] == ord(" ")) | (content[:-1] == ord("\n"))
        )
        is_anchor[spaces] = self._opens_word[content[spaces + 1]]
        # The lookahead from a row's last byte must not cross into the next row.
        is_anchor[offsets - 1] = False
        before_punctuation = np.flatnonzero(self._is_sign[content[1:]])
        is_anchor[before_punctuation + 1] = self._is_letter[content[before_punctuation]]
        is_anchor[offsets] = True
        return np.flatnonzero(is_anchor)

    def byte_offsets(self, ids: np.ndarray) -> np.ndarray:
        """Return each token's start offset in the decoded bytes, followed by the end offset."""
        return lengths_to_offsets(self._token_sizes[ids])

    def _forget(self) -> None:
        self._known_words = self._known_ids = pa.chunked_array([[]], pa.large_binary())

    def _remember(self, words: pa.Array, ids: pa.Array) -> None:
        """Cache words by appending a chunk or extending the last, to avoid copying the cache."""
        word_chunks = self._known_words.chunks
        id_chunks = self._known_ids.chunks
        if word_chunks[-1].nbytes < _BLOCK_BYTES:
            words = pa.concat_arrays([word_chunks.pop(), words])
            ids = pa.concat_arrays([id_chunks.pop(), ids])
        self._known_words = pa.chunked_array([*word_chunks, words])
        self._known_ids = pa.chunked_array([*id_chunks, ids])

    def _ask_library(self, words: pa.Array) -> pa.Array:
        """Encode words with the library. For speed, words that meet at an anchor form one text."""
        content, offsets = unpack_binary(words)
        splits = offsets[[0, -1]]
        while len(
            unsafe := np.setdiff1d(
                offsets, self.anchors(content, splits), assume_unique=True
            )
        ):
            splits = np.union1d(splits, unsafe)
        texts = (
            pack_binary(content, splits)
            .view(pa.large_string())
            .to_numpy(False)
            .tolist()
        )
        encodings = self._library.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), ID_TYPE
        )
        return pack_binary(ids, np.searchsorted(self.byte_offsets(ids), offsets))

    def _packed_ids(self, unique_words: pa.Array) -> pa.Array:
        """Return each word's packed ids, caching them in Arrow arrays for low memory overhead."""
        if self._known_words.nbytes + self._known_ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        input_idx = pc.index_in(self._known_words, unique_words)
        cached_ids = self._known_ids.filter(input_idx.is_valid())
        result_idx = np.full(len(unique_words), -1)
        result_idx[input_idx.drop_null().to_numpy()] = np.arange(len(cached_ids))
        new_words = unique_words.filter(result_idx < 0)
        new_ids = pa.array([], pa.large_binary())
        if len(new_words):
            result_idx[result_idx < 0] = len(cached_ids) + np.arange(len(new_words))
            batches = (
                new_words.slice(i, _WORDS_PER_CALL)
                for i in range(0, len(new_words), _WORDS_PER_CALL)
            )
            new_ids = pa.concat_arrays(list(map(self._ask_library, batches)))
            self._remember(new_words, new_ids)
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(result_idx)

    def encode(self, content: np.ndarray, offsets: np.ndarray) -> Ragged:
        """Encode each UTF-8 row to token ids, without adding special tokens."""
        anchors = self.anchors(content, offsets)
        words = pack_binary(content, anchors).dictionary_encode()
        ids, word_offsets = unpack_binary(
            self._packed_ids(words.dictionary).take(words.indices), ID_TYPE
        )
        return ids, word_offsets[np.searchsorted(anchors, offsets)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each row of ids. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        content, token_offsets = unpack_binary(self._tokens.take(valid_ids))
        rows = pack_binary(content, token_offsets[offsets]).to_numpy(False)
        return pa.array([row.decode(errors="replace") for row in rows], pa.string())


def get_worker_tokenizer(broadcast: Broadcast) -> BatchTokenizer:
    """Return this worker's tokenizer for a broadcast created by ``broadcast_tokenizer``.

    The instance is stored in the broadcast value, so the worker's later tasks reuse its word cache.
    """
    if "loaded" not in broadcast.value:
        broadcast.value["loaded"] = BatchTokenizer(broadcast.value["definition"])
    return broadcast.value["loaded"]


def encode_packed_token_ids(
    docs: DataFrame, end_id: int, tokenizer_path: str | None = None
) -> DataFrame:
    """Tokenize each row's full text and append ``end_id``, returning ``doc_id`` and ``token_ids``.

    The ids are packed into one binary value of little-endian 32-bit integers, which Spark transfers
    much faster than an array. Null text is treated as empty.
    """
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def encode_batches(batches: Batches) -> Batches:
        tokenizer = get_worker_tokenizer(definition)
        for batch in slice_batches(batches):
            ids, offsets = tokenizer.encode(*unpack_binary(batch["text"]))
            packed = pack_binary(
                np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "token_ids": packed.cast(pa.binary())}
            )

    return select_id_and_text(docs).mapInArrow(
        encode_batches, "doc_id long, token_ids binary"
    )
