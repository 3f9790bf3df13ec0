"""Word splitting and shingling for batches of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from hourmill.llm.arrays import (
    Ragged,
    flatten,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

SHINGLE_WORDS = 5

_SHINGLE_MULTIPLIER = 0x9E3779B97F4A7C15


def flatten_non_empty(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Flatten lists of strings, dropping empty strings."""
    strings, offsets = flatten(lists)
    non_empty = pc.binary_length(strings).to_numpy() > 0
    return strings.filter(non_empty), lengths_to_offsets(non_empty)[offsets]


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on ASCII whitespace, lowercasing ASCII letters."""
    words, offsets = flatten_non_empty(pc.ascii_split_whitespace(pc.ascii_lower(texts)))
    return words.dictionary_encode(), offsets


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string's bytes."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def fold_shingles(
    values: np.ndarray, offsets: np.ndarray, width: int, factor: int = 1
) -> Ragged:
    """Reduce each sliding window of ``width`` values in a row with ``acc * factor + value``.

    A row shorter than ``width`` produces one result for all its values; an empty row produces none.
    """
    lengths = np.diff(offsets)
    padded = np.insert(values, np.repeat(offsets[1:], width - 1), 0)
    folded = padded[: len(padded) - width + 1].copy()
    for step in range(1, width):
        folded *= factor
        folded += padded[step : step + len(folded)]
    counts = np.maximum(lengths - width + 1, lengths > 0)
    starts = offsets[:-1] + (width - 1) * np.arange(len(lengths))
    return folded[concat_ranges(starts, counts)], lengths_to_offsets(counts)


def shingle_hashes(word_hashes: np.ndarray, offsets: np.ndarray, width: int) -> Ragged:
    """Compute a 64-bit hash of each shingle, in text order."""
    folded, offsets = fold_shingles(word_hashes, offsets, width, _SHINGLE_MULTIPLIER)
    return mix64(folded), offsets
