"""Benchmark contamination detection using SimHash over sliding windows.

For each distinct benchmark item length, a window of that many shingles slides over each document.
Windows whose fingerprint is within a Hamming radius of an item's fingerprint become candidates,
which are then verified using the exact weighted Jaccard similarity of their shingles.

Words are lowercased runs of letters, marks and digits, so matching ignores case, punctuation and
line breaks. Each shingle occurrence is weighted by its character count, because a sequence of short
function words is less informative than a sequence of long words.
"""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hourmill.llm.arrays import (
    Batches,
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    releases_memory,
    row_sums,
    slice_batches,
    unpack_binary,
)
from hourmill.llm.frames import select_id_and_text, prepare_filter_keys, sanitize_text
from hourmill.llm.simhash import HammingSearch, compute_fingerprints
from hourmill.llm.words import (
    SHINGLE_WORDS,
    fold_shingles,
    hash_strings,
    flatten_non_empty,
    shingle_hashes,
    split_words,
)
from hourmill.sources.scratch import scratch_folder

_PUNCTUATION_TO_SPACES = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_MATCHES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "similarity": pa.float64(),
        "distance": pa.int32(),
        "first_word": pa.int64(),
        "n_shingles": pa.int64(),
    }
)


class _Shingles(NamedTuple):
    """Weighted shingles for a batch of texts, in text order."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def bag(self, start: int, end: int) -> dict[int, int]:
        """Return the total weight of each distinct shingle in a window."""
        bag = {}
        window = self.hashes[start:end].tolist(), self.weights[start:end].tolist()
        for shingle, weight in zip(*window, strict=True):
            bag[shingle] = bag.get(shingle, 0) + weight
        return bag


def _normalize_tokens(tokens: pa.Array) -> pa.Array:
    """Case-fold tokens and replace everything except letters, marks and digits with spaces."""
    # Uppercasing first unifies letters with two lowercase forms; ß has no single uppercase form.
    folded = pc.replace_substring(pc.utf8_lower(pc.utf8_upper(tokens)), "ß", "ss")
    has_non_alnum = pc.invert(pc.utf8_is_alnum(folded))
    cleaned = pc.replace_substring_regex(
        folded.filter(has_non_alnum), r"[^\pL\pM\pN]+", " "
    )
    return pc.replace_with_mask(folded, has_non_alnum, cleaned)


def _build_shingles(texts: pa.Array, width: int) -> _Shingles:
    """Build weighted shingles of ``width`` normalized words.

    ASCII is normalized bytewise first, leaving few distinct tokens for the slower Unicode pass.
    """
    content, offsets = unpack_binary(texts)
    cleaned = np.frombuffer(
        content.tobytes().translate(_PUNCTUATION_TO_SPACES), np.uint8
    )
    tokens, token_offsets = split_words(
        pack_binary(cleaned, offsets).view(pa.large_string())
    )
    words, word_offsets = flatten_non_empty(
        pc.ascii_split_whitespace(_normalize_tokens(tokens.dictionary))
    )
    token_ids = tokens.indices.to_numpy()
    n_words = np.diff(word_offsets)[token_ids]
    word_ids = concat_ranges(word_offsets[token_ids], n_words)
    offsets = lengths_to_offsets(n_words)[token_offsets]
    lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
    hashes, _ = shingle_hashes(hash_strings(words)[word_ids], offsets, width)
    return _Shingles(hashes, *fold_shingles(lengths[word_ids], offsets, width))


def _weighted_jaccard(a: dict[int, int], b: dict[int, int]) -> float:
    intersection = sum(min(weight, b.get(shingle, 0)) for shingle, weight in a.items())
    return intersection / (sum(a.values()) + sum(b.values()) - intersection)


class _ItemIndex:
    """Per-task search index over one block of benchmark items."""

    def __init__(
        self, items: _Shingles, fingerprints: np.ndarray, threshold: float, radius: int
    ):
        self._items = items
        self._prints = fingerprints
        self._threshold = threshold
        self._sizes = np.diff(items.offsets)
        self._weights = row_sums(items.weights, items.offsets)
        self._search = HammingSearch(radius)

    def _candidates(self, docs: _Shingles) -> Iterator[tuple]:
        """Yield windows within the Hamming radius of an item, with an upper bound on similarity.

        Only shingles that occur in some item can contribute to the intersection. Windows where
        these carry too little weight cannot pass the exact check, so they are not fingerprinted.
        """
        in_items = pc.is_in(docs.hashes, pa.array(self._items.hashes)).to_numpy(False)
        cum_overlap = lengths_to_offsets(docs.weights * in_items)
        cum_weight = lengths_to_offsets(docs.weights)
        overlap_by_doc = np.diff(cum_overlap[docs.offsets])
        lengths = np.diff(docs.offsets)
        for size in np.unique(self._sizes[self._sizes > 0]):
            items = np.flatnonzero(self._sizes == size)
            rows = np.flatnonzero(
                overlap_by_doc / self._weights[items].min() >= self._threshold
            )
            n_windows = np.maximum(lengths[rows] - size + 1, 1)
            starts = concat_ranges(docs.offsets[rows], n_windows)
            rows = np.repeat(rows, n_windows)
            ends = np.minimum(starts + size, docs.offsets[rows + 1])
            upper_bounds = (cum_overlap[ends] - cum_overlap[starts]) / (
                cum_weight[ends] - cum_weight[starts]
            )
            viable = np.flatnonzero(upper_bounds >= self._threshold)
            if not len(viable):
                continue
            fingerprints = compute_fingerprints(
                docs.hashes, docs.weights, starts[viable], ends[viable]
            )
            for window, item, distance in self._search.pairs(
                fingerprints, self._prints[items]
            ):
                idx = viable[window]
                yield rows[idx], items[item], starts[idx], ends[
                    idx
                ], distance, upper_bounds[idx]

    def best_windows(self, docs: _Shingles) -> dict[tuple[int, int], dict]:
        """Return the best matching window per (document index, item index), the first on ties."""
        best = {}
        for row, item, start, end, distance, upper_bound in self._candidates(docs):
            best_similarity = (
                best[row, item]["similarity"] if (row, item) in best else 0
            )
            if upper_bound <= best_similarity:
                continue
            item_bag = self._items.bag(*self._items.offsets[item : item + 2])
            similarity = _weighted_jaccard(docs.bag(start, end), item_bag)
            if similarity >= self._threshold and similarity > best_similarity:
                span = {
                    "first_word": start - docs.offsets[row],
                    "n_shingles": end - start,
                }
                best[row, item] = {
                    "similarity": similarity,
                    "distance": distance,
                } | span
        return best


def _iter_item_blocks(
    benchmark: DataFrame, block_chars: int
) -> Iterator[list[tuple[int, str]]]:
    items = benchmark.select(
        F.col("item_id").cast("long"), sanitize_text().alias("text")
    )
    block, n_chars = [], 0
    for item_id, text in items.where("text <> ''").toLocalIterator():
        block.append((item_id, text))
        n_chars += len(text)
        if n_chars >= block_chars:
            yield block
            block, n_chars = [], 0
    if block:
        yield block


def _search_block(
    docs: DataFrame, block: Broadcast, threshold: float, radius: int, width: int
) -> DataFrame:
    @releases_memory
    def search_partition(batches: Batches) -> Batches:
        item_ids, items, fingerprints = block.value
        index = _ItemIndex(_Shingles(*items), fingerprints, threshold, radius)
        for batch in slice_batches(batches):
            doc_ids = batch["doc_id"].to_pylist()
            best_windows = index.best_windows(_build_shingles(batch["text"], width))
            matches = [
                {"doc_id": doc_ids[row], "item_id": item_ids[item]} | window
                for (row, item), window in best_windows.items()
            ]
            yield pa.RecordBatch.from_pylist(matches, _MATCHES_SCHEMA)

    return docs.mapInArrow(search_partition, from_arrow_schema(_MATCHES_SCHEMA))


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.75,
    radius: int = 19,
    shingle_words: int = SHINGLE_WORDS,
    block_chars: int = 16_000_000,
) -> DataFrame:
    """Return one row per document and matching ``benchmark`` item (``item_id``, ``text``).

    Each row describes the most similar window (the first on ties): its ``similarity``, the Hamming
    ``distance`` between the fingerprints, ``first_word`` and ``n_shingles``. Every window within
    ``radius`` is considered. An exact copy has distance 0, and the default radius gives about 99%
    recall for windows exactly at the default threshold.

    Items are broadcast in blocks of about ``block_chars`` characters, with one pass over the
    documents per block. No text is shuffled.

    A document shorter than an item is treated as a single window. An item with fewer words than a
    shingle only matches a document consisting of exactly those words. Null, empty and wordless
    texts never match. Null ids are passed through, and matches from duplicate rows are deduplicated.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    spark = docs.sparkSession
    matches_path = scratch_folder(spark, "benchmark_matches").path
    for block in _iter_item_blocks(benchmark, block_chars):
        item_ids, texts = zip(*block, strict=True)
        items = _build_shingles(pa.array(texts), shingle_words)
        fingerprints = compute_fingerprints(
            items.hashes, items.weights, items.offsets[:-1], items.offsets[1:]
        )
        broadcast_block = spark.sparkContext.broadcast(
            (item_ids, tuple(items), fingerprints)
        )
        matches = _search_block(
            select_id_and_text(docs), broadcast_block, threshold, radius, shingle_words
        )
        matches.write.mode("append").parquet(matches_path)
        broadcast_block.unpersist()
    return (
        spark.read.schema(from_arrow_schema(_MATCHES_SCHEMA))
        .parquet(matches_path)
        .distinct()
    )


def drop_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Drop documents that have a benchmark match or a null ``doc_id``, preserving all columns."""
    contaminated_ids = prepare_filter_keys(matches.select("doc_id"))
    clean_docs = docs.join(
        contaminated_ids, docs["doc_id"] == contaminated_ids["doc_id"], "left_anti"
    )
    return clean_docs.where(F.col("doc_id").isNotNull())
