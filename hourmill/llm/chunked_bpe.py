"""BPE encoding and decoding, with a cache of encoded content-defined chunks.

A rolling hash splits texts into chunks, so a passage is split the same way at any position. Chunks
shared across documents are encoded once. Concatenating the chunks' token ids gives a draft that may
be wrong near chunk boundaries, so expanding windows around them are re-encoded until the new ids
match the draft at both ends. The result is identical to encoding each text in full.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmill.llm.arrays import (
    SLICE_BYTES,
    Batches,
    Ragged,
    to_list_array,
    mix64,
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    releases_memory,
    slice_batches,
    unpack_binary,
)
from hourmill.llm.frames import select_top_within_budget, select_id_and_text
from hourmill.llm.tokenizer import (
    ID_TYPE,
    BatchTokenizer,
    unpack_token_ids,
    broadcast_tokenizer,
    get_worker_tokenizer,
)
from hourmill.llm.words import hash_strings
from hourmill.sources.scratch import materialize, scratch_folder

HASH_WINDOW = 32

_GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)
_ENCODED_SCHEMA = "doc_id long, token_ids array<int>"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, text string"


def compute_chunk_offsets(
    content: np.ndarray, offsets: np.ndarray, chunk_bytes: int
) -> np.ndarray:
    """Use a gear hash to find chunk offsets about ``chunk_bytes`` apart, between UTF-8 characters.

    Each boundary depends only on the bytes just before it, and is at least ``HASH_WINDOW`` bytes
    after the previous boundary and the start of its row.
    """
    hashes, span = _GEAR_TABLE[content], 1
    while span < HASH_WINDOW:
        hashes[span:] += hashes[:-span] << span
        span *= 2
    boundaries = np.flatnonzero(hashes[:-1] < (1 << 32) // chunk_bytes) + 1
    offset_in_row = (
        boundaries - offsets[np.searchsorted(offsets, boundaries, "right") - 1]
    )
    boundaries = boundaries[
        (offset_in_row >= HASH_WINDOW) & (content[boundaries] & 0xC0 != 0x80)
    ]
    return np.union1d(
        offsets, boundaries[np.diff(boundaries, prepend=0) >= HASH_WINDOW]
    )


def _split_into_chunks(texts: pa.Array, chunk_bytes: int) -> pa.Array:
    content, offsets = unpack_binary(texts)
    return pack_binary(content, compute_chunk_offsets(content, offsets, chunk_bytes))


def _select_shared_chunk_hashes(
    docs: DataFrame, chunk_bytes: int, table_bytes: int
) -> np.ndarray:
    """Count chunks across the corpus and return hashes of the repeated ones most worth caching."""

    @releases_memory
    def hash_chunks(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            chunks = _split_into_chunks(batch["text"], chunk_bytes)
            hashes = hash_strings(chunks).view(np.int64)
            yield pa.record_batch({"hash": hashes, "size": pc.binary_length(chunks)})

    counts = (
        docs.mapInArrow(hash_chunks, "hash long, size long")
        .groupBy("hash", "size")
        .count()
    )
    with scratch_folder(docs.sparkSession, "chunks") as folder:
        repeated = materialize(counts.filter("count > 1"), folder)
        bytes_saved = (F.col("count") - 1) * F.col("size")
        selected = select_top_within_budget(
            repeated, bytes_saved, F.col("size"), table_bytes
        )
        return selected.select("hash").toArrow()["hash"].to_numpy().view(np.uint64)


def _encode_shared_chunks(
    docs: DataFrame, tokenizer_bc: Broadcast, chunk_bytes: int, table_bytes: int
) -> dict[bytes, bytes]:
    """Map each selected chunk to its packed token ids, encoding it once across the cluster."""
    hashes_bc = docs.sparkSession.sparkContext.broadcast(
        _select_shared_chunk_hashes(docs, chunk_bytes, table_bytes)
    )

    @releases_memory
    def select_chunks(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            chunks = pc.unique(_split_into_chunks(batch["text"], chunk_bytes))
            selected = chunks.filter(
                pc.is_in(hash_strings(chunks), pa.array(hashes_bc.value))
            )
            yield pa.record_batch({"chunk": selected.cast(pa.binary())})

    @releases_memory
    def encode(batches: Batches) -> Batches:
        tokenizer = get_worker_tokenizer(tokenizer_bc)
        for batch in slice_batches(batches, "chunk"):
            ids = pack_binary(*tokenizer.encode(*unpack_binary(batch["chunk"])))
            yield batch.append_column("ids", ids.cast(pa.binary()))

    n_partitions = table_bytes // SLICE_BYTES + 1
    chunks = (
        docs.mapInArrow(select_chunks, "chunk binary").distinct().coalesce(n_partitions)
    )
    table = chunks.mapInArrow(encode, "chunk binary, ids binary").toArrow()
    return dict(zip(table["chunk"].to_numpy(), table["ids"].to_numpy(), strict=True))


def _encode_chunks(
    tokenizer: BatchTokenizer, cache: dict[bytes, bytes], chunks: pa.Array
) -> np.ndarray:
    """Return the chunks' concatenated token ids. Cache misses are encoded once per batch."""
    chunk_list = chunks.to_numpy(False).tolist()
    misses = [chunk for chunk in dict.fromkeys(chunk_list) if chunk not in cache]
    ids = pack_binary(
        *tokenizer.encode(*unpack_binary(pa.array(misses, pa.large_binary())))
    )
    batch_cache = dict(zip(misses, ids.to_numpy(False), strict=True))
    return np.frombuffer(
        b"".join(batch_cache.get(chunk) or cache[chunk] for chunk in chunk_list),
        ID_TYPE,
    )


def _find_boundary_windows(
    boundaries: np.ndarray, anchors: np.ndarray, offsets: np.ndarray, radius: int
) -> Ragged:
    """Return windows spanning ``radius`` anchors on either side of each boundary, merging overlaps."""
    row = np.searchsorted(offsets, boundaries, "right") - 1
    left_anchors = anchors.take(
        np.searchsorted(anchors, boundaries, "left") - radius, mode="clip"
    )
    right_anchors = anchors.take(
        np.searchsorted(anchors, boundaries, "right") + radius - 1, mode="clip"
    )
    starts = np.maximum(left_anchors, offsets[row])
    ends = np.minimum(right_anchors, offsets[row + 1])
    is_disjoint = starts[1:] >= ends[:-1]
    return starts[np.append(True, is_disjoint)], ends[np.append(is_disjoint, True)]


def _repair_chunk_boundaries(
    tokenizer: BatchTokenizer,
    texts: Ragged,
    boundaries: np.ndarray,
    draft_ids: np.ndarray,
) -> np.ndarray:
    """Re-encode a window around each boundary, widening it until both ends match ``draft_ids``.

    Windows end at anchors, beyond which a boundary has no effect, so a match is not coincidental.
    No match is required on a side where the window has reached the start or end of its text.
    """
    content, offsets = texts
    anchors = tokenizer.anchors(content, offsets)
    draft_offsets = tokenizer.byte_offsets(draft_ids)
    radius = 2
    while True:
        starts, ends = _find_boundary_windows(boundaries, anchors, offsets, radius)
        sizes = ends - starts
        new_ids, new_offsets = tokenizer.encode(
            content[concat_ranges(starts, sizes)], lengths_to_offsets(sizes)
        )
        token_starts, token_ends = np.searchsorted(draft_offsets, [starts, ends])
        start_matches = (
            new_ids[new_offsets[:-1]] == draft_ids[token_starts]
        ) | np.isin(starts, offsets)
        end_matches = (
            new_ids[new_offsets[1:] - 1] == draft_ids[token_ends - 1]
        ) | np.isin(ends, offsets)
        if start_matches.all() and end_matches.all():
            break
        radius *= 2
    unchanged_ids = np.delete(
        draft_ids, concat_ranges(token_starts, token_ends - token_starts)
    )
    insert_positions = token_starts - lengths_to_offsets(token_ends - token_starts)[:-1]
    return np.insert(
        unchanged_ids, np.repeat(insert_positions, np.diff(new_offsets)), new_ids
    )


def encode_texts(
    tokenizer: BatchTokenizer,
    cache: dict[bytes, bytes],
    texts: pa.Array,
    chunk_bytes: int,
) -> pa.ListArray:
    """Encode a batch of texts, reusing the packed token ids of chunks in ``cache``."""
    content, offsets = unpack_binary(texts)
    chunk_offsets = compute_chunk_offsets(content, offsets, chunk_bytes)
    ids = _encode_chunks(tokenizer, cache, pack_binary(content, chunk_offsets))
    boundaries = np.setdiff1d(chunk_offsets, offsets)
    if len(boundaries):
        ids = _repair_chunk_boundaries(tokenizer, (content, offsets), boundaries, ids)
    return to_list_array(ids, np.searchsorted(tokenizer.byte_offsets(ids), offsets))


def _with_decoded_text(
    tokenizer: BatchTokenizer, encoded: pa.RecordBatch
) -> pa.RecordBatch:
    return encoded.append_column(
        "text", tokenizer.decode(*unpack_token_ids(encoded["token_ids"]))
    )


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    chunk_bytes: int = 256,
    table_bytes: int = 16 << 20,
    with_text: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for each row's full text, without adding special tokens.

    Chunks are counted across the corpus. The repeated chunks that save the most work, up to
    ``table_bytes`` of text, are encoded once and broadcast; the rest are encoded per batch.
    Documents are never shuffled, and neither ``chunk_bytes`` nor ``table_bytes`` affects the ids.

    ``with_text`` adds the same ``text`` column as ``decode_documents``, in the same Python worker.

    Null or empty text yields an empty array. Null and duplicate ``doc_id`` values are passed through.
    """
    spark = docs.sparkSession
    docs = select_id_and_text(docs)
    tokenizer_bc = broadcast_tokenizer(spark, tokenizer_path)
    cache_bc = spark.sparkContext.broadcast(
        _encode_shared_chunks(docs, tokenizer_bc, chunk_bytes, table_bytes)
    )

    @releases_memory
    def encode(batches: Batches) -> Batches:
        tokenizer = get_worker_tokenizer(tokenizer_bc)
        for batch in slice_batches(batches):
            ids = encode_texts(tokenizer, cache_bc.value, batch["text"], chunk_bytes)
            encoded = pa.record_batch({"doc_id": batch["doc_id"], "token_ids": ids})
            yield _with_decoded_text(tokenizer, encoded) if with_text else encoded

    return docs.mapInArrow(encode, _DECODED_SCHEMA if with_text else _ENCODED_SCHEMA)


def decode_documents(
    encoded: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and the decoded ``text``, including special tokens.

    A null array decodes to an empty string. Null and out-of-vocabulary ids are skipped, and
    invalid UTF-8 bytes are replaced with U+FFFD.
    """
    tokenizer_bc = broadcast_tokenizer(encoded.sparkSession, tokenizer_path)

    def decode(batches: Batches) -> Batches:
        tokenizer = get_worker_tokenizer(tokenizer_bc)
        for batch in batches:
            yield _with_decoded_text(tokenizer, batch)

    typed_df = encoded.select(
        F.col("doc_id").cast("long"), F.col("token_ids").cast("array<int>")
    )
    return typed_df.mapInArrow(decode, _DECODED_SCHEMA)
