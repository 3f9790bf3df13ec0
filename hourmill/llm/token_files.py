"""Read and write token ids as Huffman-coded binary files, sorted by ascending ``doc_id``.

All files share one canonical code, built from corpus-wide token counts. A file consists of a header
followed by frames, with all numbers in little-endian order:

header
    ``HMTOKEN1``, ids per block (uint32), number of code lengths (uint32), one length byte per id.
frame
    Number of documents (uint32), of blocks (uint32) and of encoded bytes (uint64), and the CRC-32
    of the frame body (uint32). The body holds, as int64, each document's id, each document's token
    count and each block's bit offset, followed by the encoded bytes.

Every document starts a new block, and a block can be decoded from its bit offset alone. The Parquet
table ``manifest`` in the same folder lists the files in order. It is committed last, and each task
attempt writes to a unique file name, so orphaned files from a lost executor are never read.
"""

import math
import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourmill.llm.arrays import (
    Batches,
    to_list_array,
    flatten,
    lengths_to_offsets,
    pack_binary,
    slice_batches,
    split_rows,
    unpack_binary,
)
from hourmill.llm.huffman import HuffmanCode, compute_code_lengths
from hourmill.llm.tokenizer import ID_TYPE, unpack_token_ids
from hourmill.session import parallelism
from hourmill.sources import filesystem
from hourmill.sources.scratch import materialize, scratch_folder
from hourmill.sources.task_files import resolve_filesystem

MAGIC = b"HMTOKEN1"
MAX_ID = (1 << 22) - 1

_HEADER_FORMAT = "<8sII"
_FRAME_HEADER_FORMAT = "<IIQI"
_NO_ID, _LAST_ID = -(1 << 63), (1 << 63) - 1
_MANIFEST_SCHEMA = "number long, file string, first_doc_id long, last_doc_id long, n_docs long, n_tokens long"


def _count_ids(tokens: DataFrame) -> np.ndarray:
    def count_batches(batches: Batches) -> Batches:
        for batch in batches:
            ids, _ = unpack_token_ids(batch["token_ids"])
            if ids.min(initial=0) < 0 or ids.max(initial=0) > MAX_ID:
                raise ValueError(f"token ids must be from 0 to {MAX_ID}")
            counts = np.bincount(ids)
            yield pa.record_batch(
                {"id": np.flatnonzero(counts), "n": counts[counts > 0]}
            )

    partial_counts = tokens.select("token_ids").mapInArrow(
        count_batches, "id long, n long"
    )
    ids, totals = (
        c.to_numpy() for c in partial_counts.groupBy("id").sum("n").toArrow().columns
    )
    counts = np.zeros(ids.max(initial=0) + 1, np.int64)
    counts[ids] = totals
    return counts


def _compute_file_bounds(tokens: DataFrame, n_files: int) -> np.ndarray:
    """Return the minimum ``doc_id`` of every file except the first, reading only that column."""
    partitioned = tokens.select("doc_id").repartitionByRange(n_files, "doc_id")
    lower_bounds = partitioned.groupBy(F.spark_partition_id()).agg(
        F.min("doc_id").alias("doc_id")
    )
    return np.sort(lower_bounds.toArrow()["doc_id"].to_numpy())[1:]


def _encode(tokens: DataFrame, plan: Broadcast, block_tokens: int) -> DataFrame:
    """Encode each document map-side, so that sorting shuffles only compressed bytes."""

    def encode_batches(batches: Batches) -> Batches:
        code_lengths, bounds = plan.value
        code = HuffmanCode(code_lengths)
        for batch in batches:
            ids, offsets = unpack_token_ids(batch["token_ids"])
            content, byte_offsets, bit_offsets = code.encode(ids, offsets)
            blocks, n_blocks = split_rows(offsets, block_tokens)
            checkpoints = bit_offsets[blocks[:-1]] - np.repeat(
                8 * byte_offsets[:-1], n_blocks
            )
            file_numbers = np.searchsorted(bounds, batch["doc_id"].to_numpy(), "right")
            columns = {
                "number": file_numbers.astype(np.int32),
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "checkpoints": to_list_array(checkpoints, lengths_to_offsets(n_blocks)),
                "coded": pack_binary(content, byte_offsets).cast(pa.binary()),
            }
            yield pa.record_batch(columns)

    schema = (
        "number int, doc_id long, n_tokens long, checkpoints array<long>, coded binary"
    )
    return tokens.mapInArrow(encode_batches, schema)


def _write_frame(stream: BinaryIO, batch: pa.RecordBatch) -> None:
    content, byte_offsets = unpack_binary(batch["coded"])
    doc_checkpoints, block_offsets = flatten(batch["checkpoints"])
    checkpoints = doc_checkpoints.to_numpy() + np.repeat(
        8 * byte_offsets[:-1], np.diff(block_offsets)
    )
    index = np.concatenate(
        [batch["doc_id"], batch["n_tokens"], checkpoints], dtype="<i8"
    )
    body = index.tobytes() + content.tobytes()
    sizes = len(batch), len(checkpoints), len(content)
    stream.write(struct.pack(_FRAME_HEADER_FORMAT, *sizes, zlib.crc32(body)) + body)


def _write_file(batches: Batches, folder: str, header: bytes) -> Batches:
    frames = iter(slice_batches(batches, "coded", 1 << 20))
    if (first_frame := next(frames, None)) is None:
        return
    partition_id = TaskContext.get().partitionId()
    file_name = f"tokens-{partition_id:06d}-{uuid.uuid4().hex}.bin"
    fs, path = resolve_filesystem(f"{folder}/{file_name}")
    n_docs = n_tokens = 0
    with fs.open_output_stream(path) as stream:
        stream.write(header)
        for frame in chain([first_frame], frames):
            _write_frame(stream, frame)
            n_docs += len(frame)
            n_tokens += int(frame["n_tokens"].to_numpy().sum())
    entry = {
        "number": partition_id,
        "file": file_name,
        "first_doc_id": first_frame["doc_id"][0].as_py(),
        "last_doc_id": frame["doc_id"][-1].as_py(),
        "n_docs": n_docs,
        "n_tokens": n_tokens,
    }
    yield pa.RecordBatch.from_pylist([entry])


def write_token_files(
    tokens: DataFrame,
    folder: str,
    max_bits: int = 20,
    block_tokens: int = 256,
    tokens_per_file: int = 1 << 27,
) -> None:
    """Write each row's ``token_ids`` (an array or packed 32-bit integers) to files in ``folder``.

    ``max_bits`` limits the code length, which bounds the size of the decoding table. Files hold
    about ``tokens_per_file`` ids, or fewer if needed to use all cores. Raises ``FileExistsError``
    if the folder already has a manifest.

    Null ``token_ids`` are treated as empty. Rows with a null ``doc_id`` sort first, and rows with
    a duplicate ``doc_id`` are all written, ordered by their encoded bytes.
    """
    spark = tokens.sparkSession
    folder = filesystem.qualify_path(spark, folder)
    if filesystem.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    filesystem.make_folder(spark, folder)
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id")

    with scratch_folder(spark, "token_ids") as scratch:
        tokens = materialize(tokens.select(doc_id, "token_ids"), scratch)
        counts = _count_ids(tokens)
        code_lengths = compute_code_lengths(counts, max_bits)
        n_files = max(math.ceil(counts.sum() / tokens_per_file), parallelism(spark))
        bounds = _compute_file_bounds(tokens, n_files)
        header = (
            struct.pack(_HEADER_FORMAT, MAGIC, block_tokens, len(code_lengths))
            + code_lengths.tobytes()
        )
        manifest = (
            _encode(
                tokens,
                spark.sparkContext.broadcast((code_lengths, bounds)),
                block_tokens,
            )
            .repartitionById(len(bounds) + 1, "number")
            .sortWithinPartitions("doc_id", "coded", "n_tokens")
            .mapInArrow(
                lambda batches: _write_file(batches, folder, header), _MANIFEST_SCHEMA
            )
        )
        # An unpartitioned window is safe here: there is only one row per file.
        start = F.sum("n_tokens").over(Window.orderBy("number")) - F.col("n_tokens")
        manifest.withColumn("start", start).write.parquet(f"{folder}/manifest")


def _read_exactly(stream: BinaryIO, size: int) -> bytes:
    if len(content := stream.read(size)) < size:
        raise OSError("a token file is cut short")
    return content


def _read_struct(stream: BinaryIO, fmt: str) -> tuple:
    return struct.unpack(fmt, _read_exactly(stream, struct.calcsize(fmt)))


def _read_frames(stream: BinaryIO, remaining_docs: int) -> Iterator[list[np.ndarray]]:
    while remaining_docs:
        n_docs, n_blocks, n_bytes, checksum = _read_struct(stream, _FRAME_HEADER_FORMAT)
        index_length = 2 * n_docs + n_blocks
        body = _read_exactly(stream, 8 * index_length + n_bytes)
        if zlib.crc32(body) != checksum:
            raise OSError("a token file is damaged")
        index = np.frombuffer(body, "<i8", index_length)
        yield [
            *np.split(index, [n_docs, 2 * n_docs]),
            np.frombuffer(body, "u1")[index.nbytes :],
        ]
        remaining_docs -= n_docs


def _read_file(folder: str, entry: dict, first: int, last: int) -> Batches:
    fs, path = resolve_filesystem(f"{folder}/{entry['file']}")
    with fs.open_input_stream(path) as stream:
        magic, block_tokens, n_lengths = _read_struct(stream, _HEADER_FORMAT)
        if magic != MAGIC:
            raise OSError(f"{path} is not a token file")
        code = HuffmanCode(np.frombuffer(_read_exactly(stream, n_lengths), np.uint8))
        start = entry["start"]
        for doc_ids, n_tokens, checkpoints, content in _read_frames(
            stream, entry["n_docs"]
        ):
            offsets = lengths_to_offsets(n_tokens)
            blocks, n_blocks = split_rows(offsets, block_tokens)
            doc_mask = (first <= doc_ids) & (doc_ids <= last)
            block_mask = np.repeat(doc_mask, n_blocks)
            ids = code.decode(
                content, checkpoints[block_mask], np.diff(blocks)[block_mask]
            )
            packed = pack_binary(
                ids.astype(ID_TYPE, copy=False), lengths_to_offsets(n_tokens[doc_mask])
            )
            columns = {
                "doc_id": pa.array(doc_ids[doc_mask], mask=doc_ids[doc_mask] == _NO_ID),
                "start": start + offsets[:-1][doc_mask],
                "n_tokens": n_tokens[doc_mask],
                "token_ids": packed.cast(pa.binary()),
            }
            yield pa.record_batch(columns)
            start += offsets[-1]


def read_token_files(
    spark: SparkSession,
    folder: str,
    first_doc_id: int = _NO_ID,
    last_doc_id: int = _LAST_ID,
) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and packed ``token_ids`` from ``folder``.

    ``start`` is the total token count of all preceding documents. If ``doc_id`` bounds are given,
    only the matching files and blocks are decoded. A truncated or corrupt file fails the read.
    """
    folder = filesystem.qualify_path(spark, folder)
    manifest = spark.read.schema(f"{_MANIFEST_SCHEMA}, start long").parquet(
        f"{folder}/manifest"
    )
    files = manifest.filter(
        (F.col("last_doc_id") >= first_doc_id) & (F.col("first_doc_id") <= last_doc_id)
    )

    def read_files(batches: Batches) -> Batches:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_file(folder, entry, first_doc_id, last_doc_id)

    partitioned = files.repartitionById(
        max(files.count(), 1), F.col("number").cast("int")
    )
    return partitioned.mapInArrow(
        read_files, "doc_id long, start long, n_tokens long, token_ids binary"
    )
