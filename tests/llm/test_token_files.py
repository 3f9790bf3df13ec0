"""Test Huffman codes against exhaustive search, and check that token files round-trip exactly."""

import zlib
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from hourmill.llm.arrays import lengths_to_offsets, split_rows
from hourmill.llm.huffman import HuffmanCode, compute_code_lengths
from hourmill.llm.queries import token_file_round_trip
from hourmill.llm.token_files import read_token_files, write_token_files
from hourmill.llm.tokenizer import encode_packed_token_ids
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    random_text,
    sample_rows,
)
from tests.support import data_dir, collect_rows

TOKEN_IDS_DDL = "token_ids array<int>"


def read_back(spark, folder, *bounds):
    rows = collect_rows(
        read_token_files(spark, str(folder), *bounds), "doc_id", "start", "token_ids"
    )
    return [
        (doc_id, start, np.frombuffer(ids, "<u4").tolist())
        for doc_id, start, ids in rows
    ]


@settings(deadline=None)
@given(st.lists(st.integers(1, 200), min_size=2, max_size=6), st.integers(3, 4))
def test_code_lengths_are_optimal_within_max_bits(counts, max_bits):
    def is_decodable(lengths):
        return sum(0.5**length for length in lengths) <= 1

    lengths = compute_code_lengths(np.array(counts), max_bits).tolist()
    candidates = filter(
        is_decodable, product(range(1, max_bits + 1), repeat=len(counts))
    )
    assert is_decodable(lengths) and max(lengths) <= max_bits
    assert np.dot(counts, lengths) == min(
        np.dot(counts, candidate) for candidate in candidates
    )


def test_codes_are_canonical():
    code = HuffmanCode(np.array([3, 1, 0, 3, 2], np.uint8))
    encoded, _, _ = code.encode(np.array([1, 4, 0, 3]), np.array([0, 4]))
    assert "".join(map(str, np.unpackbits(encoded))) == "0 10 110 111 0000000".replace(
        " ", ""
    )


def test_rejects_too_many_symbols_for_max_bits():
    with pytest.raises(ValueError):
        compute_code_lengths(np.ones(9, int), 3)


@pytest.mark.parametrize("max_bits", [6, 24])
def test_each_block_decodes_independently_from_its_bit_offset(max_bits):
    code = HuffmanCode(compute_code_lengths(2 ** np.arange(40), max_bits))
    offsets = lengths_to_offsets(np.array([0, 1, 70, 0, 16, 33]))
    ids = np.random.default_rng(0).integers(40, size=offsets[-1])
    encoded, _, bit_offsets = code.encode(ids, offsets)
    block_offsets, _ = split_rows(offsets, 16)
    for start, end in zip(block_offsets[:-1], block_offsets[1:], strict=True):
        decoded = code.decode(encoded, bit_offsets[[start]], np.array([end - start]))
        assert decoded.tolist() == ids[start:end].tolist()


def test_round_trip_orders_documents_by_id(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(1, 150_000),
        *(random_text(n, n) for n in range(30)),
    ]
    unsorted_rows = [(7 * i % len(texts) - 3, text) for i, text in enumerate(texts)]
    tokens_df = encode_packed_token_ids(documents(spark, unsorted_rows), end_id=2)
    write_token_files(tokens_df, str(tmp_path), max_bits=12, block_tokens=50)

    expected, start = [], 0
    for doc_id, text in sorted(unsorted_rows):
        expected.append((doc_id, start, [*reference_token_ids(text), 2]))
        start += len(expected[-1][2])
    assert read_back(spark, tmp_path) == expected
    assert read_back(spark, tmp_path, 10, 12) == expected[13:16]
    assert len(list(tmp_path.glob("*.bin"))) > 1


def test_handles_nulls_and_duplicate_rows(spark, tmp_path):
    rows = [(5, [7, 7]), (5, [7, 7]), (None, [7]), (3, None), (4, []), (6, [7, None])]
    write_token_files(documents(spark, rows, TOKEN_IDS_DDL), str(tmp_path))
    expected = [
        (None, 0, [7]),
        (3, 1, []),
        (4, 1, []),
        (5, 1, [7, 7]),
        (5, 3, [7, 7]),
        (6, 5, [7]),
    ]
    assert read_back(spark, tmp_path) == expected


def test_empty_output_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    write_token_files(documents(spark, [], TOKEN_IDS_DDL), str(tmp_path))
    assert read_back(spark, tmp_path) == []
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, [[1]], TOKEN_IDS_DDL), str(tmp_path))


def test_ignores_orphan_files_and_detects_corruption(spark, tmp_path):
    write_token_files(documents(spark, [[1, 2, 3]], TOKEN_IDS_DDL), str(tmp_path))
    (file,) = tmp_path.glob("*.bin")
    valid_bytes = file.read_bytes()
    # Simulate an orphan file from a failed task, then a truncated and a corrupt data file.
    (tmp_path / "tokens-000000-lost.bin").write_bytes(valid_bytes[:20])
    assert read_back(spark, tmp_path) == [(0, 0, [1, 2, 3])]
    for content, expected_error in [
        (valid_bytes[:-1], "cut short"),
        (valid_bytes[:-1] + b"\x01", "damaged"),
    ]:
        file.write_bytes(content)
        with pytest.raises(PythonException, match=expected_error):
            read_token_files(spark, str(tmp_path)).collect()


def test_sample_documents_round_trip(spark):
    expected, start = [], 0
    for row in sorted(sample_rows("documents"), key=lambda row: row["doc_id"]):
        ids = np.array([*reference_token_ids(row["text"]), 2], "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert collect_rows(token_file_round_trip(spark, data_dir("sf0.01"))) == expected
