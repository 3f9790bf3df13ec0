"""Test chunked BPE encoding and decoding against the ``tokenizers`` library."""

from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from hourmill.llm.arrays import pack_binary, unpack_binary
from hourmill.llm.chunked_bpe import (
    compute_chunk_offsets,
    decode_documents,
    encode_documents,
    encode_texts,
)
from hourmill.llm.queries import bpe_round_trip
from hourmill.llm.tokenizer import BatchTokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    reference_tokenizer,
    random_text,
    sample_rows,
    tokenizer_file,
)
from tests.support import data_dir, collect_rows

FRAGMENTS = [
    *"  \n\t'sa1<.é日😀\u00a0\u2003\u3000\x85\x1c",
    "'ll",
    " the",
    "ing",
    "<|endoftext|>",
]
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.tuples(
        st.sampled_from(FRAGMENTS) | st.text(max_size=3), st.sampled_from([1, 1, 2, 40])
    ),
    max_size=60,
).map(lambda parts: "".join(fragment * repeats for fragment, repeats in parts))


@pytest.fixture(scope="module")
def tokenizer():
    return BatchTokenizer(tokenizer_file().read_text("utf-8"))


def split_into_chunks(text):
    content, offsets = unpack_binary(pa.array([text]))
    return pack_binary(content, compute_chunk_offsets(content, offsets, 256))


@settings(deadline=None, max_examples=300)
@example(["ends in line feeds\n\n", "next"], 16)
@given(
    st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=4), st.sampled_from([16, 64])
)
def test_chunked_encoding_matches_unchunked_encoding(tokenizer, texts, chunk_bytes):
    ids = encode_texts(tokenizer, {}, pa.array(texts), chunk_bytes)
    assert ids.to_pylist() == [reference_token_ids(text) for text in texts]


def test_chunk_boundaries_are_independent_of_passage_offset():
    passage = random_text("shared", 2_000)
    first, second = (
        set(split_into_chunks(random_text(n, n) + passage).to_pylist()) for n in (3, 8)
    )
    assert len(first & second) >= len(first) - 2 > 20


def test_cached_chunks_are_reencoded_only_at_boundaries(tokenizer, monkeypatch):
    text = random_text("shared", 2_000)
    chunks = split_into_chunks(text)
    ids = pack_binary(*tokenizer.encode(*unpack_binary(chunks)))
    chunk_cache = dict(zip(chunks.to_pylist(), ids.to_pylist(), strict=True))
    input_sizes = []
    original_encode = tokenizer.encode

    def encode_spy(content, offsets):
        input_sizes.append(len(content))
        return original_encode(content, offsets)

    monkeypatch.setattr(tokenizer, "encode", encode_spy)
    assert encode_texts(tokenizer, chunk_cache, pa.array([text]), 256).to_pylist() == [
        reference_token_ids(text)
    ]
    assert sum(input_sizes) < len(text) / 3
    assert unpack_binary(ids, "<i4")[0].tolist() != reference_token_ids(text)


@pytest.mark.parametrize("table_bytes", [0, 2_000, 1 << 20])
def test_documents_round_trip_at_any_table_size(spark, table_bytes):
    passage = random_text("shared", 800)
    texts = [
        *EDGE_CASE_TEXTS,
        passage,
        f"a {passage} b",
        "z" * 30_000,
        random_text(1, 100_000),
    ]
    rows = [(None, "no id"), (-1, "twice"), (-1, "twice"), *enumerate(texts)]
    decoded = decode_documents(
        encode_documents(documents(spark, rows), table_bytes=table_bytes)
    )
    assert collect_rows(decoded) == [
        (doc_id, reference_token_ids(text), text or "") for doc_id, text in rows
    ]


def test_decoding_truncated_and_unknown_ids_matches_reference(spark):
    invalid_ids = (
        reference_token_ids("a😀")[:-1] + [50256, 99_999] + reference_token_ids(" b")
    )
    docs = documents(spark, [invalid_ids, None, [], [None, 64]], "ids array<int>")
    decoded = decode_documents(docs.withColumn("token_ids", docs["ids"]))
    expected = [
        reference_tokenizer().decode(invalid_ids, skip_special_tokens=False),
        "",
        "",
        "a",
    ]
    assert collect_rows(decoded, "doc_id", "text") == list(enumerate(expected))


def test_handles_empty_input_and_rejects_non_byte_level_tokenizer(spark):
    assert collect_rows(decode_documents(encode_documents(documents(spark, [])))) == []
    with pytest.raises(ValueError, match="byte-level"):
        encode_documents(documents(spark, []), str(tokenizer_file("word_bpe_49k.json")))


def test_sample_document_encoding_matches_reference(spark):
    expected = []
    for row in sample_rows("documents"):
        ids = reference_token_ids(row["text"])
        ids_csv = ",".join(map(str, ids))
        digests = (sha256(text.encode()).hexdigest() for text in (ids_csv, row["text"]))
        expected.append((row["doc_id"], len(ids), *digests))
    assert collect_rows(bpe_round_trip(spark, data_dir("sf0.01"))) == sorted(expected)
