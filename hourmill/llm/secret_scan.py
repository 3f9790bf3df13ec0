"""Detect secrets using a trigram inverted index.

The index is partitioned by document: each row is a segment of up to 256 texts with the posting
lists of all their trigrams. A rule's Boolean trigram query is evaluated against those lists, and
its regular expression runs only on the candidate texts, within the same partition. Common trigrams
therefore create no hot keys, and no shuffle is needed. A persisted index can be reused for new rules.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from hourmill.llm.arrays import (
    Batches,
    to_list_array,
    pack_binary,
    run_starts,
    slice_batches,
    unpack_binary,
)
from hourmill.llm.frames import select_id_and_text
from hourmill.llm.trigram_queries import AllOf, Query, trigram_query

SEGMENT_DOCS = 256
SEGMENT_BYTES = 1 << 20

_SEGMENTS_SCHEMA = "doc_ids array<long>, texts array<string>, trigrams array<int>, postings array<binary>"
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
_FINDINGS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "spans": pa.list_(_SPAN_TYPE)}
)


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for one kind of secret. ``pattern`` is a Python regex matched in ASCII mode.

    The full match is reported only if its capture ``group`` has at least ``min_length`` characters
    and ``min_entropy`` bits of entropy per character.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    min_entropy: float = 0.0


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# The published formats of some widely used credentials.
EXTENDED_RULES = (
    SecretRule(
        "private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[^-]+-----END [A-Z ]+-+)?"
    ),
    SecretRule(
        "forge_token",
        r"\b(?:gh[oprsu]_[A-Za-z0-9]{36,}|glpat-[\w-]{20,})",
        min_entropy=3,
    ),
    SecretRule("chat_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}", min_entropy=3),
    SecretRule("payment_key", r"\b[rs]k_live_[A-Za-z0-9]{20,}", min_entropy=3),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{16,}"),
    SecretRule("bearer", r"(?i)\bbearer +([\w.~+/-]{20,}=*)", group=1, min_entropy=3.5),
)

RULES = BASE_RULES + EXTENDED_RULES


def _build_segment(batch: pa.RecordBatch) -> pa.RecordBatch:
    text_bytes, offsets = unpack_binary(batch["text"])
    lowercased = np.frombuffer(text_bytes.tobytes().lower() + bytes(4), np.uint8)
    row_indices = np.repeat(np.arange(len(batch), dtype=np.uint8), np.diff(offsets))
    # Each posting packs the three trigram bytes followed by the text's row index in the segment.
    postings = (
        np.ndarray(len(text_bytes), ">u4", lowercased, strides=1) & 0xFFFFFF00
    ) | row_indices
    postings = np.sort(postings[:-2][row_indices[:-2] == row_indices[2:]])
    postings = postings[run_starts(postings)]
    trigram_starts = run_starts(postings >> 8)
    posting_lists = pack_binary(
        postings.astype(np.uint8), np.append(trigram_starts, len(postings))
    )
    columns = {
        "doc_ids": batch["doc_id"],
        "texts": batch["text"],
        "trigrams": (postings[trigram_starts] >> 8).astype(np.int32),
        "postings": posting_lists.cast(pa.binary()),
    }
    return pa.record_batch(
        {
            name: to_list_array(values, [0, len(values)])
            for name, values in columns.items()
        }
    )


def build_index(docs: DataFrame) -> DataFrame:
    """Build index segments containing ``doc_ids``, ``texts``, sorted ``trigrams`` and ``postings``.

    A trigram's posting list has a one-byte row index for each text in the segment that contains it.
    """

    def index_partition(batches: Batches) -> Batches:
        for batch in slice_batches(batches, size=SEGMENT_BYTES):
            for start in range(0, len(batch), SEGMENT_DOCS):
                yield _build_segment(batch.slice(start, SEGMENT_DOCS))

    return select_id_and_text(docs).mapInArrow(index_partition, _SEGMENTS_SCHEMA)


def _candidates(
    query: Query, trigrams: np.ndarray, postings: pa.Array, n_texts: int
) -> set[int]:
    if isinstance(query, bytes):
        key = int.from_bytes(query)
        pos = int(np.searchsorted(trigrams, np.int32(key)))
        return set(postings[pos].as_py()) if key in trigrams[pos : pos + 1] else set()
    candidate_sets = (
        _candidates(subquery, trigrams, postings, n_texts) for subquery in query.parts
    )
    if isinstance(query, AllOf):
        return set(range(n_texts)).intersection(*candidate_sets)
    return set().union(*candidate_sets)


def _entropy(value: str) -> float:
    return sum(n * math.log2(len(value) / n) for n in Counter(value).values()) / max(
        len(value), 1
    )


def _find_rule_spans(rule: SecretRule, text: str) -> Iterator[tuple[int, int]]:
    for match in re.finditer(rule.pattern, text, re.ASCII):
        value = match[rule.group] or ""
        if len(value) >= rule.min_length and _entropy(value) >= rule.min_entropy:
            yield match.span()


def search_index(index: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Return ``doc_id``, ``text`` and the ``spans`` of detected secrets for every indexed document.

    A rule with no required trigrams, such as one for hexadecimal keys, falls back to a full scan.
    """
    queries = [trigram_query(rule.pattern) for rule in rules]

    def search_segment(doc_ids, texts, trigrams, postings) -> pa.RecordBatch:
        strings = texts.to_pylist()
        spans_by_row = [[] for _ in texts]
        for rule, query in zip(rules, queries, strict=True):
            for row in _candidates(query, trigrams.to_numpy(), postings, len(texts)):
                spans_by_row[row] += [
                    (rule.kind, *span) for span in _find_rule_spans(rule, strings[row])
                ]
        spans = [
            sorted(row_spans, key=lambda span: span[1]) for row_spans in spans_by_row
        ]
        return pa.record_batch([doc_ids, texts, spans], schema=_FINDINGS_SCHEMA)

    def search_partition(batches: Batches) -> Batches:
        for batch in batches:
            for segment in zip(*batch.columns, strict=True):
                yield search_segment(*(field.values for field in segment))

    segments = index.select("doc_ids", "texts", "trigrams", "postings")
    return segments.mapInArrow(search_partition, from_arrow_schema(_FINDINGS_SCHEMA))


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Index and search in one pass, returning ``doc_id``, ``text`` and ``spans`` for every row.

    Spans are sorted by start offset and then rule order. Each rule finds the leftmost
    non-overlapping matches; spans from different rules may overlap. Mask them with ``spans.redact``.

    Null text is treated as empty and has no spans. Null and duplicate ids are passed through.
    """
    return search_index(build_index(docs), rules)
