"""Test PII detection against a pure-Python reference. All names and numbers are synthetic."""

import random
import re
from hashlib import sha256

from pyspark.sql import functions as F

from hourmill.llm.pii import BASE_RECOGNIZERS, find_pii
from hourmill.llm.queries import personal_data_findings
from hourmill.llm.spans import redact
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_doc_id, documents, sample_rows
from tests.support import data_dir, collect_rows


def extract_digits(match):
    return [int(char) for char in match if char.isdigit()]


def is_card(match):
    digits = extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_pii_spans(spark, texts, *fields, **kwargs):
    rows = collect_by_doc_id(find_pii(documents(spark, texts), **kwargs))
    return [
        [tuple(map(span.get, fields)) for span in rows[i]["spans"]]
        for i in range(len(texts))
    ]


def test_base_recognizer_spans_match_python_reference(spark):
    rng = random.Random(1)
    parts = [
        *"ab@@...--  ++()_😀é\n0012",
        "255",
        "256",
        "1.2.",
        "x@y.z",
        "000",
        "4242 " * 4,
    ]
    texts = [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8 1.2.3.256 0000000000000001.2.3.4 99999999999.1.1.1",
        "9 4111 1111 1111 1111 and 4111-1111-1111-1111",
        "1.2.3.4, " * 600,
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=60)) for _ in range(1_500)),
    ]
    expected = [reference_spans(text) for text in texts]
    assert (
        collect_pii_spans(
            spark, texts, "kind", "start", "end", recognizers=BASE_RECOGNIZERS
        )
        == expected
    )
    assert {kind for spans in expected for kind, _, _ in spans} == set(
        REFERENCE_PII_RULES
    )


def test_long_repetitive_input_does_not_hang_or_overflow(spark):
    prefixes = ["a" * 300_000, "1" * 300_000, "1 " * 150_000, "7, " * 100_000]
    texts = [f"{prefix} x@y.z" for prefix in prefixes] + ["x@y" + ".z" * 150_000]
    expected = [[("email", 300_001, 300_006)]] * 4 + [[("email", 0, 300_003)]]
    assert collect_pii_spans(spark, texts, "kind", "start", "end") == expected


def test_context_adjusts_scores_and_additional_pii_types_are_validated(spark):
    cases = {
        "10.0.0.1": [("ip", 0.5)],
        "the Server at 10.0.0.1": [("ip", 0.85)],
        "10.0.0.1 version": [("ip", 0.15)],
        "the ship at 10.0.0.1": [("ip", 0.5)],
        "server" + " " * 50 + "10.0.0.1": [("ip", 0.5)],
        "IBAN GB82 WEST 1234 5698 7654 32.": [("iban", 1.0)],
        "GB82WEST12345698765432": [("iban", 0.65)],
        "IBAN GB83 WEST 1234 5698 7654 32": [],
        "SSN 123-45-6789": [("ssn", 0.65)],
        "SSN 666-45-6789": [],
        "123-45-6789": [],
        "call (202) 555-0143": [("local_phone", 0.65)],
        "call +1 (202) 555-0143": [("phone", 0.9)],
    }
    assert collect_pii_spans(spark, list(cases), "kind", "score") == list(
        cases.values()
    )


def test_redaction_merges_overlaps_and_preserves_null_and_duplicate_ids(spark):
    text = "😀 x@1.2.3.4.org, 1.2.3.4 é"
    findings_df = find_pii(
        documents(spark, [(None, None), (1, text), (1, text), (2, "no")])
    )
    redacted_df = findings_df.select("doc_id", redact(F.col("text"), F.col("spans")))
    assert collect_rows(redacted_df) == [
        (None, ""),
        *[(1, "😀 [EMAIL], [IP] é")] * 2,
        (2, "no"),
    ]
    assert collect_rows(find_pii(documents(spark, []))) == []


def test_sample_documents_are_scanned_in_jvm_without_shuffle(spark, capsys):
    expected = []
    for row in sample_rows("documents"):
        spans = reference_spans(row["text"])
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = (
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PII_RULES
        )
        expected.append(
            (
                row["doc_id"],
                *counts,
                sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    report_df = personal_data_findings(spark, data_dir("sf0.01"))
    assert collect_rows(report_df.drop("top_score")) == sorted(expected)
    assert report_df.where("(spans = '') <> (top_score IS NULL)").isEmpty()
    report_df.explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)
