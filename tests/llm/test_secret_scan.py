"""Test that the trigram index finds every match a full scan does. All credentials are synthetic."""

import re
from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st

from hourmill.llm.queries import secret_findings
from hourmill.llm.secret_scan import (
    RULES,
    SecretRule,
    build_index,
    find_secrets,
    search_index,
)
from hourmill.llm.trigram_queries import MATCH_ALL, AllOf, AnyOf, trigram_query
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    random_text,
    sample_rows,
)
from tests.support import data_dir, collect_rows

SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
REFERENCE_RULES = {
    "assign": (rf"(?ai)({SECRET_NAME_PATTERN})[\"']? *[:=] *[\"']?([\w+/.=-]+)", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}

REGEX_STRATEGY = st.recursive(
    st.sampled_from(
        ["a", "B", "abc", "é", "cab", "[ab]", "[^a]", ".", r"\d", "[a-z]", "(?i:abc)"]
    ),
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=4).map("".join),
        st.lists(inner, min_size=2, max_size=3).map(
            lambda parts: f"({'|'.join(parts)})"
        ),
        st.builds(
            "(?:{}){}".format, inner, st.sampled_from("? * + {2} {1,4} {4}".split())
        ),
    ),
    max_leaves=8,
)


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def spans_by_id(findings_df):
    rows = collect_by_doc_id(findings_df)
    return {
        i: [tuple(span.values()) for span in row["spans"]] for i, row in rows.items()
    }


def matches_query(query, content):
    if isinstance(query, bytes):
        return query in content
    return (all if isinstance(query, AllOf) else any)(
        matches_query(part, content) for part in query.parts
    )


def test_converts_patterns_to_trigram_queries():
    assert trigram_query(r"\bAKIA[A-Z0-9]+") == AllOf(frozenset([b"aki", b"kia"]))
    assert trigram_query("ab[cd]") == AnyOf(frozenset([b"abc", b"abd"]))
    assert trigram_query("(abc)+.*(xyz)?") == b"abc"
    assert trigram_query("abc|x") == trigram_query("(?iu:key)") == MATCH_ALL
    assert [
        rule.kind for rule in RULES if trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


@settings(deadline=None, max_examples=300)
@given(st.data(), REGEX_STRATEGY)
def test_every_regex_match_satisfies_trigram_query(data, pattern):
    match_strategy = st.from_regex(
        f"(?a){pattern}", fullmatch=True, alphabet="abcABC1é "
    )
    assert matches_query(
        trigram_query(pattern), data.draw(match_strategy).encode().lower()
    )


def test_spans_match_full_scan(spark):
    texts = [
        "😀é API_Key\" :  'abcdefgh' token=short PASSWD=token=12345678",
        "AKIA0123456789AB AKIA0123456789A secret=" + "0f" * 16,
        "a" * 31 + " " + "a" * 32 + " ſecret=abcdefghi to\u212aen=abcdefghi",
        "ends with tok",
        "en=abcdefghi",
        random_text(1, 200_000) + " password: hunter2hunter2 " + "f" * 100_000,
        *EDGE_CASE_TEXTS,
        *(f"{n} apikey={'k' * (n % 12)}" for n in range(700)),
    ]
    actual = spans_by_id(find_secrets(documents(spark, texts)))
    assert actual == {i: reference_spans(text) for i, text in enumerate(texts)}
    assert actual[0] == [("assign", 3, 24), ("assign", 38, 59)]


def test_detects_private_keys_and_only_high_entropy_tokens(spark):
    token_body = "aB3dE5gH7jK9mN1pQ2sT4vW6yZ8xC0fGhIlO"
    private_key = "\nAAAA\n".join(
        f"-----{marker} TEST PRIVATE KEY-----" for marker in ("BEGIN", "END")
    )
    texts = [f"ghp_{token_body}", "ghp_" + "x" * 36, private_key]
    actual = spans_by_id(find_secrets(documents(spark, texts)))
    assert actual == {
        0: [("forge_token", 0, 40)],
        1: [],
        2: [("private_key", 0, len(texts[2]))],
    }


def test_stored_index_supports_new_rules_and_prunes_candidates(spark, tmp_path):
    build_index(documents(spark, ["PIN 1234", "no 1234"])).write.parquet(
        f"{tmp_path}/index"
    )
    index_df = spark.read.parquet(f"{tmp_path}/index")
    rules = [SecretRule("pin", r"PIN \d+"), SecretRule("number", r"\d{4}")]
    expected = {0: [("pin", 0, 8), ("number", 4, 8)], 1: [("number", 3, 7)]}
    assert spans_by_id(search_index(index_df, rules)) == expected

    no_trigrams_df = index_df.selectExpr(
        "doc_ids", "texts", "slice(trigrams, 1, 0) AS trigrams", "postings"
    )
    assert spans_by_id(search_index(no_trigrams_df, rules))[0] == [("number", 4, 8)]


def test_handles_null_and_duplicate_ids_and_empty_input(spark):
    rows = [(None, None), (1, "a" * 32), (1, "a" * 32)]
    span_counts_df = find_secrets(documents(spark, rows)).selectExpr(
        "doc_id", "size(spans)"
    )
    assert collect_rows(span_counts_df) == [(None, 0), (1, 1), (1, 1)]
    assert collect_rows(find_secrets(documents(spark, []))) == []


def test_sample_documents_match_full_scan(spark):
    expected = []
    for row in sample_rows("documents"):
        spans = reference_spans(row["text"])
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES)
        expected.append(
            (
                row["doc_id"],
                *counts,
                sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert collect_rows(secret_findings(spark, data_dir("sf0.01"))) == sorted(expected)
    assert any(row[-1] for row in expected)
