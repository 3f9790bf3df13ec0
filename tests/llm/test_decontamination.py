"""Test SimHash fingerprints, Hamming search and benchmark matching against brute force."""

import re
from collections import Counter

import numpy as np
import pytest

from hourmill.llm.decontamination import drop_contaminated, find_benchmark_items
from hourmill.llm.queries import benchmark_contamination
from hourmill.llm.simhash import HammingSearch, compute_fingerprints
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text, sample_rows
from tests.support import data_dir, make_df, collect_rows, collect_values

BENCHMARK_ITEMS = [
    random_text("a", 60),
    random_text("b", 14) + " straße",
    random_text("c", 35),
    "Yes, indeed",
    None,
    "",
    "?!",
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return make_df(spark, enumerate(items), "item_id long, text string")


def reference_words(text):
    return re.findall(r"[^\W_]+", (text or "").casefold())


def reference_similarity(text, item):
    def make_shingles(words):
        return [
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        ]

    def weight(counts):
        return sum(len("".join(shingle)) for shingle in counts.elements())

    doc_shingles = make_shingles(reference_words(text))
    item_shingles = Counter(make_shingles(reference_words(item)))
    size = item_shingles.total()
    windows = (
        Counter(doc_shingles[i : i + size])
        for i in range(max(len(doc_shingles) - size + 1, 1))
    )
    return max(
        weight(window & item_shingles) / max(weight(window | item_shingles), 1)
        for window in windows
    )


def test_window_fingerprints_match_bitwise_reference():
    rng = np.random.default_rng(1)
    hashes = rng.integers(1 << 64, size=60_000, dtype="u8")
    weights = rng.integers(1, 40, 60_000)
    starts = np.sort(rng.choice(59_000, 2_000, replace=False))
    fingerprints = compute_fingerprints(hashes, weights, starts, starts + 30)
    bits = np.arange(64, dtype="u8")
    for start, actual in zip(starts, fingerprints, strict=True):
        window = slice(start, start + 30)
        bit_weights = weights[window] @ ((hashes[window, None] >> bits) & 1).astype(int)
        assert int(actual) == sum(
            1 << b for b in range(64) if 2 * bit_weights[b] > weights[window].sum()
        )


@pytest.mark.parametrize("radius", [0, 3, 4, 7, 19, 26])
def test_hamming_search_finds_all_pairs_within_radius(radius):
    rng = np.random.default_rng(radius)
    indexed = rng.integers(1 << 64, size=40, dtype="u8").repeat(2)
    masks = [
        sum(1 << int(b) for b in rng.choice(64, n % 30, replace=False))
        for n in range(240)
    ]
    queries = np.tile(indexed, 3) ^ np.array(masks, "u8")
    distances = np.bitwise_count(queries[:, None] ^ indexed)
    expected = [(q, i, distances[q, i]) for q, i in np.argwhere(distances <= radius)]
    assert sorted(HammingSearch(radius).pairs(queries, indexed)) == expected


@pytest.mark.parametrize("block_chars", [300, 1_000_000])
def test_matches_agree_with_brute_force_window_scan(spark, block_chars):
    words = BENCHMARK_ITEMS[0].split()
    texts = [
        f"{random_text(1, 50)} {BENCHMARK_ITEMS[0]} {random_text(2, 50)} {BENCHMARK_ITEMS[2]} {BENCHMARK_ITEMS[0]}",
        random_text(3, 20) + " " + "!!\n".join(BENCHMARK_ITEMS[1].upper().split()),
        " ".join(
            [random_text(4, 9), *words[:30], "other", *words[31:], random_text(5, 9)]
        ),
        " ".join(words[:52]),
        " ".join([random_text(6, 40), *words[:25], random_text(7, 40)]),
        " ".join(reversed(words)),
        "yes indeed!",
        "he said yes indeed and left the room",
        *EDGE_CASE_TEXTS,
    ]
    matches = find_benchmark_items(
        documents(spark, texts), benchmark(spark), block_chars=block_chars
    )
    pairs = [
        (doc_id, item_id, reference_similarity(text, item))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(BENCHMARK_ITEMS)
    ]
    expected = [pair for pair in pairs if pair[2] >= 0.75]
    assert collect_rows(matches, "doc_id", "item_id", "similarity") == expected
    assert [pair[:2] for pair in expected] == [
        (0, 0),
        (0, 2),
        (1, 1),
        (2, 0),
        (3, 0),
        (6, 3),
    ]
    assert collect_rows(matches.filter("doc_id = 0"), "first_word", "distance") == [
        (50, 0),
        (160, 0),
    ]


def test_handles_long_texts_and_null_or_duplicate_ids(spark):
    item = BENCHMARK_ITEMS[2]
    rows = [
        (1, f"{random_text(8, 200_000)} {item}"),
        (2, item),
        (2, item),
        (None, item),
        (3, "clean"),
    ]
    docs = documents(spark, rows)
    matches = find_benchmark_items(docs, benchmark(spark).union(benchmark(spark)))
    assert collect_rows(matches, "doc_id", "first_word") == [
        (None, 0),
        (1, 200_000),
        (2, 0),
    ]
    assert collect_rows(drop_contaminated(docs, matches)) == collect_rows(
        docs.filter("doc_id = 3")
    )


def test_no_matches_for_empty_inputs_or_items_without_words(spark):
    assert (
        collect_rows(find_benchmark_items(documents(spark, []), benchmark(spark))) == []
    )
    for items in ([], ["?!"]):
        assert (
            collect_rows(
                find_benchmark_items(
                    documents(spark, BENCHMARK_ITEMS), benchmark(spark, items)
                )
            )
            == []
        )


def test_flags_only_sample_documents_containing_benchmark_items(spark):
    items = [" ".join(reference_words(row["text"])) for row in sample_rows("benchmark")]
    texts = {
        row["doc_id"]: " ".join(reference_words(row["text"]))
        for row in sample_rows("documents")
    }
    expected_ids = [
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    ]
    report = benchmark_contamination(spark, data_dir("sf0.01"))
    assert (
        collect_values(report.filter("contaminated"), "doc_id")
        == sorted(expected_ids)
        != []
    )
    assert report.count() == len(texts)
