"""Test near-duplicate detection and connected components against an all-pairs comparison."""

import random
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from hourmill.llm import near_dedup
from hourmill.llm.equivalent_sql import NEAR_COPIES
from hourmill.llm.near_dedup import find_near_duplicates
from hourmill.llm.queries import near_copies
from hourmill.llm.star_components import star_components
from hourmill.sources.scratch import scratch_folder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    reference_split_words,
)
from tests.support import assert_matches_sql, data_dir, make_df, collect_rows


def reference_components(nodes, edges):
    labels = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return labels


def reference_groups(texts):
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in map(reference_split_words, texts)
    ]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2)
        if x and 100 * len(x & y) >= 75 * len(x | y)
    ]
    labels = reference_components(range(len(texts)), edges)
    return [(i, len(shingle_sets[i]), label, i == label) for i, label in labels.items()]


@pytest.fixture
def compared_pairs(monkeypatch):
    """Record the candidate pairs compared in each round."""
    pairs_by_round = []
    original_confirm = near_dedup._confirm

    def confirm_spy(pairs_df, *args):
        pairs_by_round.append(collect_rows(pairs_df))
        return original_confirm(pairs_df, *args)

    monkeypatch.setattr(near_dedup, "_confirm", confirm_spy)
    return pairs_by_round


def test_star_components_labels_chains_hubs_and_cycles(spark):
    rng = random.Random(1)
    edges = [
        *pairwise(rng.sample(range(100), 100)),
        *((900, n) for n in range(800, 850)),
        (7, 7),
    ]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(150)]
    labels = reference_components({node for edge in edges for node in edge}, edges)
    with scratch_folder(spark, "stars") as folder:
        actual = collect_rows(
            star_components(make_df(spark, edges, "a long, b long"), folder)
        )
    assert actual == sorted(
        (node, label) for node, label in labels.items() if node != label
    )


def test_similarity_threshold_transitive_matches_and_edge_case_texts(spark):
    words = random_text(1, 400).split()
    long_text = random_text(2, 100_000)
    texts = [
        " ".join(words[:104]),
        " ".join(words[:79]),
        " ".join(words[26:104]),
        *(" ".join(words[start : start + 100]) for start in range(290, 200, -12)),
        "Two\tWORDS",
        " two words\n",
        "two words more",
        "É",
        "é",
        long_text,
        f"{long_text} and more",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    expected = reference_groups(texts)
    assert collect_rows(find_near_duplicates(documents(spark, texts))) == expected
    assert [row[2] for row in expected[:16]] == [0, 0, 2, *[3] * 8, 11, 11, 13, 14, 15]


def make_near_duplicates(n_copies):
    """Generate copies of one text with varying numbers of words replaced.

    Replacements come from a small vocabulary so that some copies share the same edits.
    """
    rng = random.Random(3)
    original = random_text("family", 120).split()
    copies = [original[: rng.choice([120, 120, 105])] for _ in range(n_copies)]
    for i, words in enumerate(copies):
        for _ in range(i % 9):
            words[rng.randrange(len(words))] = rng.choice("ab")
    return [" ".join(words) for words in copies]


def test_later_rounds_find_all_edges_missed_by_initial_pivots(spark, monkeypatch):
    original_typical_pivots = near_dedup._typical_pivots

    def select_no_pivots(members_df):
        return original_typical_pivots(members_df).withColumn("is_pivot", F.lit(False))

    monkeypatch.setattr(near_dedup, "_typical_pivots", select_no_pivots)
    texts = make_near_duplicates(200)
    assert collect_rows(
        find_near_duplicates(documents(spark, texts))
    ) == reference_groups(texts)


def test_cluster_spanning_threshold_avoids_all_pairs_comparison(spark, compared_pairs):
    texts = make_near_duplicates(800)
    assert collect_rows(
        find_near_duplicates(documents(spark, texts))
    ) == reference_groups(texts)
    assert sum(map(len, compared_pairs)) < 20 * len(texts)


def test_comparisons_stay_linear_for_skewed_groups_and_shared_passages(
    spark, compared_pairs
):
    passage = random_text("passage", 100)
    original = random_text("original", 100)
    texts = [f"{passage} {random_text(n, 20 + n % 30)}" for n in range(300)]
    texts += (
        [f"{original} {n}" for n in range(200)]
        + [original] * 100
        + [f"{texts[77]} end"]
    )
    assert collect_rows(
        find_near_duplicates(documents(spark, texts))
    ) == reference_groups(texts)
    assert sum(map(len, compared_pairs)) < 10 * len(texts)


def test_handles_null_negative_and_duplicate_ids_and_empty_input(spark):
    text = random_text(1, 30)
    rows = [(None, text), (-3, text.upper())]
    rows += [(4, text), (5, f"{text} x"), (6, f"{text} y")] * 300
    expected = [(None, 26, None, False), (-3, 26, -3, True)]
    expected += sorted(
        [(4, 26, -3, False), (5, 27, -3, False), (6, 27, -3, False)] * 300
    )
    assert collect_rows(find_near_duplicates(documents(spark, rows))) == expected
    assert collect_rows(find_near_duplicates(documents(spark, []))) == []


def test_compares_all_texts_with_same_doc_id(spark):
    text_a = random_text(1, 30)
    text_b = random_text(2, 40)
    rows = [
        (1, text_a),
        (1, text_b),
        (2, f"{text_a} x"),
        (3, f"{text_b} x"),
        (4, random_text(4, 30)),
    ]
    assert collect_rows(find_near_duplicates(documents(spark, rows))) == [
        (1, 26, 1, True),
        (1, 36, 1, True),
        (2, 27, 1, False),
        (3, 37, 1, False),
        (4, 26, 4, True),
    ]


def test_sample_documents_match_sql(spark):
    assert_matches_sql(
        near_copies(spark, data_dir("sf0.01")), NEAR_COPIES, data_dir("sf0.01")
    )
