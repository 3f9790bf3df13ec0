"""Tests that the skew-handling operators split hot keys and return exact results."""

import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from hourmill.operators import ordering, set_joins, skew
from tests.support import make_df, collect_rows

EDGES_DDL = "user_id string, repo_id string"


def make_skewed_df(spark, n_rows):
    """Build a skewed DataFrame in which every other row has key 0."""
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 1_000)
    return spark.range(n_rows, numPartitions=8).select(key.alias("key"), "id")


def test_salted_join_is_exact_and_splits_hot_key(spark, setting):
    setting(skew.ROWS_PER_SLICE_SETTING, 200)
    skewed_df = make_skewed_df(spark, 10_000)
    sized_df = skew.with_group_size(skewed_df, ["key"], ["id"], "size")
    assert collect_rows(sized_df.groupBy("size").count()) == [
        (10, 5_000),
        (5_000, 5_000),
    ]
    salted_df = skew.add_salt(
        skewed_df, skew.find_hot_keys(skewed_df, ["key"], ["id"]), ["id"]
    )
    assert (
        salted_df.groupBy("key", skew.SALT).count().agg(F.max("count")).first()[0] < 400
    )


def test_distinct_count_is_exact_and_splits_hot_key(spark, setting):
    setting(skew.ROWS_PER_SLICE_SETTING, 200)
    unique_df = make_skewed_df(spark, 10_000).union(
        make_df(spark, [(0, None), (1, None)], "key long, id long")
    )
    counted_df = skew.with_distinct_count(unique_df.union(unique_df), "key", "id", "n")
    assert collect_rows(counted_df.groupBy("n").count()) == [
        (10, 9_980),
        (11, 22),
        (5_001, 10_002),
    ]
    assert (
        counted_df.groupBy("key", skew.SALT).count().agg(F.max("count")).first()[0]
        < 400
    )


def test_aqe_splits_skewed_join_with_reshuffled_aggregate(spark, setting, capsys):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.shuffle.partitions", 32)
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = make_skewed_df(spark, 100_000)
    joined_df = skewed_df.join(
        skew.reshuffle_for_skew_join(skewed_df.groupBy("key").count()), "key"
    )
    total_df = joined_df.agg(F.sum(F.col("id") * F.col("count")))
    total_df.collect()
    total_df.explain()
    assert "skew=true" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("rows_per_slice", "max_cuts"), [(1, 1_023), (10, 1_023), (1, 7), (10**9, 7)]
)
def test_positions_and_neighbours_are_independent_of_partitioning(
    spark, setting, monkeypatch, rows_per_slice, max_cuts
):
    setting(skew.ROWS_PER_SLICE_SETTING, rows_per_slice)
    monkeypatch.setattr(ordering, "MAX_CUTS", max_cuts)
    groups = {"hot": [None, *range(-50, 250)], "pair": [1, 2], "": [5]}
    rows = [
        (key, step, f"{key}:{step}") for key, steps in groups.items() for step in steps
    ]
    random.Random(1).shuffle(rows)
    unordered_df = make_df(spark, rows, "key string, step int, tag string")

    result_df = ordering.with_position_and_neighbours(unordered_df, ["key"], ["step"])

    expected = []
    for key in sorted(groups):
        tags = [None, *(f"{key}:{step}" for step in groups[key]), None]
        expected += [(key, n, *tags[n - 1 : n + 2]) for n in range(1, len(tags) - 1)]
    assert (
        collect_rows(result_df, "key", "position", "previous.tag", "tag", "next.tag")
        == expected
    )


def test_top_rows_are_limited_before_the_shuffle(spark, capsys):
    ordering.top_per_group(make_skewed_df(spark, 100), ["key"], ["id"], 3).explain()
    assert "row_number(), 3, Partial" in capsys.readouterr().out


def compute_overlaps_brute_force(edges):
    users_by_repo = defaultdict(set)
    for user, repo in edges:
        users_by_repo[repo].add(user)
    for a, b in combinations(sorted(users_by_repo), 2):
        users_a = users_by_repo[a]
        users_b = users_by_repo[b]
        n_common = len(users_a & users_b)
        yield (a, b, n_common, n_common / len(users_a | users_b)), min(
            len(users_a), len(users_b)
        )


@pytest.fixture(scope="module")
def random_links():
    rng = random.Random(3)
    users = [str(number) for number in range(25)]
    weights = [1 / (number + 1) for number in range(25)]
    return [
        (user, f"r{repo}")
        for repo in range(120)
        for user in rng.choices(users, weights, k=rng.randrange(1, 14))
    ]


def test_pairs_with_two_common_users_match_brute_force(spark, random_links):
    expected = [
        pair for pair, _ in compute_overlaps_brute_force(random_links) if pair[2] >= 2
    ]
    edges_df = make_df(spark, random_links, EDGES_DDL)
    assert collect_rows(set_joins.pairs_sharing_two_users(edges_df)) == expected


@pytest.mark.parametrize(("min_jaccard", "min_size"), [(0.5, 3), (0.3, 1), (0.8, 2)])
def test_similar_pairs_match_brute_force(spark, random_links, min_jaccard, min_size):
    expected = [
        pair
        for pair, smaller_size in compute_overlaps_brute_force(random_links)
        if pair[3] >= min_jaccard and smaller_size >= min_size
    ]
    edges_df = make_df(spark, random_links, EDGES_DDL)
    assert (
        collect_rows(set_joins.similar_pairs(edges_df, min_jaccard, min_size))
        == expected
    )


def test_hub_user_counts_in_overlap_but_generates_no_candidate_pairs(spark):
    # A self-join on this user's 100,000 repositories would produce five billion pairs.
    repos_df = spark.range(100_000).select(F.col("id").cast("string").alias("repo_id"))
    users = F.array(
        F.lit("everywhere"), *(F.concat(F.lit(prefix), "repo_id") for prefix in "ab")
    )
    edges_df = repos_df.select(F.explode(users).alias("user_id"), "repo_id")
    edges_df = edges_df.union(make_df(spark, [("a1", "2"), ("b1", "2")], EDGES_DDL))
    assert collect_rows(set_joins.pairs_sharing_two_users(edges_df)) == [
        ("1", "2", 3, 0.6)
    ]
    assert collect_rows(set_joins.similar_pairs(edges_df, 0.5, 3)) == [
        ("1", "2", 3, 0.6)
    ]
