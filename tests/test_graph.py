"""Tests for graph algorithms on synthetic graphs with known results."""

import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import DataFrameWriter

from hourmill.graph import centrality, communities, components, forks, lockstep, queries
from tests.support import at, data_dir, make_df, collect_rows, sql_rows

EDGES_DDL = "user_id string, repo_id string"
STARS_DDL = f"{EDGES_DDL}, starred_at timestamp"
MEMBERS_DDL = f"{EDGES_DDL}, wave string, wave_size bigint"


@pytest.fixture
def rows_written(spark, monkeypatch):
    """Record the row count of each Parquet table written during a test."""
    counts = []
    original_write = DataFrameWriter.parquet

    def write_and_count(writer, path, **options):
        original_write(writer, path, **options)
        counts.append(spark.read.parquet(path).count())

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    return counts


def test_long_chain_is_one_connected_component(spark):
    chain = [(str(n), str(n + step)) for n in range(1_000, 1_300) for step in (0, 1)]
    edges_df = make_df(spark, [*chain, ("9", ""), ("", "9")], EDGES_DDL)
    components_df = components.find_collaboration_networks(edges_df)
    assert collect_rows(
        components_df.groupBy("component_id", "n_users", "n_repos").count()
    ) == [
        ("", 1, 1, 2),
        ("1000", 300, 301, 601),
        ("9", 1, 1, 2),
    ]


def test_k_core_pruning_cascades_until_convergence(spark):
    core_edges = [(user, repo) for user in "abc" for repo in "abc"]
    peripheral_edges = [
        (f"u{n}", f"r{n + step}") for n in range(30) for step in (0, 1, 2)
    ]
    core_df = centrality.find_k_core(
        make_df(spark, [*core_edges, *peripheral_edges, ("a", "r0")], EDGES_DDL)
    )
    assert collect_rows(core_df) == [
        (node_type, node_id, 3, 4 if (node_type, node_id) == ("user", "a") else 3)
        for node_type in ("repo", "user")
        for node_id in "abc"
    ]


def test_fork_roots_resolve_at_any_depth_and_are_null_for_cycles(spark):
    chain = [(n + 1, n) for n in range(100)]
    cyclic = [(200, 200), (201, 202), (202, 203), (203, 201), (204, 203)]
    roots_df = forks.find_fork_roots(
        make_df(spark, chain + cyclic, "repo_id bigint, parent_id bigint")
    )
    expected = [(*fork, 0, fork[0]) for fork in chain] + [
        (*fork, None, None) for fork in cyclic
    ]
    assert collect_rows(roots_df) == expected


def test_detects_planted_communities_despite_hub_node(spark):
    rng = random.Random(5)
    teams = "abcde"
    edges = {
        (f"{team}{user}", f"{team}{repo}")
        for team in teams
        for user in range(20)
        for repo in rng.sample(range(10), 5)
    }
    edges |= {("hub", repo) for _, repo in edges} | {("a0", "b0"), ("c1", "d1")}

    assignments = collect_rows(
        communities.find_communities(make_df(spark, edges, EDGES_DDL))
    )

    assert len(assignments) == 5 * 30 + 1
    assert all(
        community == f"{node[0]}0"
        for _, node, community, *_ in assignments
        if node != "hub"
    )


def test_community_detection_does_not_broadcast(spark, monkeypatch, capsys):
    original_materialize = communities.materialize

    def explain_and_materialize(df, folder=None):
        df.collect()
        df.explain()
        return original_materialize(df, folder)

    monkeypatch.setattr(communities, "materialize", explain_and_materialize)
    edges = [
        (team + user, team + repo) for team in "ab" for user in "012" for repo in "01"
    ]

    communities_df = communities.find_communities(
        make_df(spark, [*edges, ("a0", "b0")], EDGES_DDL)
    )

    plans = capsys.readouterr().out
    assert "isFinalPlan=true" in plans
    assert "Broadcast" not in plans
    assert communities_df.count() == 10


def test_sample_data_communities_have_high_modularity(spark):
    snapshot_dir = data_dir("sf0.01")
    community_by_node = {
        row[:2]: row[2]
        for row in collect_rows(queries.repo_communities(spark, snapshot_dir))
    }
    edges_sql = "SELECT DISTINCT user_id, repo_id FROM fact_events WHERE user_id || repo_id IS NOT NULL"
    edges = sql_rows(edges_sql, snapshot_dir)
    edge_labels = [
        (community_by_node["user", user], community_by_node["repo", repo])
        for user, repo in edges
    ]
    user_degrees, repo_degrees = (
        Counter(side) for side in zip(*edge_labels, strict=True)
    )
    expected_fraction = (
        sum(user_degrees[label] * repo_degrees[label] for label in user_degrees)
        / len(edge_labels) ** 2
    )
    assert (
        sum(a == b for a, b in edge_labels) / len(edge_labels) - expected_fraction
        > 0.65
    )


def test_lockstep_flags_planted_ring_but_not_coincidental_overlap(spark):
    rng = random.Random(11)

    def sample_timestamp(day, minutes=120):
        return at("2024-03-01T01:00") + timedelta(
            days=day, minutes=rng.randrange(minutes)
        )

    ring_users = [f"ring{n}" for n in range(8)]
    organic_users = [f"user{n}" for n in range(200)]
    stars = {
        (user, f"bought{day}"): sample_timestamp(day)
        for user in ring_users
        for day in range(5)
    }
    stars |= {(user, "news"): sample_timestamp(10) for user in organic_users[:60]}
    stars |= {
        (user, "more news"): sample_timestamp(12) for user in organic_users[56:120]
    }
    for user in ring_users + organic_users:
        stars |= {
            (user, f"r{rng.randrange(500)}"): sample_timestamp(0, 40_000)
            for _ in range(4)
        }
    rows = [(*pair, time) for pair, time in stars.items()] + [
        ("ring0", "undated", None)
    ]

    groups_df = lockstep.find_lockstep_groups(make_df(spark, rows, STARS_DDL))

    assert collect_rows(groups_df.drop("first_repo_id", "n_stars")) == [
        *(("ring0", user, 8, 5, 5, True) for user in ring_users),
        *(("user56", user, 4, 2, 2, False) for user in organic_users[56:60]),
    ]


def test_lockstep_detects_rings_despite_camouflage_and_window_boundaries(spark):
    def make_group_stars(group, n_accounts, start_time, minutes_apart):
        return [
            (
                f"{group}{n}",
                f"{group}/{day}",
                at(start_time) + timedelta(day, minutes=n * minutes_apart),
            )
            for n in range(n_accounts)
            for day in range(6)
        ]

    stars = make_group_stars("covered", 10, "2024-03-01T03:00", 1)
    for user, repo, time in list(stars):
        decoy_repo, decoy_time = f"{repo}/{user}", time + timedelta(hours=8)
        stars += [
            (stargazer, decoy_repo, decoy_time)
            for stargazer in (user, f"a{decoy_repo}", f"b{decoy_repo}")
        ]
    stars += make_group_stars("edge", 4, "2024-03-01T05:58", 1)
    stars += make_group_stars("midnight", 5, "2024-03-01T23:57", 2)[1:]
    stars += [
        ("covered9", *star[1:])
        for star in make_group_stars("edge", 1, "2024-03-01T06:00", 0)
    ]
    stars += make_group_stars("small", 4, "2024-03-01T11:58", 1)
    stars += make_group_stars("friend", 3, "2024-03-01T09:00", 1) + make_group_stars(
        "slow", 6, "2024-03-01", 200
    )
    stars += [
        (user, "popular", at("2024-04-01")) for user in {user for user, _, _ in stars}
    ]

    suspicious_df = lockstep.find_lockstep_groups(
        make_df(spark, stars, STARS_DDL)
    ).filter("is_suspicious")

    assert collect_rows(
        suspicious_df.groupBy("group_id", "n_accounts", "n_repos").count()
    ) == [
        ("covered0", 10, 6, 10),
        ("covered9", 5, 6, 5),
        ("midnight0", 5, 6, 5),
        ("small0", 4, 6, 4),
    ]


def make_wave_members(waves):
    """Build sorted membership rows from ``waves``, a mapping of (repo, time slot) to user IDs."""
    return sorted(
        (user, repo, f"{slot}:{repo}", len(users))
        for (repo, slot), users in waves.items()
        for user in users
    )


def make_ring_with_chain(n_accounts):
    """Build membership rows for a ring and an attached chain that (2, 2)-core pruning removes iteratively."""
    accounts = [f"ring{n}" for n in range(n_accounts)]
    ring_rows = make_wave_members({("a", 0): accounts, ("b", 0): accounts})
    chain_waves = {
        (f"r{n}", slot): [f"u{n}", f"u{n + 1}"] for n in range(3) for slot in (0, 1)
    }
    return ring_rows, make_wave_members(chain_waves | {("a", 1): ["u3", "ring0"]})


def test_pruning_does_not_materialize_core_on_every_iteration(spark, rows_written):
    ring_rows, chain_rows = make_ring_with_chain(500)
    core_df = lockstep._find_dense_core(
        make_df(spark, ring_rows + chain_rows, MEMBERS_DDL),
        lockstep.DensityThresholds(2, 2),
        None,
    )
    assert collect_rows(core_df, "user_id", "repo_id", "wave", "wave_size") == ring_rows
    assert sum(rows_written) < 3 * len(ring_rows)


@pytest.mark.parametrize("max_keys", [0, 4])
def test_pruning_continues_when_removed_keys_exceed_broadcast_limit(
    spark, monkeypatch, max_keys
):
    monkeypatch.setattr(lockstep, "MAX_BROADCAST_KEYS", max_keys)
    ring_rows, chain_rows = make_ring_with_chain(50)
    core_df = lockstep._find_dense_core(
        make_df(spark, ring_rows + chain_rows, MEMBERS_DDL),
        lockstep.DensityThresholds(2, 2),
        None,
    )
    assert collect_rows(core_df, "user_id", "repo_id", "wave", "wave_size") == ring_rows


def test_wave_clustering_does_not_materialize_a_row_per_triple(spark, rows_written):
    waves = {
        (f"{ring}/{repo}", 0): [f"{ring}{n}" for n in range(4)]
        for ring in "abc"
        for repo in range(5)
    }
    clusters_df = lockstep._cluster_similar_waves(
        make_df(spark, make_wave_members(waves), MEMBERS_DDL)
    )
    ring_labels_df = clusters_df.selectExpr(
        "substr(wave, 3, 1) AS ring", "substr(component, 3, 1) AS leader"
    )
    assert max(rows_written) == len(waves)
    assert Counter(collect_rows(ring_labels_df)) == {(ring, ring): 5 for ring in "abc"}
