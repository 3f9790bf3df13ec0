"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmill.graph.nodes import (
    REPO,
    USER,
    links_to_edges,
    symmetrize_edges,
    node_id,
    node_type,
)
from hourmill.operators.skew import salted_join, reshuffle_for_skew_join
from hourmill.sources.scratch import materialize, materialize_and_count, scratch_folder


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to its lowest-hash neighbour, or to that neighbour's candidate if lower.

    The second hop lets a hub and all its leaves converge on one leader in a single iteration.
    """
    sort_key = F.struct(F.xxhash64(F.lit(seed), "neighbour"), "neighbour")
    candidates = (
        symmetrize_edges(edges).groupBy("node").agg(F.min(sort_key).alias("pick"))
    )
    second_hop = reshuffle_for_skew_join(candidates.toDF("picked", "onward_pick"))
    return candidates.join(
        second_hop, F.col("pick.neighbour") == F.col("picked"), "left"
    ).select("node", F.least("pick", "onward_pick")["neighbour"].alias("component"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    return (
        edges.join(leaders.toDF("a", "x"), "a")
        .join(leaders.toDF("b", "y"), "b")
        .filter("x <> y")
        .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the ``a``-``b`` edges with a representative node as its ``component``.

    Each iteration contracts every node into its leader, leaving at most three quarters of the nodes
    on average. The graph keeps shrinking, and the iteration count is logarithmic even for a chain.
    """
    with scratch_folder(edges.sparkSession, "components") as folder:
        edges = materialize(edges, folder)
        levels, n_edges = [], None
        while n_edges != 0:
            levels.append(materialize(_choose_leaders(edges, len(levels)), folder))
            edges, n_edges = materialize_and_count(
                _contract_edges(edges, levels[-1]), folder
            )

        resolved = levels.pop()
        for level in reversed(levels):
            resolved = level.join(
                resolved.toDF("component", "final"), "component", "left"
            ).select("node", F.coalesce("final", "component").alias("component"))
        return materialize(resolved)


def find_collaboration_networks(links: DataFrame) -> DataFrame:
    """Label each linked user and repository with its component's smallest repository id and size."""
    members = connected_components(links_to_edges(links))
    is_repo = F.col("node").startswith(REPO)
    component_stats = members.groupBy("component").agg(
        F.min(F.when(is_repo, node_id())).alias("component_id"),
        F.count_if(F.col("node").startswith(USER)).alias("n_users"),
        F.count_if(is_repo).alias("n_repos"),
    )
    return salted_join(members, component_stats, ["component"], ["node"]).select(
        node_type(), node_id(), "component_id", "n_users", "n_repos"
    )
