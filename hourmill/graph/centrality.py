"""Graph centrality: PageRank and k-core."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmill.graph.nodes import (
    links_to_edges,
    symmetrize_edges,
    degrees,
    node_id,
    node_type,
)
from hourmill.operators.skew import SALT, find_hot_keys, replicate_per_salt, add_salt
from hourmill.sources.scratch import materialize, materialize_and_count, scratch_folder

ITERATIONS_PER_CHECKPOINT = 5


def compute_pagerank(
    links: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute the ``degree`` and PageRank ``score`` of each linked user and repository.

    Edges from hub nodes are salted once. The iterations between two checkpoints form a single
    query plan, which shuffles the edges once and then shuffles only the scores.
    """
    with scratch_folder(links.sparkSession, "rank") as scratch_dir:
        edges = materialize(links_to_edges(links), scratch_dir)
        directed_edges = symmetrize_edges(edges)
        hubs, n_hubs = materialize_and_count(
            find_hot_keys(directed_edges, ["node"], ["neighbour"]), scratch_dir
        )
        if n_hubs:
            directed_edges = add_salt(directed_edges, hubs, ["neighbour"])

        # Scores stay scaled by the node count and are normalized at the end.
        nodes, n_nodes = materialize_and_count(degrees(edges), scratch_dir)
        scores = nodes.withColumn("score", F.lit(1.0))
        for iteration in range(1, iterations + 1):
            contribs = scores.select(
                "node", (F.col("score") / F.col("degree")).alias("share")
            )
            if n_hubs:
                messages = directed_edges.join(
                    replicate_per_salt(contribs, hubs), ["node", SALT]
                )
            else:
                messages = directed_edges.join(contribs, "node")
            scores = messages.groupBy(F.col("neighbour").alias("node")).agg(
                F.count("*").alias("degree"),
                (1 - damping + damping * F.sum("share")).alias("score"),
            )
            if iteration % ITERATIONS_PER_CHECKPOINT == 0 and iteration < iterations:
                scores = materialize(scores, scratch_dir)
        normalized_score = (F.col("score") / max(n_nodes, 1)).alias("score")
        return materialize(
            scores.select(node_type(), node_id(), "degree", normalized_score)
        )


def find_k_core(links: DataFrame, min_degree: int = 3) -> DataFrame:
    """Return the nodes of the largest subgraph in which every degree is at least ``min_degree``.

    Uses iterative peeling. Degrees are computed once, and each iteration subtracts only the edges
    of the nodes it just removed. Those edges are pruned from the materialized edge list whenever
    the node count has halved.
    """
    is_low_degree = F.col("core_degree") < min_degree
    with scratch_folder(links.sparkSession, "core") as scratch_dir:
        edges = materialize(links_to_edges(links), scratch_dir)
        nodes = degrees(edges).withColumn("core_degree", F.col("degree"))
        nodes, n_low_degree = materialize_and_count(nodes, scratch_dir, is_low_degree)
        directed_edges = symmetrize_edges(edges)
        n_remaining = n_at_checkpoint = nodes.count()
        while n_low_degree:
            removed_edges = directed_edges.join(
                nodes.filter(is_low_degree).select("node"), "node", "left_semi"
            )
            degree_decrements = removed_edges.groupBy(
                F.col("neighbour").alias("node")
            ).count()
            remaining_nodes = nodes.filter(~is_low_degree).join(
                degree_decrements, "node", "left"
            )
            remaining_degree = F.col("core_degree") - F.zeroifnull("count")
            n_remaining -= n_low_degree
            nodes = remaining_nodes.withColumn("core_degree", remaining_degree).drop(
                "count"
            )
            nodes, n_low_degree = materialize_and_count(
                nodes, scratch_dir, is_low_degree
            )
            if n_low_degree and 2 * n_remaining <= n_at_checkpoint:
                directed_edges, n_at_checkpoint = (
                    materialize(
                        directed_edges.join(nodes, "node", "left_semi"), scratch_dir
                    ),
                    n_remaining,
                )
        return materialize(
            nodes.select(node_type(), node_id(), "core_degree", "degree")
        )
