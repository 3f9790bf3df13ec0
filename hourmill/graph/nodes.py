"""Helpers for the user-repository graph, whose node keys are ids with a one-letter type prefix."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

USER, REPO = "u", "r"


def node(prefix: str, id_column: str) -> Column:
    """Build a node key from a type prefix and a user or repository id."""
    return F.concat(F.lit(prefix), id_column)


def node_id() -> Column:
    """Extract the user or repository id from the ``node`` column."""
    return F.substr("node", F.lit(2)).alias("node_id")


def node_type() -> Column:
    """Return 'user' or 'repo' based on the prefix of the ``node`` column."""
    return (
        F.when(F.col("node").startswith(USER), "user")
        .otherwise("repo")
        .alias("node_type")
    )


def links_to_edges(links: DataFrame) -> DataFrame:
    """Convert links to edges from user node ``a`` to repository node ``b``."""
    return links.select(
        node(USER, "user_id").alias("a"), node(REPO, "repo_id").alias("b")
    )


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge in both directions as ``node`` and ``neighbour``."""
    return edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")


def degrees(edges: DataFrame, output_column: str = "degree") -> DataFrame:
    """Count the edges incident to each ``node``."""
    return (
        symmetrize_edges(edges).groupBy("node").agg(F.count("*").alias(output_column))
    )
