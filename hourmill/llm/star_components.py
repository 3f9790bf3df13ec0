"""Connected components by alternating large-star and small-star (Kiveris et al. 2014).

Edges point from a ``node`` to a smaller ``parent``. No step collects a node's neighbours: each
computes a minimum with partial aggregation and joins it back to the edges, so adaptive query
execution can split skewed join partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmill.operators.skew import reshuffle_for_skew_join
from hourmill.sources.filesystem import WorkFolder
from hourmill.sources.scratch import materialize


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return reshuffle_for_skew_join(
        edges.groupBy("node").agg(F.min("parent").alias("smallest"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    joined = edges.join(grandparents, "parent", "left")
    return joined.select("node", F.coalesce("smallest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    child = F.when(F.col("parent") == F.col("smallest"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined = edges.join(_get_min_parents(edges), "node")
    return joined.select(
        child.alias("node"), F.col("smallest").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, has_parent)"
    )
    is_inner = F.bool_or("has_parent") & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_inner.alias("is_inner"))
        .filter("is_inner")
        .isEmpty()
    )


def star_components(links: DataFrame, folder: WorkFolder) -> DataFrame:
    """Map each ``node`` of the ``a``-``b`` edges to ``parent``, the smallest node in its component.

    The smallest node itself has no row. Iterates until every component is a star, materializing
    each iteration in ``folder``.
    """
    edges = links.filter("a <> b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")
    )
    while True:
        edges = materialize(_small_star(_large_star(edges)), folder)
        if _is_star_forest(edges):
            return edges
