"""Repository recommendations based on MinHash clustering of users (Das et al., WWW 2007).

Each hash function assigns a user to one community, identified by their starred repository with the
minimum hash. Two users share a community with probability equal to the Jaccard similarity of their
stars. Users are recommended the most starred repositories in their communities. No pairwise
comparison of users or repositories is needed, so the cost is linear in the number of stars.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourmill.operators.ordering import with_position_and_neighbours, top_per_group
from hourmill.sources.scratch import materialize


def _top_candidates(candidates: DataFrame, n: int) -> DataFrame:
    return top_per_group(candidates, ["user_id"], [F.desc("score"), "repo_id"], n)


def assign_communities(stars: DataFrame, n_hashes: int) -> DataFrame:
    """Assign users to MinHash communities and count the hashes that produce each assignment."""
    argmins = (
        F.min_by("repo_id", F.xxhash64(F.lit(seed), "repo_id"))
        for seed in range(n_hashes)
    )
    signatures = stars.groupBy("user_id").agg(F.array(*argmins).alias("communities"))
    assignments = signatures.select(
        "user_id", F.explode("communities").alias("community")
    )
    return assignments.groupBy("user_id", "community").agg(
        F.count("*").alias("n_hashes")
    )


def top_repos_per_community(
    stars: DataFrame, memberships: DataFrame, n: int
) -> DataFrame:
    """Return the ``n`` most starred repositories per community, each with a ``weight``.

    Repositories starred by only one member are excluded. Large communities are down-weighted
    because they are a weaker signal of each member's interests.
    """
    counts = memberships.join(stars, "user_id").groupBy("community", "repo_id").count()
    top_n = top_per_group(
        counts.filter("count > 1"), ["community"], [F.desc("count"), "repo_id"], n
    )
    sizes = memberships.groupBy("community").agg(F.count("*").alias("size"))
    weight = F.col("count") / F.sqrt("size")
    return top_n.join(sizes, "community").select(
        "community", "repo_id", weight.alias("weight")
    )


def _rank_by_stars(star_counts: DataFrame) -> DataFrame:
    """Return each repository's 1-based ``rank`` by descending star count.

    Only the star count histogram goes to a single partition; N stars yield under sqrt(2N) rows.
    """
    offset = F.sum("count").over(Window.orderBy(F.desc("n_stars"))) - F.col("count")
    rank_offsets = (
        star_counts.groupBy("n_stars").count().select("n_stars", offset.alias("ahead"))
    )
    return (
        with_position_and_neighbours(star_counts, ["n_stars"], ["repo_id"])
        .join(rank_offsets, "n_stars")
        .select("repo_id", (F.col("ahead") + F.col("position")).alias("rank"))
    )


def _popular_candidates(stars: DataFrame, ranks: DataFrame, n: int) -> DataFrame:
    """Return a superset of the ``n`` most popular repositories each user has not starred.

    Each of those is in the top ``n`` ranks or within ``n`` ranks after one the user starred.
    Scores are at most 0, so these candidates always rank below personalized ones.
    """
    starred_ranks = stars.join(ranks, "repo_id").select("user_id", "rank")
    start_ranks = starred_ranks.union(stars.select("user_id", F.lit(0)).distinct())
    next_ranks = F.explode(F.sequence(F.col("rank") + 1, F.col("rank") + n))
    return (
        start_ranks.select("user_id", next_ranks.alias("rank"))
        .distinct()
        .join(ranks, "rank")
        .select("user_id", "repo_id", (1 / F.col("rank") - 1).alias("score"))
    )


def recommend(stars: DataFrame, n: int = 10, n_hashes: int = 16) -> DataFrame:
    """Recommend the top ``n`` repositories that each user in ``stars`` has not starred.

    A candidate's score is the weighted sum of its weights in the user's communities. Users with
    fewer than ``n`` candidates fall back to the most starred repositories for the remainder.
    """
    keys = ["user_id", "repo_id"]
    stars = materialize(stars.select(keys))
    star_counts = materialize(
        stars.groupBy("repo_id").agg(F.count("*").alias("n_stars"))
    )
    memberships = materialize(assign_communities(stars, n_hashes))
    # Take more than n per community, since already starred repositories are filtered out later.
    top_repos = materialize(top_repos_per_community(stars, memberships, 3 * n))
    # Decimal sums are order-independent, which keeps ties deterministic across runs.
    contribution = (F.col("weight") * F.col("n_hashes") / n_hashes).cast(
        "decimal(18, 9)"
    )
    grouped_candidates = memberships.join(top_repos, "community").groupBy(keys)
    scored = grouped_candidates.agg(F.sum(contribution).cast("double").alias("score"))
    personalized = materialize(
        _top_candidates(scored.join(stars, keys, "left_anti"), n)
    )

    fallback_stars = stars.join(
        personalized.filter(F.col("place") == n), "user_id", "left_anti"
    )
    fallbacks = _popular_candidates(
        fallback_stars, materialize(_rank_by_stars(star_counts)), n
    )
    fallbacks = fallbacks.join(
        stars.union(personalized.select(keys)), keys, "left_anti"
    )
    return _top_candidates(personalized.drop("place").unionByName(fallbacks), n).select(
        "user_id", "place", "repo_id", "score"
    )
