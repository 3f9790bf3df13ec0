"""Exact set similarity joins on the user sets of repositories, using prefix filtering.

Users are ordered by ascending degree (number of repositories). Two sets with enough overlap must
share a user in their prefixes (Chaudhuri, Ganti and Kaushik, ICDE 2006), so only prefix users
generate candidate pairs. A user active in nearly every repository sorts last in each set and
generates no candidates, but is still counted when the candidates are verified.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourmill.operators.skew import salted_join, with_group_size
from hourmill.sources.scratch import materialize

REPOS_PER_TILE = 1_000


def _with_user_degree(links: DataFrame) -> DataFrame:
    """Deduplicate links and add ``reach``, the user's degree (number of repositories)."""
    distinct_links = links.select("repo_id", "user_id").distinct()
    return materialize(
        with_group_size(distinct_links, ["user_id"], ["repo_id"], "reach")
    )


def _multi_repo_user_links(links: DataFrame, repo_stats: DataFrame) -> DataFrame:
    """Join the links of users with multiple repositories to per-repository statistics."""
    return salted_join(links.filter("reach > 1"), repo_stats, ["repo_id"], ["user_id"])


def _generate_candidate_pairs(
    left: DataFrame, right: DataFrame, *columns: str
) -> DataFrame:
    """Join prefix entries on user to produce structs ``a`` < ``b`` of the given ``columns``.

    The join key is salted with ``tile`` so that a high-degree user's pairs are spread across tasks.
    """
    n_salts = F.ceil(F.col("reach") / REPOS_PER_TILE).cast("int")
    salt = F.pmod(F.hash("repo_id"), n_salts)
    all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    a = left.select("user_id", salt.alias("tile"), F.struct(*columns).alias("a"))
    b = right.select("user_id", all_salts.alias("tile"), F.struct(*columns).alias("b"))
    return a.join(b, ["user_id", "tile"]).filter("a < b")


def _to_jaccard_pairs(overlaps: DataFrame) -> DataFrame:
    union_size = F.col("size_a") + F.col("size_b") - F.col("n_common")
    return overlaps.select(
        F.least("id_a", "id_b").alias("repo_a"),
        F.greatest("id_a", "id_b").alias("repo_b"),
        "n_common",
        (F.col("n_common") / union_size).alias("jaccard"),
    )


def _pair_columns() -> list[Column]:
    return [
        F.col(f"{side}.{field}").alias(f"{name}_{side}")
        for side in "ab"
        for field, name in (("repo_id", "id"), ("size", "size"))
    ]


def pairs_sharing_two_users(links: DataFrame) -> DataFrame:
    """Find repository pairs with at least two users in common.

    The result has ``repo_a`` < ``repo_b``, ``n_common`` and ``jaccard``. Each set's prefix contains
    all but its last user. The only common user the prefixes can miss is the earlier of the two last
    users, which is checked with one lookup per pair.
    """
    links = _with_user_degree(links)
    repo_stats = links.groupBy("repo_id").agg(
        F.count("*").alias("size"), F.max(F.struct("reach", "user_id")).alias("last")
    )
    prefixes = _multi_repo_user_links(links, repo_stats).filter(
        "user_id <> last.user_id"
    )
    prefix_overlaps = (
        _generate_candidate_pairs(prefixes, prefixes, "last", "repo_id", "size")
        .groupBy(*_pair_columns(), F.col("a.last.user_id").alias("user_id"))
        .agg(F.count("*").alias("in_prefixes"))
    )
    repo_b_users = links.select(
        F.col("repo_id").alias("id_b"), "user_id", F.lit(1).alias("in_b")
    )
    overlaps = prefix_overlaps.join(
        repo_b_users, ["id_b", "user_id"], "left"
    ).withColumn("n_common", F.col("in_prefixes") + F.coalesce("in_b", F.lit(0)))
    return _to_jaccard_pairs(overlaps.filter("n_common >= 2"))


def similar_pairs(links: DataFrame, min_jaccard: float, min_size: int) -> DataFrame:
    """Find repository pairs whose user sets meet the ``min_jaccard`` and ``min_size`` thresholds.

    The result has ``repo_a`` < ``repo_b``, ``n_common`` and ``jaccard``. The smaller set in a pair
    must share a larger fraction of its users, so it gets the shorter prefix (Xiao, Wang, Lin and
    Yu, WWW 2008).
    """
    links = _with_user_degree(links)

    def max_prefix_degree(min_overlap_ratio: float) -> Column:
        min_overlap = F.ceil(F.col("size") * min_overlap_ratio - 1e-6)
        return F.max(
            F.when(F.col("n_before") <= F.col("size") - min_overlap, F.col("reach"))
        )

    # Prefixes end at a degree threshold, so the window runs over a histogram, not a full user set.
    repo_window = Window.partitionBy("repo_id")
    repo_stats = (
        links.groupBy("repo_id", "reach")
        .agg(F.count("*").alias("n"))
        .withColumn(
            "n_before", F.sum("n").over(repo_window.orderBy("reach")) - F.col("n")
        )
        .withColumn("size", F.sum("n").over(repo_window))
        .filter(F.col("size") >= min_size)
        .groupBy("repo_id", "size")
        .agg(
            max_prefix_degree(2 * min_jaccard / (1 + min_jaccard)).alias("short_reach"),
            max_prefix_degree(min_jaccard).alias("long_reach"),
        )
    )
    prefixes = materialize(
        _multi_repo_user_links(links, repo_stats).filter("reach <= long_reach")
    )
    candidates = (
        _generate_candidate_pairs(
            prefixes.filter("reach <= short_reach"), prefixes, "size", "repo_id"
        )
        .filter(F.col("a.size") / F.col("b.size") >= min_jaccard)
        .select(_pair_columns())
        .distinct()
    )
    shared_links = links.filter("reach > 1")
    overlaps = (
        candidates.join(
            shared_links.select(F.col("repo_id").alias("id_a"), "user_id"), "id_a"
        )
        .join(
            shared_links.select(F.col("repo_id").alias("id_b"), "user_id"),
            ["id_b", "user_id"],
        )
        .groupBy(candidates.columns)
        .agg(F.count("*").alias("n_common"))
    )
    return _to_jaccard_pairs(overlaps).filter(F.col("jaccard") >= min_jaccard)
