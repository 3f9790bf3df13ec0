"""User and repository community detection by bipartite modularity optimisation (Barber, 2007).

Modularity is the fraction of links within communities minus the fraction expected at random.
With repository assignments fixed, each user's best community is independent of other users', and
vice versa. Each side can therefore be reassigned in parallel without decreasing modularity.
Between sweeps, small communities merge into the neighbour with the highest modularity gain.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmill.operators.skew import salted_join, reshuffle_for_skew_join
from hourmill.session import run_concurrently
from hourmill.sources.filesystem import WorkFolder
from hourmill.sources.scratch import materialize, materialize_and_count, scratch_folder

_OTHER_SIDE = {"user_id": "repo_id", "repo_id": "user_id"}


def _with_shuffle_hint(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to ``df`` so that neither side of the join is broadcast.

    A compressed table of a million nodes looks small enough to broadcast, which would send it
    through the driver at every step of the search.
    """
    return df.hint("merge")


class _CommunitySearch:
    """Modularity search over one graph. Assignments have a node id, ``degree`` and ``community``."""

    def __init__(self, links: DataFrame, folder: WorkFolder):
        self.store = partial(materialize, folder=folder)
        self.links, n_links = materialize_and_count(links, folder)
        self.n_links = max(n_links, 1)
        degree_dfs = [
            self.links.groupBy(side).count().toDF(side, "degree")
            for side in _OTHER_SIDE
        ]
        stored = run_concurrently(
            links.sparkSession, *(partial(self.store, df) for df in degree_dfs)
        )
        self.degrees = dict(zip(_OTHER_SIDE, stored, strict=True))

    def seed_users(self) -> DataFrame:
        """Initialise each user's community to the hash of their highest-degree repository's id."""
        initial_community = F.max_by(
            F.xxhash64("repo_id"), F.struct("degree", "repo_id")
        )
        return self.store(
            self.links.join(_with_shuffle_hint(self.degrees["repo_id"]), "repo_id")
            .groupBy("user_id")
            .agg(initial_community.alias("community"), F.count("*").alias("degree"))
        )

    def move(self, side: str, fixed_assignment: DataFrame) -> DataFrame:
        """Reassign each node of ``side`` to maximise ``gain`` (observed minus expected links)."""
        expected = fixed_assignment.groupBy("community").agg(
            (F.sum("degree") / self.n_links).alias("chance")
        )
        gain = F.col("n_ties") - F.col("degree") * F.col("chance")
        return self.store(
            self.links.join(
                _with_shuffle_hint(fixed_assignment.drop("degree")), _OTHER_SIDE[side]
            )
            .groupBy(side, "community")
            .agg(F.count("*").alias("n_ties"))
            .join(_with_shuffle_hint(reshuffle_for_skew_join(expected)), "community")
            .join(_with_shuffle_hint(self.degrees[side]), side)
            .groupBy(side, "degree")
            .agg(F.max(F.struct(gain.alias("gain"), "community")).alias("best"))
            .select(side, "degree", "best.*")
        )

    def modularity(self, assignment: DataFrame) -> float:
        """Compute the modularity of an ``assignment`` returned by ``move``."""
        return (assignment.agg(F.sum("gain")).first()[0] or 0.0) / self.n_links

    def merge(self, users: DataFrame, repos: DataFrame) -> DataFrame:
        """Merge each community into its best neighbour, if larger, and return the user assignment."""
        degree_totals = self.store(
            users.select(
                "community",
                F.col("degree").alias("of_users"),
                F.lit(0).alias("of_repos"),
            )
            .union(repos.select("community", F.lit(0), "degree"))
            .groupBy("community")
            .agg(
                F.sum("of_users").alias("of_users"), F.sum("of_repos").alias("of_repos")
            )
        )
        size = (F.col("of_users") + F.col("of_repos")).alias("size")
        stats = degree_totals.select(
            "community", F.struct(size, "community", "of_users", "of_repos")
        )
        degree_products = F.expr(
            "double(a.of_users) * b.of_repos + double(b.of_users) * a.of_repos"
        )
        merges = (
            self.links.join(
                _with_shuffle_hint(users.selectExpr("user_id", "community AS x")),
                "user_id",
            )
            .join(
                _with_shuffle_hint(repos.selectExpr("repo_id", "community AS y")),
                "repo_id",
            )
            .filter("x <> y")
            .selectExpr("stack(2, x, y, y, x) AS (community, partner)")
            .groupBy("community", "partner")
            .agg(F.count("*").alias("n_ties"))
            .join(_with_shuffle_hint(stats.toDF("community", "a")), "community")
            .join(_with_shuffle_hint(stats.toDF("partner", "b")), "partner")
            .withColumn("gain", F.col("n_ties") - degree_products / self.n_links)
            .groupBy("community")
            .agg(
                F.max(F.struct("gain", F.expr("b > a AS is_larger"), "partner")).alias(
                    "best"
                )
            )
            .filter("best.gain > 0 AND best.is_larger")
        )
        merged_community = F.coalesce("best.partner", "community").alias("community")
        joined = users.join(
            _with_shuffle_hint(reshuffle_for_skew_join(merges)), "community", "left"
        )
        return self.store(joined.select("user_id", "degree", merged_community))


def find_communities(links: DataFrame, min_gain: float = 0.01) -> DataFrame:
    """Label each linked user and repository with its community's smallest repository id and size.

    Stops when a merge and the following sweep improve modularity by at most ``min_gain``.
    """
    with scratch_folder(links.sparkSession, "communities") as folder:
        search = _CommunitySearch(links, folder)
        repos = search.move("repo_id", search.seed_users())
        users = search.move("user_id", repos)
        modularity, gain = search.modularity(users), None
        while gain is None or gain > min_gain:
            next_repos = search.move("repo_id", search.merge(users, repos))
            next_users = search.move("user_id", next_repos)
            gain = search.modularity(next_users) - modularity
            if gain > 0:
                repos, users, modularity = next_repos, next_users, modularity + gain

        members = users.select(
            F.lit("user").alias("node_type"), "user_id", "community"
        ).union(repos.select(F.lit("repo"), "repo_id", "community"))
        members = materialize(members.withColumnRenamed("user_id", "node_id"))
    is_repo = F.col("node_type") == "repo"
    communities = members.groupBy("community").agg(
        F.min(F.when(is_repo, F.col("node_id"))).alias("community_id"),
        F.count_if(~is_repo).alias("n_users"),
        F.count_if(is_repo).alias("n_repos"),
    )
    return salted_join(members, communities, ["community"], ["node_id"]).drop(
        "community"
    )
