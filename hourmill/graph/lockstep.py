"""Detect groups of accounts that star the same repositories at the same times.

A *wave* is a repository and a time window in which several accounts starred it. Windows overlap by
half, so stars that are close in time always share one. The account-wave graph is iteratively pruned
to its dense core: accounts in waves of several repositories, and waves with several such accounts.
This removes camouflage stars however they are interleaved with the others. Waves with similar
account sets are then clustered into rings. There are no pairwise account comparisons, so the cost
is linear in the number of stars, even for a ring of a million accounts.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourmill.functions.events import all_not_null
from hourmill.functions.times import HOUR, time_slot
from hourmill.graph.components import connected_components
from hourmill.graph.nodes import USER, node
from hourmill.operators.skew import (
    SALT,
    salted_join,
    with_distinct_count,
    with_group_size,
)
from hourmill.sources.filesystem import WorkFolder
from hourmill.sources.scratch import materialize, materialize_and_count, scratch_folder

# Stars within these intervals always share a wave. The shorter one finds rings on busy repositories.
REACHES = (timedelta(minutes=10), HOUR)

# Maximum number of pruned waves or accounts to broadcast. Above this, fall back to a full recount.
MAX_BROADCAST_KEYS = 250_000

_TRIOS_PER_WAVE = 32
_MEMBER = ("user_id", "repo_id", "wave", "wave_size")


@dataclass(frozen=True)
class DensityThresholds:
    """Thresholds that accounts and waves must meet to stay in a dense core.

    Each account must be in waves of at least ``min_repos`` repositories. Each wave must have at
    least ``min_accounts`` such accounts, making up at least ``min_share`` of all its accounts.
    """

    min_accounts: int
    min_repos: int
    min_share: float = 0.0


RING = DensityThresholds(min_accounts=4, min_repos=4, min_share=0.5)
COINCIDENCE = DensityThresholds(min_accounts=3, min_repos=2)


def _build_waves(stars: DataFrame, intervals: Sequence[timedelta]) -> DataFrame:
    wave_ids = (
        F.concat_ws(
            ":",
            F.lit(index),
            time_slot("starred_at", interval) + slot_offset,
            "repo_id",
        )
        for index, interval in enumerate(intervals)
        for slot_offset in (0, 1)
    )
    members = stars.select(
        "user_id", "repo_id", F.explode(F.array(*wave_ids)).alias("wave")
    )
    return (
        with_distinct_count(members, "wave", "user_id", "wave_size")
        .distinct()
        .select(*_MEMBER)
    )


def _filter_by_min_repos(
    members: DataFrame, thresholds: DensityThresholds
) -> DataFrame:
    """Keep rows whose account meets ``min_repos``, and add the surplus as ``spare_repos``.

    Also adds ``n_waves``, the number of waves per account and repository.
    """
    return (
        with_distinct_count(members.select(*_MEMBER), "user_id", "repo_id", "n_repos")
        .withColumn(
            "n_waves", F.count("*").over(Window.partitionBy("user_id", SALT, "repo_id"))
        )
        .select(
            *_MEMBER,
            "n_waves",
            (F.col("n_repos") - thresholds.min_repos).alias("spare_repos"),
        )
        .filter("spare_repos >= 0")
    )


def _with_account_slack(members: DataFrame, thresholds: DensityThresholds) -> DataFrame:
    """Add ``spare_accounts``, each wave's surplus over its minimum. It is negative for *sparse* waves."""
    required = F.greatest(
        F.lit(thresholds.min_accounts),
        F.ceil(thresholds.min_share * F.col("wave_size")),
    )
    counted = with_distinct_count(members, "wave", "user_id", "n_accounts")
    return counted.select(
        *members.columns, (F.col("n_accounts") - required).alias("spare_accounts")
    )


def _find_keys_exceeding_slack(
    removed: DataFrame, key: str, slack_column: str
) -> DataFrame:
    return (
        removed.groupBy(key, slack_column)
        .count()
        .filter(F.col("count") > F.col(slack_column))
        .select(key)
    )


def _cascade_removals(members: DataFrame, folder: WorkFolder) -> tuple[DataFrame, bool]:
    """Prune sparse waves, then any accounts and waves that fall below the thresholds as a result.

    Only removed rows are shuffled, to compare their counts with each account's or wave's slack.
    Returns the remaining rows and a convergence flag, which is false if the pruned keys exceeded
    ``MAX_BROADCAST_KEYS`` first.
    """
    remaining = dense_members = members.filter("spare_accounts >= 0")
    sparse_waves = initial_sparse = (
        members.filter("spare_accounts < 0").select("wave").distinct()
    )
    prev_n_pruned, n_pruned = None, 0
    while n_pruned != prev_n_pruned:
        sparse_waves, n_sparse = materialize_and_count(sparse_waves, folder)
        if n_sparse > MAX_BROADCAST_KEYS:
            return remaining, False
        removed_repos = (
            members.join(F.broadcast(sparse_waves), "wave", "left_semi")
            .groupBy("user_id", "spare_repos", "repo_id", "n_waves")
            .agg(F.count("*").alias("n_lost"))
            .filter("n_lost = n_waves")
        )
        prev_n_pruned = n_pruned
        pruned_users = _find_keys_exceeding_slack(
            removed_repos, "user_id", "spare_repos"
        )
        pruned_users, n_pruned = materialize_and_count(pruned_users, folder)
        if n_pruned > MAX_BROADCAST_KEYS:
            return remaining, False
        remaining = members.join(F.broadcast(sparse_waves), "wave", "left_anti")
        remaining = remaining.join(F.broadcast(pruned_users), "user_id", "left_anti")
        removed_members = dense_members.join(
            F.broadcast(pruned_users), "user_id", "left_semi"
        )
        sparse_waves = initial_sparse.union(
            _find_keys_exceeding_slack(removed_members, "wave", "spare_accounts")
        )
    return remaining, True


def _find_dense_core(
    members: DataFrame, thresholds: DensityThresholds, folder: WorkFolder
) -> DataFrame:
    """Prune ``members`` to the subgraph that meets ``thresholds``, stored clustered by wave.

    Rows are recounted and rewritten while each pass removes over 10% of them, so the total cost is
    a constant multiple of the first pass. The long tail of small removals avoids a full shuffle.
    """
    is_sparse = F.col("spare_accounts") < 0
    converged = False
    while not converged:
        members, n_members = materialize_and_count(
            _filter_by_min_repos(members, thresholds), folder
        )
        members = _with_account_slack(members, thresholds)
        members, n_sparse_rows = materialize_and_count(members, folder, is_sparse)
        if 0 < n_sparse_rows <= n_members / 10:
            members, converged = _cascade_removals(members, folder)
        else:
            members = members.filter(~is_sparse)
            converged = n_sparse_rows in (0, n_members)
    return members.select(*_MEMBER)


def _cluster_similar_waves(members: DataFrame) -> DataFrame:
    """Assign each ``wave`` a ``component`` shared by waves with similar account sets.

    Waves are linked when a MinHash band samples the same three accounts from both, so one or two
    shared accounts cannot merge two rings, or a ring with organic activity. Most bands occur in only
    one wave, so instead of making them nodes, each wave links to the smallest wave id in each band.
    """

    def minhash_band(band_index: int) -> Column:
        min_hashes = (
            F.min(F.xxhash64(F.lit(3 * band_index + i), "user_id")) for i in range(3)
        )
        return F.sort_array(F.array_distinct(F.array(*min_hashes)))

    signatures = members.groupBy("wave").agg(
        F.array(*map(minhash_band, range(_TRIOS_PER_WAVE))).alias("trios")
    )
    bands = signatures.select("wave", F.explode("trios").alias("trio")).filter(
        "size(trio) = 3"
    )
    bands = bands.selectExpr("wave", "trio[0] AS x", "trio[1] AS y", "trio[2] AS z")
    edges = bands.selectExpr(
        "wave AS a", "min(wave) OVER (PARTITION BY x, y, z) AS b"
    ).distinct()
    return connected_components(edges).withColumnRenamed("node", "wave")


def _with_connected_component(members: DataFrame) -> DataFrame:
    members = members.withColumn("node", node(USER, "user_id"))
    return members.join(
        connected_components(members.select("node", "wave").toDF("a", "b")), "node"
    )


def _find_dense_groups(
    members: DataFrame, thresholds: DensityThresholds, folder: WorkFolder
) -> DataFrame:
    """Return accounts that meet ``thresholds`` within a ``component``, with group statistics."""
    account_key = ["component", "user_id"]
    stars = materialize(members.select(*account_key, "repo_id").distinct(), folder)
    stars = with_group_size(stars, account_key, ["repo_id"], "n_lockstep_stars")
    stars = materialize(
        stars.filter(F.col("n_lockstep_stars") >= thresholds.min_repos), folder
    )
    groups = stars.groupBy("component").agg(
        F.min("user_id").alias("group_id"),
        F.min("repo_id").alias("first_repo_id"),
        F.count_distinct("user_id").alias("n_accounts"),
        F.count_distinct("repo_id").alias("n_repos"),
    )
    groups = groups.filter(F.col("n_accounts") >= thresholds.min_accounts)
    return salted_join(
        stars.drop("repo_id").distinct(), groups, ["component"], ["user_id"]
    )


def find_lockstep_groups(
    stars: DataFrame,
    intervals: Sequence[timedelta] = REACHES,
    ring: DensityThresholds = RING,
    coincidence: DensityThresholds = COINCIDENCE,
) -> DataFrame:
    """Find accounts that star in lockstep, returning one row per account and group.

    A group is identified by ``group_id`` and ``first_repo_id``, its smallest user and repository id.
    The account starred ``n_stars`` repositories, ``n_lockstep_stars`` of them with the group.

    Trending repositories also attract overlapping users, so only groups meeting the ``ring``
    thresholds are flagged ``is_suspicious``. The remaining accounts are grouped using the
    ``coincidence`` thresholds.
    """
    with scratch_folder(stars.sparkSession, "lockstep") as folder:
        stars = materialize(stars.filter(all_not_null("starred_at")), folder)
        min_wave_size = min(ring.min_accounts, coincidence.min_accounts)
        members = materialize(
            _build_waves(stars, intervals).filter(F.col("wave_size") >= min_wave_size),
            folder,
        )

        ring_core = _find_dense_core(members, ring, folder)
        rings = _find_dense_groups(
            ring_core.join(_cluster_similar_waves(ring_core), "wave"), ring, folder
        )
        rings = materialize(rings.withColumn("is_suspicious", F.lit(True)), folder)

        remaining = materialize(members.join(rings, "user_id", "left_anti"), folder)
        remaining = _with_connected_component(
            _find_dense_core(remaining, coincidence, folder)
        )
        coincidental_groups = _find_dense_groups(remaining, coincidence, folder)
        groups = rings.unionByName(
            coincidental_groups.withColumn("is_suspicious", F.lit(False))
        )

        star_counts = stars.groupBy("user_id").agg(
            F.count_distinct("repo_id").alias("n_stars")
        )
        count_columns = ("n_accounts", "n_repos", "n_lockstep_stars", "n_stars")
        columns = (
            "group_id",
            "first_repo_id",
            "user_id",
            *count_columns,
            "is_suspicious",
        )
        return materialize(groups.join(star_counts, "user_id").select(*columns))
