"""Named graph queries over a snapshot folder."""

from pyspark.sql import DataFrame, SparkSession

from hourmill.analytics.payloads import extract_fork_parents
from hourmill.functions.events import PULL_REQUEST, PUSH, STAR, all_not_null, is_type
from hourmill.graph import centrality, communities, components, forks, lockstep
from hourmill.operators.activity import user_repo_links
from hourmill.operators.parsing import to_fact_types
from hourmill.sources.snapshot import Snapshot


def collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of users and repositories linked by pushes and pull requests."""
    contributions = Snapshot(spark, data_dir).fact.filter(is_type(PUSH, PULL_REQUEST))
    return components.find_collaboration_networks(user_repo_links(contributions))


def repo_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank over the user-repository activity graph."""
    return centrality.compute_pagerank(user_repo_links(Snapshot(spark, data_dir).fact))


def collaboration_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 3-core of the user-repository graph, where each node has three or more neighbours."""
    return centrality.find_k_core(user_repo_links(Snapshot(spark, data_dir).fact))


def repo_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect densely connected communities of users and repositories."""
    return communities.find_communities(user_repo_links(Snapshot(spark, data_dir).fact))


def fork_family_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each fork in the raw payloads to its root repository, following forks of forks."""
    return forks.find_fork_roots(extract_fork_parents(Snapshot(spark, data_dir).lines))


def coordinated_star_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts that star the same repositories in lockstep, flagging suspicious ones.

    Includes stars from the snapshot's ``star_events`` table if it exists.
    """
    snapshot = Snapshot(spark, data_dir)
    events = snapshot.fact
    if snapshot.has("star_events"):
        events = events.unionByName(to_fact_types(snapshot.table("star_events")))
    stars = events.filter(is_type(STAR) & all_not_null("user_id", "repo_id"))
    return lockstep.find_lockstep_groups(
        stars.selectExpr("user_id", "repo_id", "event_created_at AS starred_at")
    )
