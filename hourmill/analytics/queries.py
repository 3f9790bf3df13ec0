"""Named report queries that run against a snapshot directory."""

from pyspark.sql import DataFrame, SparkSession

from hourmill.analytics import names, payloads, repos, sketches, users
from hourmill.functions.times import DAY, DayRange
from hourmill.operators import set_joins
from hourmill.operators.activity import stars, user_repo_links, exclude_service_accounts
from hourmill.operators.skew import repartition_to_cores
from hourmill.schemas import REPO_SUMMARY, USER_SUMMARY
from hourmill.sources.snapshot import REPORTING_DAYS, Snapshot
from hourmill.sources.warehouse import Warehouse

# The first week of the reporting period is only used as the baseline for the second.
TRENDING_DAYS = DayRange(REPORTING_DAYS.start + 7 * DAY, REPORTING_DAYS.end)


def top_repos_daily(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the top ``n`` repositories by event count for each day."""
    return repos.get_daily_top_repos(Snapshot(spark, data_dir).fact, n)


def trending_repos(
    spark: SparkSession, data_dir: str, days: DayRange = TRENDING_DAYS
) -> DataFrame:
    """Find repositories whose daily star count spikes above their average for the prior week."""
    return repos.trending_repos(Snapshot(spark, data_dir).fact, days)


def owner_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly activity per repository owner, including private and bot event counts."""
    return repos.owner_activity(Snapshot(spark, data_dir).fact)


def repo_contributor_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each repository depends on its top contributors."""
    return repos.compute_contributor_concentration(Snapshot(spark, data_dir).fact)


def contribution_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per repository at each funnel stage: star, fork, then pull request."""
    return repos.contribution_funnel(Snapshot(spark, data_dir).fact)


def summary_period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the stored daily repository summary by week and by month."""
    return repos.roll_up_periods(Snapshot(spark, data_dir).stored(REPO_SUMMARY))


def repo_costar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repository pairs starred by at least two of the same users."""
    return set_joins.pairs_sharing_two_users(stars(Snapshot(spark, data_dir).fact))


def approx_similar_repos(
    spark: SparkSession, data_dir: str, min_jaccard: float = 0.5, min_users: int = 3
) -> DataFrame:
    """Find repository pairs whose user sets have a Jaccard similarity of at least ``min_jaccard``.

    Service accounts are excluded. The result has no false negatives.
    """
    events = Snapshot(spark, data_dir).fact
    links = exclude_service_accounts(user_repo_links(events), events)
    return set_joins.similar_pairs(links, min_jaccard, min_users).drop("n_common")


def repo_directory_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the repository directory from the fact table, then merge in the pending hours."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    names.merge_into_directory(warehouse, snapshot.fact)
    names.merge_into_directory(warehouse, snapshot.clean)
    return names.read_directory(warehouse)


def repo_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's name history with validity intervals."""
    return names.build_name_history(
        Snapshot(spark, data_dir).fact, "repo_id", "repo_name"
    )


def repo_name_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repositories that reused another repository's name."""
    return names.find_reused_names(Snapshot(spark, data_dir).fact)


def user_login_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's login name history with validity intervals."""
    return names.build_name_history(
        Snapshot(spark, data_dir).fact, "user_id", "user_login"
    )


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one engagement profile per user."""
    return users.user_profiles(Snapshot(spark, data_dir).fact)


def top_users_by_type(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Return the ``n`` most active users per event type, excluding declared service accounts."""
    return users.top_users_by_type(Snapshot(spark, data_dir).fact, n)


def active_users_rolling(
    spark: SparkSession, data_dir: str, days: DayRange = REPORTING_DAYS
) -> DataFrame:
    """Count new users and rolling 1-day, 7-day and 28-day active users for each day."""
    return users.count_rolling_active_users(Snapshot(spark, data_dir).fact, days)


def user_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention by first-seen cohort from the stored user summary."""
    return users.compute_retention_cohorts(
        Snapshot(spark, data_dir).stored(USER_SUMMARY)
    )


def user_activity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's longest streak of consecutive active days."""
    return users.compute_activity_streaks(Snapshot(spark, data_dir).fact)


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events, splitting on inactivity gaps longer than 30 minutes."""
    return users.sessionize_events(Snapshot(spark, data_dir).fact)


def hour_of_week_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate activity by weekday and hour, separately for human users and service accounts."""
    return users.hour_of_week_activity(Snapshot(spark, data_dir).fact)


def event_type_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count event type transitions between consecutive events from the same user."""
    return users.count_event_type_transitions(Snapshot(spark, data_dir).fact)


def push_commits_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract commits from raw push events, write them to a table and return its rows."""
    table = payloads.write_commits(
        Warehouse.temporary(spark), Snapshot(spark, data_dir).lines
    )
    return table.read().drop("archive_hour", "archive_date")


def pull_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pull request's outcome and time to first close from raw payloads."""
    return payloads.pull_request_outcomes(Snapshot(spark, data_dir).lines)


def issue_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each issue's time to first comment and time to first close from raw payloads."""
    lines = repartition_to_cores(Snapshot(spark, data_dir).table("issue_lines"))
    return payloads.issue_response_times(lines)


def approx_distinct_actives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users and repositories per day, week and month from stored HLL sketches."""
    events = Snapshot(spark, data_dir).fact
    sketch_table = sketches.upsert_daily_sketches(Warehouse.temporary(spark), events)
    return sketches.estimate_active_counts(sketch_table.read())


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of the event count per user."""
    return sketches.estimate_activity_quantiles(Snapshot(spark, data_dir).fact)


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users and repositories that account for at least 0.5% of events."""
    return sketches.find_heavy_hitters(Snapshot(spark, data_dir).fact)
