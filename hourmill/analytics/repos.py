"""Reports on repositories and their owners."""

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourmill.functions.events import (
    FORK,
    PULL_REQUEST,
    PUSH,
    STAR,
    all_not_null,
    event_day,
    has_service_login,
    is_private,
    is_type,
)
from hourmill.functions.times import DAY, DayRange, explode_period_starts
from hourmill.operators.hours import events_within
from hourmill.operators.ordering import top_per_group
from hourmill.operators.skew import salted_join


def get_daily_top_repos(events: DataFrame, n: int) -> DataFrame:
    """Return each day's top ``n`` repositories by event count and their ``share`` of its events."""
    repo_counts = (
        events.filter(all_not_null("repo_id", "event_created_at"))
        .groupBy(event_day().alias("event_date"), "repo_id")
        .agg(
            F.count("*").alias("n_events"), F.count_distinct("user_id").alias("n_users")
        )
    )
    daily_totals = (
        events.filter(all_not_null("repo_id", "event_created_at"))
        .groupBy(event_day().alias("event_date"))
        .agg(F.count("*").alias("day_events"))
    )
    top_repos = top_per_group(
        repo_counts, ["event_date"], [F.desc("n_events"), "repo_id"], n
    )
    share = F.col("n_events") / F.col("day_events")
    return top_repos.join(daily_totals, "event_date").select(
        "event_date", "place", "repo_id", "n_events", "n_users", share.alias("share")
    )


def trending_repos(
    events: DataFrame,
    days: DayRange,
    lookback_days: int = 7,
    min_stars: int = 3,
    min_lift: float = 2.0,
) -> DataFrame:
    """Find the days on which a repository's star count spikes relative to the lookback window.

    ``lift`` is the day's star count divided by (lookback daily mean + 1). Adding one keeps the
    value finite for repositories with no prior stars.
    """
    scan_range = DayRange(days.start - lookback_days * DAY, days.end)
    lookback_window = (
        Window.partitionBy("repo_id")
        .orderBy(F.unix_date("event_date"))
        .rangeBetween(-lookback_days, -1)
    )
    lift = lookback_days * F.col("n_stars") / (F.col("prior_stars") + lookback_days)
    return (
        events_within(events, scan_range)
        .filter(is_type(STAR) & all_not_null("user_id", "repo_id"))
        .groupBy(event_day().alias("event_date"), "repo_id")
        .agg(F.count_distinct("user_id").alias("n_stars"))
        .withColumn(
            "prior_stars", F.coalesce(F.sum("n_stars").over(lookback_window), F.lit(0))
        )
        .withColumn("lift", lift)
        .filter(days.holds_day("event_date"))
        .filter((F.col("n_stars") >= min_stars) & (F.col("lift") >= min_lift))
    )


def owner_activity(events: DataFrame) -> DataFrame:
    """Aggregate weekly activity per owner.

    The owner is the part of ``repo_name`` before the first slash, with ASCII letters lowercased.
    """
    raw_owner = F.substring_index("repo_name", "/", 1)
    owner = F.translate(raw_owner, string.ascii_uppercase, string.ascii_lowercase)
    return (
        events.filter(
            all_not_null("event_created_at") & (F.instr("repo_name", "/") > 1)
        )
        .groupBy(F.trunc(event_day(), "week").alias("week_start"), owner.alias("owner"))
        .agg(
            F.count("*").alias("n_events"),
            F.count_distinct("repo_id").alias("n_repos"),
            F.count_distinct("user_id").alias("n_users"),
            F.count_if(is_private()).alias("n_private"),
            F.count_if(has_service_login()).alias("n_bot"),
        )
    )


def compute_contributor_concentration(events: DataFrame) -> DataFrame:
    """Compute each repository's top contributor share and core contributor count.

    Core contributors are the fewest users who account for at least half of the contributions.
    Contributors with equal counts are grouped into one tier. A repository with N contributions has
    fewer than sqrt(2N) tiers, so window partitions stay small regardless of contributor count.
    """
    tiers = (
        events.filter(is_type(PUSH, PULL_REQUEST) & all_not_null("repo_id", "user_id"))
        .groupBy("repo_id", "user_id")
        .agg(F.count("*").alias("each"))
        .groupBy("repo_id", "each")
        .agg(F.count("*").alias("n_users"), F.min("user_id").alias("first_user"))
        .withColumn("together", F.col("each") * F.col("n_users"))
    )
    repo_window = Window.partitionBy("repo_id")
    higher_tier_total = F.sum("together").over(
        repo_window.orderBy(F.desc("each"))
    ) - F.col("together")
    remaining = F.greatest(
        F.sum("together").over(repo_window) / 2 - higher_tier_total, F.lit(0)
    )
    return (
        tiers.withColumn(
            "n_core", F.least(F.ceil(remaining / F.col("each")), "n_users")
        )
        .groupBy("repo_id")
        .agg(
            F.sum("together").alias("n_contributions"),
            F.sum("n_users").alias("n_contributors"),
            F.max_by("first_user", "each").alias("top_user_id"),
            (F.max("each") / F.sum("together")).alias("top_share"),
            F.sum("n_core").alias("core_contributors"),
        )
    )


def contribution_funnel(events: DataFrame) -> DataFrame:
    """Count users per repository at each funnel stage: star, fork, then pull request."""
    user_repo_keys = ["user_id", "repo_id"]
    event_time = F.col("event_created_at")
    events = events.filter(all_not_null(*user_repo_keys, "event_created_at"))
    starred = (
        events.filter(is_type(STAR, PULL_REQUEST))
        .groupBy(user_repo_keys)
        .agg(
            F.min(F.when(is_type(STAR), event_time)).alias("first_star"),
            F.max(F.when(is_type(PULL_REQUEST), event_time)).alias("last_pull"),
        )
        .filter(all_not_null("first_star"))
    )
    forks = (
        events.filter(is_type(FORK))
        .select(*user_repo_keys, "event_created_at")
        .distinct()
    )
    forked = (
        salted_join(forks, starred, user_repo_keys, ["event_created_at"])
        .filter(event_time >= F.col("first_star"))
        .groupBy(user_repo_keys)
        .agg(
            F.max(F.when(event_time <= F.col("last_pull"), 3).otherwise(2)).alias(
                "stage"
            )
        )
    )
    stages = starred.select(*user_repo_keys, F.lit(1).alias("stage")).union(forked)
    return stages.groupBy("repo_id").agg(
        F.count_if(F.col("stage") == 1).alias("n_starred"),
        F.count_if(F.col("stage") >= 2).alias("n_forked"),
        F.count_if(F.col("stage") == 3).alias("n_contributed"),
    )


def roll_up_periods(repo_summary: DataFrame) -> DataFrame:
    """Roll up the daily summary into weekly and monthly totals per repository, across renames."""
    return (
        repo_summary.groupBy("aggregation_date", "repo_id")
        .agg(F.sum(F.coalesce("total_events", F.lit(0))).alias("n_events"))
        .select(
            explode_period_starts("aggregation_date", ("week", "month")),
            "repo_id",
            "n_events",
        )
        .groupBy("period", "period_start", "repo_id")
        .agg(
            F.sum("n_events").alias("total_events"),
            F.count("*").cast("int").alias("active_days"),
        )
    )
