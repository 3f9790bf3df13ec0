"""Fact table views shared by multiple reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmill.functions.events import (
    STAR,
    all_not_null,
    event_day,
    has_service_login,
    is_type,
)
from hourmill.operators.skew import reshuffle_for_skew_join


def user_repo_links(events: DataFrame) -> DataFrame:
    """Return the distinct non-null pairs of ``user_id`` and ``repo_id``."""
    return (
        events.filter(all_not_null("user_id", "repo_id"))
        .select("user_id", "repo_id")
        .distinct()
    )


def stars(events: DataFrame) -> DataFrame:
    """Deduplicate stars by user and repository, keeping the earliest time as ``starred_at``."""
    return (
        events.filter(is_type(STAR) & all_not_null("user_id", "repo_id"))
        .groupBy("user_id", "repo_id")
        .agg(F.min("event_created_at").alias("starred_at"))
    )


def user_days(events: DataFrame) -> DataFrame:
    """Count events per user and ``event_date`` as ``n_events``. Inactive days have no row."""
    return (
        events.filter(all_not_null("user_id", "event_created_at"))
        .groupBy("user_id", event_day().alias("event_date"))
        .agg(F.count("*").alias("n_events"))
    )


def exclude_service_accounts(df: DataFrame, events: DataFrame) -> DataFrame:
    """Drop the rows of ``df`` whose user has a service account login anywhere in ``events``."""
    service_accounts = events.filter(has_service_login()).select("user_id").distinct()
    return df.join(reshuffle_for_skew_join(service_accounts), "user_id", "left_anti")
