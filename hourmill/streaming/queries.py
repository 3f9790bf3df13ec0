"""Streaming jobs as named queries: each consumes a snapshot table and returns its stored output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourmill.functions.events import all_not_null
from hourmill.plans.queries import restore_warehouse, stored_summaries
from hourmill.schemas import FACT_COLUMNS, USER_SUMMARY
from hourmill.sources.snapshot import Snapshot
from hourmill.sources.warehouse import Warehouse
from hourmill.streaming import identities, ingest, stars, summaries
from hourmill.streaming.runner import replay_in_order


def stream_late_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream pending clean events into the fact table and return the refreshed user summary."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = restore_warehouse(snapshot, [USER_SUMMARY], with_fact=True)
    ingest.append_and_refresh(warehouse, snapshot.stream("clean_events"))
    return warehouse.summary(USER_SUMMARY).read()


def stream_daily_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three summaries, maintained incrementally from the fact stream."""
    warehouse = Warehouse.temporary(spark)
    summaries.maintain_summaries(
        warehouse, Snapshot(spark, data_dir).stream("fact_events")
    )
    return stored_summaries(warehouse)


def stream_day_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts by event type, finalized 24 hours after each day ends."""
    warehouse = Warehouse.temporary(spark)
    replay_in_order(
        Snapshot(spark, data_dir).fact, partial(summaries.close_days, warehouse)
    )
    return summaries.closed_days(warehouse).read()


def stream_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the fact stream and return the first occurrence of each event id."""
    warehouse = Warehouse.temporary(spark)
    replay_in_order(
        Snapshot(spark, data_dir).fact, partial(identities.deduplicate, warehouse)
    )
    return identities.unique_events(warehouse).read().select(*FACT_COLUMNS)


def stream_user_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest login name, maintained incrementally from the fact stream."""
    warehouse = Warehouse.temporary(spark)
    identities.track_logins(warehouse, Snapshot(spark, data_dir).stream("fact_events"))
    return identities.user_logins(warehouse)


def stream_repo_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hour sliding windows in which a repository received at least three stars."""
    warehouse = Warehouse.temporary(spark)
    stars.flag_bursts(warehouse, Snapshot(spark, data_dir).stream("fact_events"))
    return stars.burst_alerts(warehouse).read().drop("window_date")


def stream_star_fork_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stars where the same user forked the repository within the following hour."""
    warehouse = Warehouse.temporary(spark)
    stars.match_stars_to_forks(
        warehouse, Snapshot(spark, data_dir).stream("fact_events")
    )
    return stars.star_fork_matches(warehouse).read().drop("batch_id")
