"""User activity reports.

To avoid skew, no window partition holds all events of a high-volume account. Windows run over
daily or half-hourly aggregates, or over a single slice of the account's events.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourmill.functions.events import (
    all_not_null,
    event_day,
    has_service_login,
    is_private,
    is_public,
    latest_non_null,
)
from hourmill.functions.times import DayRange, time_slot
from hourmill.operators.activity import user_days, exclude_service_accounts
from hourmill.operators.ordering import with_position_and_neighbours, top_per_group
from hourmill.operators.skew import find_hot_keys, reshuffle_for_skew_join


def user_profiles(events: DataFrame) -> DataFrame:
    """Return each user's latest login, first and last event times, and activity counts."""
    events = events.filter(all_not_null("user_id", "event_created_at"))
    event_stats = (
        events.groupBy("user_id", "user_login")
        .agg(
            F.min("event_created_at").alias("first_seen_at"),
            F.max("event_created_at").alias("last_seen_at"),
            F.count("*").alias("n_events"),
            F.count_if(is_public()).alias("n_public"),
            F.count_if(is_private()).alias("n_private"),
        )
        .groupBy("user_id")
        .agg(
            latest_non_null("user_login", "last_seen_at")["value"].alias("user_login"),
            F.min("first_seen_at").alias("first_seen_at"),
            F.max("last_seen_at").alias("last_seen_at"),
            *(
                F.sum(column).alias(column)
                for column in ("n_events", "n_public", "n_private")
            ),
        )
    )
    distinct_counts = events.groupBy("user_id").agg(
        F.count_distinct(event_day()).cast("int").alias("active_days"),
        F.count_distinct("repo_id").alias("n_repos"),
    )
    return event_stats.join(distinct_counts, "user_id")


def top_users_by_type(events: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` most active users per event type, excluding declared service accounts."""
    counts = (
        events.filter(all_not_null("user_id", "event_type"))
        .groupBy("event_type", "user_id")
        .agg(F.count("*").alias("n_events"))
    )
    human_counts = exclude_service_accounts(counts, events)
    top_users = top_per_group(
        human_counts, ["event_type"], [F.desc("n_events"), "user_id"], n
    )
    return top_users.select("event_type", "place", "user_id", "n_events")


def count_rolling_active_users(
    events: DataFrame, days: DayRange, window_sizes: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Count each day's new users and exact distinct users over trailing ``window_sizes`` days.

    On each day, a user is counted once, via their most recent active day. Active days are first
    aggregated by how long they remain the most recent, so only that small aggregate is exploded
    across dates.
    """
    user_window = Window.partitionBy("user_id").orderBy("event_date")
    days_to_next = F.datediff(F.lead("event_date").over(user_window), "event_date")
    counts = (
        user_days(events.filter(F.col("event_created_at") < days.end_time))
        .withColumn("lasts", F.least(days_to_next, F.lit(max(window_sizes))))
        .withColumn("is_first", F.lag("event_date").over(user_window).isNull())
        .groupBy("event_date", "lasts", "is_first")
        .agg(F.count("*").alias("n_users"))
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("lasts") - 1)))
        .withColumn("event_date", F.date_add("event_date", "age"))
        .filter(days.holds_day("event_date"))
    )
    calendar = events.sparkSession.range(len(days.days), numPartitions=1).select(
        F.date_add(F.lit(days.start), F.col("id").cast("int")).alias("event_date")
    )
    metric_conditions = {
        f"active_{size}d": F.col("age") < size for size in window_sizes
    }
    metric_conditions["new_users"] = F.col("is_first") & (F.col("age") == 0)
    totals = [
        F.sum(F.when(condition, F.col("n_users")).otherwise(0)).alias(name)
        for name, condition in metric_conditions.items()
    ]
    return (
        counts.unionByName(calendar, allowMissingColumns=True)
        .groupBy("event_date")
        .agg(*totals)
    )


def compute_retention_cohorts(user_summary: DataFrame) -> DataFrame:
    """Compute retention after ``week_no`` weeks for cohorts defined by first active week."""
    user_weeks = (
        user_summary.filter("total_events > 0")
        .select("user_id", F.trunc("aggregation_date", "week").alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    )
    week_no = (F.datediff("week", "cohort_week") / 7).cast("int")
    cohort_size = F.max("n_active").over(Window.partitionBy("cohort_week"))
    return (
        user_weeks.groupBy("cohort_week", week_no.alias("week_no"))
        .agg(F.count("*").alias("n_active"))
        .select("cohort_week", "week_no", cohort_size.alias("cohort_size"), "n_active")
        .withColumn("retention", F.col("n_active") / F.col("cohort_size"))
    )


def compute_activity_streaks(events: DataFrame) -> DataFrame:
    """Count each user's streaks of consecutive active days and find the longest.

    Ties are broken by the earliest start date.
    """
    day_no = F.row_number().over(Window.partitionBy("user_id").orderBy("event_date"))
    longest = F.min_by(
        F.struct("days", "start", "end"), F.struct(-F.col("days"), "start")
    )
    return (
        user_days(events)
        .withColumn("streak", F.unix_date("event_date") - day_no)
        .groupBy("user_id", "streak")
        .agg(
            F.count("*").cast("int").alias("days"),
            F.min("event_date").alias("start"),
            F.max("event_date").alias("end"),
        )
        .groupBy("user_id")
        .agg(
            F.count("*").cast("int").alias("n_streaks"),
            *(
                longest[field].alias(f"longest_{field}")
                for field in ("days", "start", "end")
            ),
        )
    )


def _aggregate_visits(events: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate events by user, repository and time slot.

    Slots are ``gap`` long, so a session boundary cannot fall between events in the same slot.
    """
    slot = time_slot("event_created_at", gap).alias("slot")
    return events.groupBy("user_id", slot, "repo_id").agg(
        F.min("event_created_at").alias("first_at"),
        F.max("event_created_at").alias("last_at"),
        F.count("*").alias("n_events"),
    )


def _with_session_start(intervals: DataFrame, gap: timedelta) -> DataFrame:
    user_window = Window.partitionBy("user_id").orderBy("first_at")
    previous_end = F.max("last_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    within_gap = F.col("first_at") <= previous_end + F.lit(gap)
    marked = intervals.withColumn(
        "opens_at", F.when(within_gap, None).otherwise(F.col("first_at"))
    )
    return marked.withColumn("session_start", F.max("opens_at").over(user_window))


def _aggregate_sessions(visits: DataFrame) -> DataFrame:
    return visits.groupBy("user_id", "session_start").agg(
        F.max("last_at").alias("session_end"),
        F.sum("n_events").alias("n_events"),
        F.count_distinct("repo_id").alias("n_repos"),
    )


def sessionize_events(
    events: DataFrame, gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Group each user's events into sessions, split by inactivity longer than ``gap``.

    For most users, the window runs directly over their visits. For hot keys, it runs over time
    slots only to avoid skew, and each slot's session start is then joined back to the visits.
    """
    events = events.filter(all_not_null("user_id", "event_created_at"))
    hot_users = F.broadcast(
        find_hot_keys(events, ["user_id"], ["event_created_at", "repo_id"])
    )
    regular_visits = _with_session_start(
        _aggregate_visits(events.join(hot_users, "user_id", "left_anti"), gap), gap
    )

    slot_keys = ["user_id", "slot"]
    hot_visits = _aggregate_visits(events.join(hot_users, "user_id", "left_semi"), gap)
    slot_intervals = hot_visits.groupBy(slot_keys).agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
    )
    session_starts = _with_session_start(slot_intervals, gap).select(
        *slot_keys, "session_start"
    )
    return _aggregate_sessions(regular_visits).union(
        _aggregate_sessions(
            hot_visits.join(reshuffle_for_skew_join(session_starts), slot_keys)
        )
    )


def hour_of_week_activity(events: DataFrame) -> DataFrame:
    """Count events and distinct users by UTC weekday (1 is Monday), hour and ``is_bot``."""
    account_type_total = F.sum("n_events").over(Window.partitionBy("is_bot"))
    return (
        events.filter(all_not_null("event_created_at"))
        .groupBy(
            (F.weekday("event_created_at") + 1).alias("weekday"),
            F.hour("event_created_at").alias("hour_of_day"),
            has_service_login().alias("is_bot"),
        )
        .agg(
            F.count("*").alias("n_events"), F.count_distinct("user_id").alias("n_users")
        )
        .withColumn("share", F.col("n_events") / account_type_total)
    )


def count_event_type_transitions(events: DataFrame) -> DataFrame:
    """Count event type transitions between consecutive events of the same user."""
    order_cols = ["event_created_at", "event_id", "event_type"]
    distinct_events = (
        events.filter(all_not_null("user_id", "event_type", "event_created_at"))
        .groupBy("user_id", *order_cols)
        .agg(F.count("*").alias("n_copies"))
    )
    incoming_transition = F.struct(
        F.col("previous.event_type").alias("from_type"), F.lit(1).alias("n")
    )
    self_transitions = F.struct(
        F.col("event_type").alias("from_type"), (F.col("n_copies") - 1).alias("n")
    )
    from_type_total = F.sum("n_transitions").over(Window.partitionBy("from_type"))
    return (
        with_position_and_neighbours(distinct_events, ["user_id"], order_cols)
        .select(
            F.inline(F.array(incoming_transition, self_transitions)),
            F.col("event_type").alias("to_type"),
        )
        .filter("from_type IS NOT NULL AND n > 0")
        .groupBy("from_type", "to_type")
        .agg(F.sum("n").alias("n_transitions"))
        .withColumn("probability", F.col("n_transitions") / from_type_total)
    )
