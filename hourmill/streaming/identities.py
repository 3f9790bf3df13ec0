"""Stateful streams keyed by id: event deduplication and user login name tracking."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmill.functions.events import all_not_null, latest_non_null
from hourmill.quality.fact_table import deduplicate_events
from hourmill.schemas import FACT_DDL
from hourmill.session import run_concurrently
from hourmill.sources.merging import MergeOnReadTable, merge_on_read_layout
from hourmill.sources.tables import Layout, Table
from hourmill.sources.warehouse import BY_ARCHIVE_DATE, Warehouse
from hourmill.streaming.runner import append_batch, run_stream

UNIQUE_EVENTS_LAYOUT = Layout(
    f"{FACT_DDL}, archive_date date, batch_id bigint",
    ("archive_date", "batch_id"),
    BY_ARCHIVE_DATE,
)
UNIDENTIFIED_EVENTS_LAYOUT = Layout(f"{FACT_DDL}, batch_id bigint", ("batch_id",))

USER_LOGINS_LAYOUT = merge_on_read_layout(
    "user_id string, user_login string, last_seen_at timestamp",
    key=("user_id", "user_login"),
)


def unique_events(warehouse: Warehouse) -> Table:
    """Return the table holding the first occurrence of each event id."""
    return warehouse.table("unique_events", UNIQUE_EVENTS_LAYOUT)


def unidentified_events(warehouse: Warehouse) -> Table:
    """Return the table of streamed events with a null id."""
    return warehouse.table("unidentified_events", UNIDENTIFIED_EVENTS_LAYOUT)


def _append_first_arrivals(
    warehouse: Warehouse, batch: DataFrame, batch_id: int
) -> None:
    """Append first occurrences and null-id events to their respective tables.

    Besides events, ``batch`` has a row with the running count ``n_so_far`` per duplicated id.
    """
    deduplicated_df = deduplicate_events(
        batch, is_copy=~all_not_null("n_so_far"), n_so_far=F.max("n_so_far")
    )
    # An id is new if and only if all its occurrences so far are in this batch.
    new_events_df = deduplicated_df.filter(
        F.col("n_copies") == F.coalesce("n_so_far", F.lit(1))
    )
    null_id_df = batch.filter(~all_not_null("event_id"))
    run_concurrently(
        warehouse.spark,
        partial(append_batch, unique_events(warehouse), new_events_df, batch_id),
        partial(append_batch, unidentified_events(warehouse), null_id_df, batch_id),
    )


def deduplicate(
    warehouse: Warehouse, events: DataFrame, every: timedelta | None = None
) -> None:
    """Append each event id's first occurrence to ``unique_events``, however late duplicates arrive.

    The state is one counter per id. ``dropDuplicates`` needs at least as much, keeps an arbitrary
    row within a batch instead of the earliest, and shuffles all duplicates of an id to one task.
    """
    duplicate_counts_df = (
        events.filter(all_not_null("event_id"))
        .groupBy("event_id")
        .agg(F.count("*").alias("n_so_far"))
        .filter("n_so_far > 1")
    )
    combined_df = events.unionByName(duplicate_counts_df, allowMissingColumns=True)
    run_stream(
        warehouse, "deduplicate", combined_df, _append_first_arrivals, "update", every
    )


def _login_table(warehouse: Warehouse) -> MergeOnReadTable:
    return MergeOnReadTable(
        warehouse.table("user_logins", USER_LOGINS_LAYOUT), {"last_seen_at": F.max}
    )


def user_logins(warehouse: Warehouse) -> DataFrame:
    """Return each user's latest login name, last-seen timestamp and distinct login name count."""
    by_user = _login_table(warehouse).read().groupBy("user_id")
    return by_user.agg(
        latest_non_null("user_login", "last_seen_at")["value"].alias("user_login"),
        F.max("last_seen_at").alias("last_seen_at"),
        F.count("*").cast("int").alias("n_logins"),
    )


def _upsert_logins(warehouse: Warehouse, batch: DataFrame, batch_id: int) -> None:
    by_login = batch.groupBy("user_id", "user_login")
    _login_table(warehouse).upsert(
        by_login.agg(F.max("event_created_at").alias("last_seen_at"))
    )


def track_logins(
    warehouse: Warehouse, events: DataFrame, every: timedelta | None = None
) -> None:
    """Maintain ``user_logins``. Each batch upserts one timestamp per user and login name."""
    columns = ("user_id", "user_login", "event_created_at")
    logins_df = events.filter(all_not_null(*columns)).select(*columns)
    run_stream(warehouse, "track_logins", logins_df, _upsert_logins, every=every)
