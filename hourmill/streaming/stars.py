"""Streaming jobs on star events: burst detection and star-to-fork matching."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmill.functions.events import FORK, STAR, all_not_null, is_type
from hourmill.functions.times import HOUR, is_in_days, time_slot
from hourmill.operators.hours import list_days
from hourmill.sources.tables import Layout, Table
from hourmill.sources.warehouse import Warehouse
from hourmill.streaming.runner import add_to_totals, append_batch, run_stream

QUARTER_HOUR = timedelta(minutes=15)

STAR_COUNTS_LAYOUT = Layout(
    "repo_id string, quarter_start timestamp, n_stars bigint, last_batch_id bigint, star_date date",
    partition_by=("star_date",),
    derived={"star_date": "to_date(quarter_start)"},
)
BURST_ALERTS_LAYOUT = Layout(
    "repo_id string, window_start timestamp, window_end timestamp, n_stars bigint,"
    " window_date date",
    partition_by=("window_date",),
    derived={"window_date": "to_date(window_start)"},
    key=("repo_id", "window_start"),
)
STARS_AND_FORKS_LAYOUT = Layout(
    "user_id string, repo_id string, event_type string, event_created_at timestamp,"
    " event_date date, batch_id bigint",
    partition_by=("event_date", "batch_id"),
    derived={"event_date": "to_date(event_created_at)"},
)
MATCHES_LAYOUT = Layout(
    "user_id string, repo_id string, starred_at timestamp, forked_at timestamp, batch_id bigint",
    partition_by=("batch_id",),
)


def burst_alerts(warehouse: Warehouse) -> Table:
    """Return the table of windows in which a repository reached the star threshold."""
    return warehouse.table("burst_alerts", BURST_ALERTS_LAYOUT)


def star_counts(warehouse: Warehouse) -> Table:
    """Return the table of star counts per repository and 15-minute slot."""
    return warehouse.table("star_counts", STAR_COUNTS_LAYOUT)


def _detect_bursts(counts: DataFrame, time_col: str, min_stars: int) -> DataFrame:
    return (
        counts.groupBy("repo_id", F.window(time_col, "1 hour", "15 minutes"))
        .agg(F.sum("n_stars").alias("n_stars"))
        .filter(F.col("n_stars") >= min_stars)
        .withColumns(
            {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
        )
        .drop("window")
    )


def _upsert_alerts(warehouse: Warehouse, alerts: DataFrame, batch_id: int) -> None:
    days = list_days(alerts, F.to_date("window_start"))
    burst_alerts(warehouse).upsert(alerts, is_in_days("window_date", days))


def _recount_alerts(
    warehouse: Warehouse, batch: DataFrame, batch_id: int, min_stars: int
) -> None:
    """Merge a batch into ``star_counts`` and recompute the alerts for the affected days."""
    slot = time_slot("event_created_at", QUARTER_HOUR)
    slot_start = F.timestamp_seconds(slot * QUARTER_HOUR.seconds)
    counts = batch.select("repo_id", slot_start.alias("quarter_start"), "n_stars")
    # A star's first window may start the day before, and a day's last windows end the day after.
    first_day = F.to_date(slot_start - F.lit(HOUR - QUARTER_HOUR))
    star_day = F.to_date(slot_start)
    affected_days = list_days(batch, F.explode(F.array(first_day, star_day)))
    input_days = list_days(
        batch, F.explode(F.array(first_day, star_day, F.date_add(star_day, 1)))
    )

    totals = star_counts(warehouse)
    key = ("repo_id", "quarter_start")
    add_to_totals(totals, counts, key, is_in_days("star_date", affected_days), batch_id)
    input_counts = totals.read().filter(is_in_days("star_date", input_days))
    alerts = _detect_bursts(input_counts, "quarter_start", min_stars)
    is_affected = is_in_days("window_date", affected_days)
    alerts = alerts.withColumn("window_date", F.to_date("window_start")).filter(
        is_affected
    )
    burst_alerts(warehouse).replace_partitions(is_affected, alerts)


def flag_bursts(
    warehouse: Warehouse,
    events: DataFrame,
    min_stars: int = 3,
    max_lateness: timedelta | None = None,
    every: timedelta | None = None,
) -> None:
    """Maintain ``burst_alerts`` over one-hour windows that slide every 15 minutes.

    By default, arbitrarily late stars are counted, so streaming state would grow without bound.
    Counts are stored in ``star_counts`` instead, and each batch reads only the date partitions
    around its events. With ``max_lateness``, open windows are kept in streaming state, a watermark
    evicts old ones, and stars that arrive too late are dropped. Use only one mode per warehouse.
    """
    columns = ("repo_id", "event_created_at")
    stars = events.filter(is_type(STAR) & all_not_null(*columns))
    stars = stars.select(*columns, F.lit(1).alias("n_stars"))
    if max_lateness is None:
        handler = partial(_recount_alerts, min_stars=min_stars)
        run_stream(warehouse, "count_stars", stars, handler, every=every)
    else:
        on_time = stars.withWatermark(
            "event_created_at", f"{max_lateness.total_seconds()} seconds"
        )
        alerts = _detect_bursts(on_time, "event_created_at", min_stars)
        run_stream(
            warehouse, "flag_timely_bursts", alerts, _upsert_alerts, "update", every
        )


def star_fork_matches(warehouse: Warehouse) -> Table:
    """Return the table of stars soon followed by a fork with the same user and repository."""
    return warehouse.table("star_fork_matches", MATCHES_LAYOUT)


def _append_matches(
    warehouse: Warehouse, batch: DataFrame, batch_id: int, within: timedelta
) -> None:
    event_ts = F.col("event_created_at")
    history = warehouse.table("stars_and_forks", STARS_AND_FORKS_LAYOUT)
    append_batch(history, batch.distinct(), batch_id)

    day_range = F.sequence(
        F.to_date(event_ts - F.lit(within)), F.to_date(event_ts + F.lit(within))
    )
    candidates = (
        history.read()
        .filter(is_in_days("event_date", list_days(batch, F.explode(day_range))))
        .groupBy(batch.columns)
        .agg((F.min("batch_id") == batch_id).alias("is_new"))
    )

    def build_join_side(
        event_type: str, action: str, slot_offsets: list[int]
    ) -> DataFrame:
        slots = F.array(
            *(time_slot(event_ts, within) + offset for offset in slot_offsets)
        )
        return candidates.filter(is_type(event_type)).select(
            "user_id",
            "repo_id",
            F.explode(slots).alias("slot"),
            event_ts.alias(f"{action}_at"),
            F.col("is_new").alias(f"newly_{action}"),
        )

    matches = (
        build_join_side(STAR, "starred", [0, 1])
        .join(build_join_side(FORK, "forked", [0]), ["user_id", "repo_id", "slot"])
        .filter(
            F.col("forked_at").between(
                F.col("starred_at"), F.col("starred_at") + F.lit(within)
            )
        )
        .filter("newly_starred OR newly_forked")
    )
    append_batch(star_fork_matches(warehouse), matches, batch_id)


def match_stars_to_forks(
    warehouse: Warehouse,
    events: DataFrame,
    within: timedelta = HOUR,
    every: timedelta | None = None,
) -> None:
    """Match stars to forks at most ``within`` later, appending each pair once both have arrived.

    Either event can be arbitrarily late, so a stream-stream join would need unbounded state. Events
    are stored in a table partitioned by date instead, and each batch reads only the partitions
    around its events.
    """
    columns = ("user_id", "repo_id", "event_type", "event_created_at")
    stars_and_forks = events.filter(
        is_type(STAR, FORK) & all_not_null(*columns)
    ).select(*columns)
    handler = partial(_append_matches, within=within)
    run_stream(warehouse, "match_stars_to_forks", stars_and_forks, handler, every=every)
