"""Daily counts from a stream of fact rows, either updated incrementally or published when final."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourmill.functions.events import any_of, event_day
from hourmill.functions.times import DAY, is_in_days
from hourmill.operators.hours import list_days
from hourmill.operators.summaries import (
    STACKED_KEY,
    merge_partial_counts,
    count_keyed_events,
    has_null_key,
    null_key_events,
    stack_summaries,
    unstack_summary,
)
from hourmill.schemas import EVENT_SUMMARY, FACT_DDL, Summary
from hourmill.session import run_concurrently
from hourmill.sources.tables import Layout, Table
from hourmill.sources.warehouse import Warehouse, summary_layout
from hourmill.streaming.runner import add_to_totals, append_batch, run_stream

_WIDE_COUNTS = ", ".join(f"{count} bigint" for count in EVENT_SUMMARY.counts)

RUNNING_TOTALS_LAYOUT = Layout(
    f"summary string, key_value string, key_name string, {_WIDE_COUNTS},"
    " last_batch_id bigint, aggregation_date date",
    partition_by=("aggregation_date",),
    sort_by=("summary",),
)
UNCOUNTED_EVENTS_LAYOUT = Layout(
    f"{FACT_DDL}, summary string, batch_id bigint", ("batch_id",)
)
LATE_EVENTS_LAYOUT = Layout(f"{FACT_DDL}, batch_id bigint", ("batch_id",))
OPEN_DAYS_LAYOUT = Layout(
    f"aggregation_date date, event_type string, {_WIDE_COUNTS}, clock bigint, batch_id bigint",
    partition_by=("batch_id",),
)


def uncounted_events(warehouse: Warehouse) -> Table:
    """Return the table of streamed events excluded from a ``summary`` due to a null key column."""
    return warehouse.table("uncounted_events", UNCOUNTED_EVENTS_LAYOUT)


def _add_batch_counts(warehouse: Warehouse, batch: DataFrame, batch_id: int) -> None:
    totals = warehouse.table("running_totals", RUNNING_TOTALS_LAYOUT)
    counts = stack_summaries(
        {s: count_keyed_events(batch, s) for s in warehouse.summaries}
    )
    quarantined = null_key_events(batch, warehouse.summaries)
    is_affected = is_in_days("aggregation_date", list_days(batch, event_day()))
    run_concurrently(
        warehouse.spark,
        partial(add_to_totals, totals, counts, STACKED_KEY, is_affected, batch_id),
        partial(append_batch, uncounted_events(warehouse), quarantined, batch_id),
    )

    def upsert(summary: Summary) -> None:
        summary_totals = unstack_summary(totals.read().filter(is_affected), summary)
        warehouse.summary(summary).upsert(summary_totals, is_affected)

    run_concurrently(
        warehouse.spark, *(partial(upsert, summary) for summary in warehouse.summaries)
    )


def maintain_summaries(
    warehouse: Warehouse, events: DataFrame, every: timedelta | None = None
) -> None:
    """Incrementally update the summaries from a stream, including arbitrarily late events.

    No watermark could safely evict a day, so running totals are stored in a table partitioned by
    date instead of in streaming state. Each batch reads and writes only the affected partitions.
    """
    # Batches are cached, so null out the columns that no count uses, except on quarantined rows.
    is_quarantined = any_of(map(has_null_key, warehouse.summaries))
    unused_cols = ("event_id", "user_login", "user_display_login", "repo_url")
    pruned = events.withColumns(
        {name: F.when(is_quarantined, F.col(name)) for name in unused_cols}
    )
    run_stream(warehouse, "maintain_summaries", pruned, _add_batch_counts, every=every)


def closed_days(warehouse: Warehouse) -> Table:
    """Return the table of final event-type counts for closed days."""
    return warehouse.table("closed_days", summary_layout(EVENT_SUMMARY))


def late_events(warehouse: Warehouse) -> Table:
    """Return the table of events that arrived after their day's deadline."""
    return warehouse.table("late_events", LATE_EVENTS_LAYOUT)


def _close_due_days(
    warehouse: Warehouse, batch: DataFrame, batch_id: int, grace: timedelta
) -> None:
    def is_past_deadline(day: Column, watermark: Column | int | None) -> Column:
        deadline = F.unix_seconds(day.cast("timestamp") + F.lit(DAY + grace))
        return F.coalesce(deadline <= watermark, F.lit(False))

    # Each batch saves state for the next: the counts for open days, plus one row whose ``clock``
    # column holds the watermark (the latest archive hour seen, in epoch seconds).
    open_days = warehouse.table("open_days", OPEN_DAYS_LAYOUT)
    prev_state = open_days.read().filter(F.col("batch_id") == batch_id - 1)
    arrival_time = F.unix_seconds("archive_hour")
    watermarks = prev_state.select(F.col("clock").alias("before"), "clock").union(
        batch.select(F.lit(None), arrival_time)
    )
    prev_watermark, new_watermark = watermarks.agg(
        F.max("before"), F.max("clock")
    ).first()

    is_late = is_past_deadline(
        event_day(), F.greatest(arrival_time, F.lit(prev_watermark))
    )
    on_time_counts = count_keyed_events(batch.filter(~is_late), EVENT_SUMMARY)
    prev_counts = prev_state.filter("aggregation_date IS NOT NULL").select(
        on_time_counts.columns
    )
    counts = merge_partial_counts(on_time_counts.union(prev_counts), EVENT_SUMMARY)
    day = F.col("aggregation_date")
    should_close = is_past_deadline(day, new_watermark) & ~is_past_deadline(
        day, prev_watermark
    )
    clock = warehouse.spark.range(1, numPartitions=1).select(
        F.lit(new_watermark).alias("clock")
    )
    next_state = counts.filter(~should_close).unionByName(
        clock, allowMissingColumns=True
    )
    run_concurrently(
        warehouse.spark,
        partial(
            closed_days(warehouse).replace_partitions,
            should_close,
            counts.filter(should_close),
        ),
        partial(append_batch, late_events(warehouse), batch.filter(is_late), batch_id),
        partial(append_batch, open_days, next_state, batch_id),
    )


def close_days(
    warehouse: Warehouse,
    events: DataFrame,
    grace: timedelta = DAY,
    every: timedelta | None = None,
) -> None:
    """Publish each day's event-type counts once the archive is ``grace`` past the end of that day.

    Progress is tracked by ``archive_hour`` because a single future-dated event would permanently
    advance an event-time watermark. Rows that arrive after the deadline go to ``late_events``.
    """
    run_stream(
        warehouse,
        "close_days",
        events,
        partial(_close_due_days, grace=grace),
        every=every,
    )
