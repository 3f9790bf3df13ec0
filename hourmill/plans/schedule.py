"""Scheduled loads and summary refreshes for events that arrive as a table of fact rows."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmill.functions.times import DAY, HOUR, as_utc, is_in_archive_hours
from hourmill.operators.hours import hours_to_df, list_hours
from hourmill.plans.ingest import ingest_log, loaded_hours
from hourmill.plans.load import store_facts
from hourmill.plans.refresh import refresh_due_days
from hourmill.sources.warehouse import Warehouse

# Archives are published some time after the hour ends, so only hours that started at least two
# hours ago are safe to load.
PUBLICATION_DELAY = 2 * HOUR


def run_scheduled(
    warehouse: Warehouse, events: DataFrame, run_at: datetime, wait: timedelta = DAY
) -> list[str]:
    """Load newly published hours from ``events`` and refresh summaries for the days that are due.

    An hour is logged as loaded only after it is written, and reloading overwrites it, so runs can
    safely be skipped, interrupted or repeated. Returns the refreshed days.
    """
    run_at = as_utc(run_at)
    published_events = events.filter(
        F.col("archive_hour") <= run_at - PUBLICATION_DELAY
    )
    new_hours = sorted(
        set(list_hours(published_events)) - set(list_hours(loaded_hours(warehouse)))
    )
    if new_hours:
        new_events = events.filter(F.col("archive_hour").isin(*new_hours))
        store_facts(warehouse, new_events, is_in_archive_hours(new_hours))
        log_columns = {"status": F.lit("loaded"), "logged_at": F.lit(run_at)}
        ingest_log(warehouse).append(
            hours_to_df(warehouse.spark, new_hours).withColumns(log_columns)
        )
    return refresh_due_days(warehouse, run_at, wait)
