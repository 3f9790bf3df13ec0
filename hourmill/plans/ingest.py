"""Hourly ingestion: fetch archives into the raw layer, clean them and load the fact table.

Each step processes a batch of hours and overwrites its existing output for those hours. The job
is therefore idempotent, and a run interrupted at any step can be recovered by rerunning it.
"""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmill.functions.times import is_in_archive_hours, utc_hour
from hourmill.operators import parsing
from hourmill.operators.hours import (
    hours_to_df,
    hours_between,
    list_hours,
    filter_latest_revisions,
)
from hourmill.operators.records import typed_records
from hourmill.plans.load import replace_hours
from hourmill.plans.refresh import refresh_stale_days
from hourmill.schemas import FACT_COLUMNS
from hourmill.session import persisted, run_concurrently
from hourmill.sources import archives
from hourmill.sources.archives import ArchiveSource
from hourmill.sources.tables import Layout, Table
from hourmill.sources.warehouse import BY_ARCHIVE_MONTH, Warehouse

INGEST_LOG_LAYOUT = Layout(
    "archive_hour timestamp, status string, n_lines bigint, n_bytes bigint, error string,"
    " logged_at timestamp, archive_month date",
    partition_by=("archive_month",),
    derived=BY_ARCHIVE_MONTH,
)


def ingest_log(warehouse: Warehouse) -> Table:
    """Return the ingest log table, which has one row per archive hour and attempt.

    The status is 'loaded', 'missing', 'empty' or 'failed'.
    """
    return warehouse.table("ingest_log", INGEST_LOG_LAYOUT)


def loaded_hours(warehouse: Warehouse) -> DataFrame:
    """Return the ``archive_hour`` of every ingest log entry with status 'loaded'."""
    return (
        ingest_log(warehouse)
        .read_settled()
        .filter("status = 'loaded'")
        .select("archive_hour")
    )


def parse_and_quarantine(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Quarantine malformed raw ``lines`` and return the valid ones as nested records."""
    rejected_lines = parsing.select_rejected_lines(parsing.parse_lines(lines))
    warehouse.rejected_lines.replace_partitions(
        is_in_archive_hours(list_hours(lines)), rejected_lines
    )
    return typed_records(lines)


def clean_lines(
    warehouse: Warehouse,
    lines: DataFrame,
    hours: Sequence[datetime] | None = None,
    partitioned_by_hour: bool = False,
) -> DataFrame:
    """Clean the raw ``lines`` of complete hours and return their events from the clean layer.

    If the lines are already ``partitioned_by_hour``, they are written without a shuffle. The batch
    is exposed as the temp views ``raw`` (nested records) and ``clean`` until the next call.
    """
    hour_filter = is_in_archive_hours(list_hours(lines) if hours is None else hours)
    with persisted(parsing.parse_lines(lines)) as parsed:
        run_concurrently(
            warehouse.spark,
            partial(
                warehouse.clean.replace_partitions,
                hour_filter,
                parsing.select_events(parsed),
                partitioned_by_hour,
            ),
            partial(
                warehouse.rejected_lines.replace_partitions,
                hour_filter,
                parsing.select_rejected_lines(parsed),
            ),
            lambda: typed_records(lines).createOrReplaceTempView("raw"),
        )
    clean = warehouse.clean.read().filter(hour_filter).select(*FACT_COLUMNS)
    clean.createOrReplaceTempView("clean")
    return clean


def load_files(
    warehouse: Warehouse, file_sizes: Mapping[str, int], hours: Sequence[datetime]
) -> None:
    """Clean the raw files in ``file_sizes`` and load them into the fact table for ``hours``."""
    if hours:
        lines = archives.read_lines(warehouse.spark, file_sizes)
        partitioned_by_hour = not archives.is_uneven(warehouse.spark, file_sizes)
        replace_hours(
            warehouse, clean_lines(warehouse, lines, hours, partitioned_by_hour), hours
        )


def load_landed_hours(warehouse: Warehouse, hours: Sequence[datetime]) -> None:
    """Load ``hours`` from the raw layer into the clean layer and the fact table."""
    load_files(
        warehouse, archives.raw_files(warehouse.spark, warehouse.raw_root, hours), hours
    )


def ingest_hours(
    warehouse: Warehouse, source: ArchiveSource, hours: DataFrame
) -> DataFrame:
    """Fetch, clean and load each ``archive_hour``, then log and return the results.

    Existing data is preserved for hours that are missing, empty or cannot be fetched.
    """
    fetch_results = archives.fetch_hours(hours, source, warehouse.raw_root)
    load_landed_hours(warehouse, list_hours(fetch_results.filter("status = 'landed'")))
    results = fetch_results.replace("landed", "loaded", "status")
    ingest_log(warehouse).append(
        results.withColumn("logged_at", F.lit(datetime.now(UTC)))
    )
    return results


def ingest_and_summarize(
    warehouse: Warehouse, source: ArchiveSource, hours: DataFrame
) -> DataFrame:
    """Ingest ``hours`` and refresh the summaries for every day with added or removed events."""
    results = ingest_hours(warehouse, source, hours)
    refresh_stale_days(warehouse)
    return results


def replay_lines(warehouse: Warehouse, lines: DataFrame) -> None:
    """Reprocess complete hours from ``lines``, overwriting their data in every layer.

    If there is a ``revision`` column, only the latest revision of each hour is used.
    """
    if "revision" in lines.columns:
        lines = filter_latest_revisions(lines)
    load_landed_hours(warehouse, archives.land_lines(lines, warehouse.raw_root))
    refresh_stale_days(warehouse)


def backfill(
    warehouse: Warehouse,
    source: ArchiveSource,
    first: datetime,
    last: datetime,
    previous_runs: DataFrame | None = None,
    hours_per_batch: int = 720,
) -> DataFrame:
    """Ingest pending hours from ``first`` to ``last`` inclusive, and report on the whole range.

    An hour is skipped if the ingest log marks it as loaded, or if the scheduler log
    ``previous_runs`` has a run for it with ``run_state`` 'success' (reported as 'finished').
    Missing, empty and failed hours stay pending. Progress is logged every ``hours_per_batch`` hours.
    """
    first, last = utc_hour(first), utc_hour(last)
    requested_hours = hours_between(warehouse.spark, first, last)
    finished_hours = requested_hours.limit(0)
    if previous_runs is not None:
        finished_hours = (
            previous_runs.filter("run_state = 'success'")
            .select("archive_hour")
            .distinct()
        )
    hours_to_skip = finished_hours.union(loaded_hours(warehouse))
    pending_hours = list_hours(
        requested_hours.join(hours_to_skip, "archive_hour", "left_anti")
    )
    for batch in batched(pending_hours, hours_per_batch):
        ingest_hours(warehouse, source, hours_to_df(warehouse.spark, batch))

    last_status = F.max_by("status", F.struct(F.col("status") == "loaded", "logged_at"))
    statuses = (
        ingest_log(warehouse)
        .read()
        .groupBy("archive_hour")
        .agg(last_status.alias("logged"))
    )
    return (
        requested_hours.join(
            finished_hours.withColumn("earlier", F.lit("finished")),
            "archive_hour",
            "left",
        )
        .join(statuses, "archive_hour", "left")
        .join(_events_per_hour(warehouse, first, last), "archive_hour", "left")
        .select(
            "archive_hour",
            F.coalesce("earlier", "logged").alias("status"),
            F.coalesce("loaded_events", F.lit(0)).alias("loaded_events"),
            "first_event_at",
            "last_event_at",
        )
    )


def _events_per_hour(
    warehouse: Warehouse, first: datetime, last: datetime
) -> DataFrame:
    return (
        warehouse.fact.read()
        .filter(F.col("archive_date").between(first.date(), last.date()))
        .groupBy("archive_hour")
        .agg(
            F.count("*").alias("loaded_events"),
            F.min("event_created_at").alias("first_event_at"),
            F.max("event_created_at").alias("last_event_at"),
        )
    )
