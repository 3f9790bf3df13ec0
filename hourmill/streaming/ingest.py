"""Streaming ingestion of raw files or clean events into the fact table."""

from datetime import timedelta

from pyspark.sql import DataFrame

from hourmill.operators.hours import list_hours, filter_latest_revisions
from hourmill.plans.ingest import load_files
from hourmill.plans.load import append_events
from hourmill.plans.refresh import refresh_stale_days
from hourmill.sources import archives
from hourmill.sources.tables import Layout, Table
from hourmill.sources.warehouse import BY_ARCHIVE_MONTH, Warehouse
from hourmill.streaming.runner import run_stream

FILES_PER_BATCH = 168

HOUR_REVISIONS_LAYOUT = Layout(
    "archive_hour timestamp, revision int, archive_month date",
    partition_by=("archive_month",),
    derived=BY_ARCHIVE_MONTH,
    key=("archive_hour",),
)


def _load_files(warehouse: Warehouse, files: DataFrame, batch_id: int) -> None:
    load_files(
        warehouse, dict(files.select("path", "length").collect()), list_hours(files)
    )


def ingest_new_files(
    warehouse: Warehouse,
    files_per_batch: int = FILES_PER_BATCH,
    every: timedelta | None = None,
) -> None:
    """Clean and load each new file in the raw layer.

    Files are identified by path. For republished hours, see ``ingest_revisions``.
    """
    files = archives.stream_raw_files(
        warehouse.spark, warehouse.raw_root, files_per_batch
    )
    run_stream(warehouse, "ingest_new_files", files, _load_files, every=every)


def hour_revisions(warehouse: Warehouse) -> Table:
    """Return the table tracking which revision of each hour is loaded in the fact table."""
    return warehouse.table("hour_revisions", HOUR_REVISIONS_LAYOUT)


def _load_newer_revisions(
    warehouse: Warehouse, files: DataFrame, batch_id: int
) -> None:
    revisions_table = hour_revisions(warehouse)
    latest_files_df = filter_latest_revisions(
        files, known=revisions_table.read_settled()
    )
    _load_files(warehouse, latest_files_df, batch_id)
    revisions_table.upsert(
        latest_files_df.select("archive_hour", "revision").distinct()
    )


def ingest_revisions(
    warehouse: Warehouse,
    root: str,
    files_per_batch: int = FILES_PER_BATCH,
    every: timedelta | None = None,
) -> None:
    """Load the highest revision of each hour under ``root``, regardless of arrival order."""
    files = archives.stream_raw_files(warehouse.spark, root, files_per_batch)
    run_stream(warehouse, "ingest_revisions", files, _load_newer_revisions, every=every)


def append_and_refresh(
    warehouse: Warehouse,
    clean: DataFrame,
    name: str = "append_and_refresh",
    every: timedelta | None = None,
) -> None:
    """Append a stream of clean events to the fact table and refresh summaries for affected days.

    Streams that write to the same warehouse must have unique names.
    """

    def process_batch(warehouse: Warehouse, batch: DataFrame, batch_id: int) -> None:
        append_events(warehouse, batch, load_id=f"{name}:{batch_id}")
        refresh_stale_days(warehouse)

    run_stream(warehouse, name, clean, process_batch, every=every)
