"""The warehouse: raw and clean layers, fact table, summary tables and quarantine tables."""

from collections.abc import Sequence
from threading import Lock

from pyspark.sql import SparkSession

from hourmill.schemas import CLEAN_DDL, FACT_DDL, LINES_DDL, SUMMARIES, Summary
from hourmill.session import configure
from hourmill.sources import filesystem
from hourmill.sources.journal import Journal
from hourmill.sources.scratch import scratch_folder
from hourmill.sources.tables import Layout, Table, quote_identifier, quote_literal

BY_ARCHIVE_MONTH = {"archive_month": "trunc(archive_hour, 'month')"}
BY_ARCHIVE_DATE = {"archive_date": "to_date(archive_hour)"}
BY_ARCHIVE_HOUR = {**BY_ARCHIVE_DATE, "hour_of_day": "hour(archive_hour)"}

CLEAN_LAYOUT = Layout(
    f"{CLEAN_DDL}, archive_date date, hour_of_day int",
    partition_by=("archive_date", "hour_of_day"),
    derived=BY_ARCHIVE_HOUR,
)

# Partition by archive hour, which loads overwrite, and event date, which summaries read. Compaction
# moves an archive day's small files to hour -1. Sorting and a Bloom filter enable data skipping for
# lookups by event type and user. load_id, when set, identifies the append that wrote the row.
FACT_LAYOUT = Layout(
    f"{FACT_DDL}, load_id string, archive_date date, hour_of_day int, event_date date",
    partition_by=("archive_date", "hour_of_day", "event_date"),
    derived={**BY_ARCHIVE_HOUR, "event_date": "to_date(event_created_at)"},
    merged={"hour_of_day": "-1"},
    sort_by=("event_type", "user_id", "event_id"),
    options={
        "parquet.bloom.filter.enabled#user_id": "true",
        "parquet.bloom.filter.adaptive.enabled": "true",
        "parquet.bloom.filter.candidates.number#user_id": "10",
    },
)

REJECTED_LINES_LAYOUT = Layout(
    f"{LINES_DDL}, archive_date date, hour_of_day int",
    partition_by=("archive_date", "hour_of_day"),
    derived=BY_ARCHIVE_HOUR,
)

REJECTED_EVENTS_LAYOUT = Layout(
    f"{FACT_DDL}, load_id string, archive_date date",
    partition_by=("archive_date",),
    derived=BY_ARCHIVE_DATE,
)

NULL_KEY_EVENTS_LAYOUT = Layout(
    f"{FACT_DDL}, summary string, event_date date",
    partition_by=("summary", "event_date"),
)


def summary_layout(summary: Summary) -> Layout:
    """Return the layout of a summary table, keyed and partitioned by day."""
    return Layout(
        summary.ddl, ("aggregation_date",), key=summary.key, sort_by=summary.group_by
    )


class Warehouse:
    """The tables under ``root``, registered as ``database.table`` and created on first use.

    ``root`` must be accessible to every executor. The raw and clean layers are stored under it
    unless given their own paths. ``summaries`` lists the summaries that the jobs maintain.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: str = "hourmill",
        *,
        fact_name: str = "fact_events",
        raw_root: str | None = None,
        clean_root: str | None = None,
        summaries: Sequence[Summary] = SUMMARIES,
    ):
        self.spark = configure(spark)
        self.root = filesystem.qualify_path(spark, root)
        self.database = database
        self.fact_name = fact_name
        self.raw_root = raw_root or f"{self.root}/raw"
        self.clean_root = clean_root or f"{self.root}/clean"
        self.summaries = tuple(summaries)
        self.stale_days = Journal(spark, f"{self.root}/_stale_days/{fact_name}")
        self._tables: dict[str, Table] = {}
        self._creating = Lock()
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)} LOCATION {quote_literal(self.root)}"
        )

    @classmethod
    def temporary(cls, spark: SparkSession, **options) -> "Warehouse":
        """Create an empty warehouse in shared scratch storage; its files are deleted on exit."""
        folder = scratch_folder(spark, "warehouse")
        return cls(spark, folder.path, folder.name, **options)

    def table(self, name: str, layout: Layout, path: str | None = None) -> Table:
        """Return the table ``name``, creating it with ``layout`` if it does not exist."""
        with self._creating:
            if name not in self._tables:
                path = path or f"{self.root}/{name}"
                table = Table(self.spark, self.database, name, path, layout)
                self._tables[name] = table.create_if_absent()
            return self._tables[name]

    @property
    def clean(self) -> Table:
        """All parsed events, partitioned by archive hour, with integer ids and unbounded strings."""
        return self.table("clean_events", CLEAN_LAYOUT, self.clean_root)

    @property
    def fact(self) -> Table:
        """All loaded events. There is no primary key, so redelivered events are duplicated."""
        return self.table(self.fact_name, FACT_LAYOUT)

    @property
    def rejected_lines(self) -> Table:
        """Raw lines that are neither blank nor a JSON object."""
        return self.table("rejected_lines", REJECTED_LINES_LAYOUT)

    @property
    def refused_events(self) -> Table:
        """Events rejected for exceeding the fact table's string length limits."""
        return self.table("refused_events", REJECTED_EVENTS_LAYOUT)

    @property
    def null_key_events(self) -> Table:
        """Loaded events excluded from a summary because one of its key columns is null."""
        return self.table("null_key_events", NULL_KEY_EVENTS_LAYOUT)

    def summary(self, summary: Summary) -> Table:
        """Return the table that stores ``summary``."""
        return self.table(summary.table, summary_layout(summary))

    def checkpoint_path(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream that writes to this warehouse."""
        return f"{self.root}/_checkpoints/{stream_name}"
