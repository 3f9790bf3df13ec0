"""Input for the named queries: a folder of exported tables, each stored as ``NAME.parquet``."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hourmill.functions.times import DayRange
from hourmill.operators.skew import repartition_to_cores
from hourmill.schemas import CLEAN_DDL, FACT_DDL, LINES_DDL, SUMMARIES, Summary
from hourmill.session import configure
from hourmill.sources import filesystem

# Default four-week reporting period for the named queries.
REPORTING_DAYS = DayRange(date(2024, 2, 12), date(2024, 3, 11))

TABLE_SCHEMAS = {
    "archive_lines": LINES_DDL,
    "reissued_lines": f"{LINES_DDL}, revision int",
    "issue_lines": LINES_DDL,
    "clean_events": CLEAN_DDL,
    "star_events": CLEAN_DDL,
    "fact_events": FACT_DDL,
    "hourly_runs": (
        "run_id bigint, archive_hour timestamp, started_at timestamp, run_state string,"
        " http_status int, n_bytes bigint"
    ),
    "account_labels": "user_id string, is_automated boolean, is_holdout boolean",
    **{f"stored_{summary.name}_summary": summary.ddl for summary in SUMMARIES},
}


@dataclass(frozen=True)
class Snapshot:
    """Read-only access to the tables in ``folder``."""

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        configure(self.spark)

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def has(self, name: str) -> bool:
        """Return whether the table exists in the snapshot."""
        return filesystem.exists(self.spark, f"{self.folder}/{name}.parquet")

    def stream(self, name: str, bytes_per_batch: int = 64 << 30) -> DataFrame:
        """Read a table's files as a streaming DataFrame."""
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name])
        # The file source requires a directory or a glob, but a table may be a single file.
        pattern = f"{self.folder}/{{{name}.parquet}}"
        return reader.option("maxBytesPerTrigger", bytes_per_batch).parquet(pattern)

    @property
    def lines(self) -> DataFrame:
        """Archive lines not yet ingested, repartitioned for parallel parsing."""
        return repartition_to_cores(self.table("archive_lines"))

    @property
    def clean(self) -> DataFrame:
        """Cleaned events from archive hours not yet loaded."""
        return self.table("clean_events")

    @property
    def fact(self) -> DataFrame:
        """The fact table as of the snapshot."""
        return self.table("fact_events")

    def stored(self, summary: Summary) -> DataFrame:
        """Read the stored table for ``summary``."""
        return self.table(f"stored_{summary.name}_summary")
