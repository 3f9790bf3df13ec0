"""Data quality checks exposed as named queries over a snapshot directory."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourmill.functions.times import DayRange
from hourmill.plans.queries import restore_warehouse, stored_summaries
from hourmill.quality import fact_table, raw_layer, summaries
from hourmill.schemas import FACT_COLUMNS, SUMMARIES
from hourmill.sources.scratch import scratch_folder
from hourmill.sources.snapshot import REPORTING_DAYS, Snapshot
from hourmill.sources.warehouse import FACT_LAYOUT, Warehouse

REPAIRED_FACT_LAYOUT = replace(
    FACT_LAYOUT, columns=f"{FACT_LAYOUT.columns}, n_copies bigint"
)


def payload_schema_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the payload schema for each event type."""
    return raw_layer.payload_schemas(Snapshot(spark, data_dir).lines)


def schema_drift_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and invalid values per hour for each field the jobs require."""
    return raw_layer.field_drift(Snapshot(spark, data_dir).lines)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile hourly row counts from the raw layer through to the summaries."""
    return raw_layer.reconcile_layers(Snapshot(spark, data_dir).lines)


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pending clean rows that violate a fact table limit or a summary key constraint."""
    return fact_table.constraint_violations(Snapshot(spark, data_dir).clean)


def missing_hours(
    spark: SparkSession, data_dir: str, days: DayRange = REPORTING_DAYS
) -> DataFrame:
    """Return the hours missing from the fact table, with the reason for each."""
    snapshot = Snapshot(spark, data_dir)
    return fact_table.missing_hours(snapshot.fact, snapshot.table("hourly_runs"), days)


def hourly_volume_outliers(
    spark: SparkSession, data_dir: str, days: DayRange = REPORTING_DAYS
) -> DataFrame:
    """Classify each archive hour's volume as low, normal or high for that hour of day."""
    return fact_table.volume_outliers(Snapshot(spark, data_dir).fact, days)


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delays per event date, and how many events a scheduled daily run misses."""
    return fact_table.arrival_lateness(Snapshot(spark, data_dir).fact)


def fact_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated fact table and return its rows."""
    deduplicated_df = fact_table.deduplicate(Snapshot(spark, data_dir).fact)
    repaired_table = Warehouse.temporary(spark).table(
        "repaired_events", REPAIRED_FACT_LAYOUT
    )
    repaired_table.append(deduplicated_df, merged=F.lit(True))
    return repaired_table.read().select(*FACT_COLUMNS, "n_copies")


def conflicting_event_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events redelivered with different content; deduplication keeps only one version."""
    return fact_table.find_conflicting_duplicates(Snapshot(spark, data_dir).fact)


def summary_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored counts with counts recomputed from the fact table, per summary and day."""
    snapshot = Snapshot(spark, data_dir)
    return summaries.summary_drift(
        {s: snapshot.stored(s) for s in SUMMARIES}, snapshot.fact
    )


def summary_drift_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute only the days that drifted from the fact table and return the stored summaries."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = restore_warehouse(snapshot, SUMMARIES)
    summaries.repair_drift(warehouse, snapshot.fact)
    return stored_summaries(warehouse)


def summary_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the three stored summaries have the same event total for each day."""
    snapshot = Snapshot(spark, data_dir)
    return summaries.compare_totals(
        {summary: snapshot.stored(summary) for summary in SUMMARIES}
    )
