"""Batch jobs exposed as named queries over a snapshot directory.

The snapshot is read-only. Jobs that write run against a temporary warehouse with copies of the
tables they update, and their queries return the data stored there.
"""

import logging
import uuid
from collections.abc import Sequence
from datetime import UTC, date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourmill.functions.events import PUSH, is_type
from hourmill.functions.times import DayRange, is_in_days
from hourmill.operators.hours import (
    events_within,
    hours_spanned,
    list_days,
    build_manifest,
    filter_latest_revisions,
)
from hourmill.operators.records import field_or_null, infer_schema, typed_records
from hourmill.operators.skew import repartition_to_cores
from hourmill.operators.summaries import stack_summaries, summarize
from hourmill.plans import erasure, ingest, load, schedule
from hourmill.plans.sql import SqlSession
from hourmill.schemas import (
    EVENT_SUMMARY,
    FACT_COLUMNS,
    REPO_SUMMARY,
    SUMMARIES,
    USER_SUMMARY,
    EventField,
    Summary,
)
from hourmill.session import run_concurrently
from hourmill.sources.database import Database
from hourmill.sources.scratch import materialize, scratch_folder
from hourmill.sources.snapshot import REPORTING_DAYS, Snapshot
from hourmill.sources.tables import TARGET_FILE_BYTES
from hourmill.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

RUN_TIMES = tuple(datetime(2024, 3, day, tzinfo=UTC) for day in (9, 10, 12))
BACKFILL_FIRST_HOUR = datetime(2024, 3, 12, 0, tzinfo=UTC)
BACKFILL_LAST_HOUR = datetime(2024, 3, 13, 22, tzinfo=UTC)
LOOKUP_DAYS = DayRange(date(2024, 2, 29), date(2024, 3, 1))
ADDED_FIELDS = (
    EventField("org_login", "org.login"),
    EventField("payload_action", "payload.action"),
)

REPO_EVENTS_STATEMENT = """
    SELECT repo_id, count(*) AS n_events, count(DISTINCT user_id) AS n_users
    FROM IDENTIFIER(:table)
    WHERE event_created_at >= :start AND event_created_at < :end
      AND is_public = :is_public AND event_type = :event_type AND repo_id IS NOT NULL
    GROUP BY repo_id
"""

LAYER_COVERAGE_STATEMENTS = (
    """
    CREATE OR REPLACE TEMPORARY VIEW layer_rows (layer, day, n_rows) AS
    SELECT 'raw', to_date(archive_hour), 1 FROM archive_lines
    UNION ALL SELECT 'clean', to_date(archive_hour), 1 FROM clean_events
    UNION ALL SELECT 'fact', to_date(archive_hour), 1 FROM fact_events
    UNION ALL SELECT 'event_summary', aggregation_date, total_events FROM stored_event_summary
    UNION ALL SELECT 'repo_summary', aggregation_date, total_events FROM stored_repo_summary
    UNION ALL SELECT 'user_summary', aggregation_date, total_events FROM stored_user_summary
    """,
    """
    CREATE OR REPLACE TEMPORARY VIEW layer_days AS
    SELECT layer, day, coalesce(sum(n_rows), 0) AS n_records FROM layer_rows GROUP BY layer, day
    """,
    """
    SELECT layer, day, n_records,
           datediff(day, lag(day) OVER (PARTITION BY layer ORDER BY day)) - 1 AS days_skipped
    FROM layer_days
    """,
)


def restore_warehouse(
    snapshot: Snapshot, summaries: Sequence[Summary] = (), with_fact: bool = False
) -> Warehouse:
    """Create a temporary warehouse from the snapshot's ``summaries`` and optionally its fact table.

    Archive days with hours pending load are stored by hour; all other days are compacted.
    """
    warehouse = Warehouse.temporary(snapshot.spark, summaries=summaries)
    copy_tasks = [
        partial(warehouse.summary(s).append, snapshot.stored(s)) for s in summaries
    ]
    if with_fact:
        pending_days = list_days(snapshot.clean, F.to_date("archive_hour"))
        should_compact = ~is_in_days("archive_date", pending_days)
        copy_tasks.append(
            partial(warehouse.fact.append, snapshot.fact, merged=should_compact)
        )
    run_concurrently(snapshot.spark, *copy_tasks)
    return warehouse


def stored_summaries(warehouse: Warehouse) -> DataFrame:
    """Read all summary tables in the warehouse and union them under one schema."""
    return stack_summaries(
        {s: warehouse.summary(s).read() for s in warehouse.summaries}
    )


def _fact_view(snapshot: Snapshot) -> str:
    view_name = f"fact_events_{uuid.uuid4().hex}"
    snapshot.fact.createTempView(view_name)
    return view_name


def hour_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source URL and storage keys for every hour in the run log's time range."""
    hours = hours_spanned(Snapshot(spark, data_dir).table("hourly_runs"))
    return build_manifest(
        hours, "http://archive.example", "datalake", "archive/raw", "archive/clean"
    )


def json_scan_tolerant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined archive lines and register valid events as the view ``raw_events``."""
    warehouse = Warehouse.temporary(spark)
    events = ingest.parse_and_quarantine(warehouse, Snapshot(spark, data_dir).lines)
    events.createOrReplaceTempView("raw_events")
    return warehouse.rejected_lines.read().select(
        "line_id", "archive_hour", "line_text"
    )


def raw_typed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register events with their inferred schema as the view ``raw`` and return selected fields."""
    lines = Snapshot(spark, data_dir).lines
    materialize(typed_records(lines, infer_schema(lines))).createOrReplaceTempView(
        "raw"
    )
    raw = spark.table("raw")
    get_field = partial(field_or_null, raw)
    return raw.select(
        "line_id",
        get_field("created_at", "timestamp").alias("created_at"),
        get_field("public", "boolean").alias("is_public"),
        get_field("actor.id", "bigint").alias("actor_id"),
        get_field("repo.name", "string").alias("repo_name"),
        get_field("org.id", "bigint").alias("org_id"),
        F.array_size(get_field("payload.commits", "array<variant>")).alias("n_commits"),
        get_field("payload.commits[0].author.name", "string").alias("first_author"),
        get_field("payload.pull_request.merged", "boolean").alias("pr_merged"),
        get_field("origin.weight", "double").alias("origin_weight"),
    )


def clean_layer_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the archived hours, apply their latest revisions and return the clean layer."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    ingest.clean_lines(warehouse, snapshot.lines)
    ingest.clean_lines(
        warehouse,
        filter_latest_revisions(repartition_to_cores(snapshot.table("reissued_lines"))),
    )
    return warehouse.clean.read().select(*FACT_COLUMNS)


def reissued_hour_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archives, replay the reissued hours, and return the repository summary."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse.temporary(spark, summaries=[REPO_SUMMARY])
    ingest.replay_lines(warehouse, snapshot.table("archive_lines"))
    ingest.replay_lines(warehouse, snapshot.table("reissued_lines"))
    return warehouse.summary(REPO_SUMMARY).read()


def fact_append_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the pending clean events and return the fact table."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = restore_warehouse(snapshot, with_fact=True)
    load.append_events(warehouse, snapshot.clean)
    return warehouse.fact.read().select(*FACT_COLUMNS)


def fact_hour_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each archive hour that has pending clean events and return the fact table."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = restore_warehouse(snapshot, with_fact=True)
    load.replace_hours(warehouse, snapshot.clean)
    return warehouse.fact.read().select(*FACT_COLUMNS)


def fact_widen_from_raw(
    spark: SparkSession,
    data_dir: str,
    added_fields: Sequence[EventField] = ADDED_FIELDS,
) -> DataFrame:
    """Add raw fields to the fact schema, append the archived events and return the table."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = restore_warehouse(snapshot, with_fact=True)
    load.widen_and_append(warehouse, snapshot.lines, added_fields)
    return warehouse.fact.read().select(
        *FACT_COLUMNS, *(field.column for field in added_fields)
    )


def fact_clustered_lookup(
    spark: SparkSession,
    data_dir: str,
    days: DayRange = LOOKUP_DAYS,
    event_type: str = "ReleaseEvent",
    user_id: str = "52913",
) -> DataFrame:
    """Write the events to a clustered fact table and look them up by time, type and user.

    The time lookup uses partition pruning; the others skip files and pages using column statistics.
    """
    table = Warehouse.temporary(spark).fact
    table.append(Snapshot(spark, data_dir).fact, clustered=True, merged=F.lit(True))
    fact = table.read()
    lookups = {
        "time": events_within(fact, days),
        "type": fact.filter(is_type(event_type)),
        "user": fact.filter(F.col("user_id") == user_id),
    }
    return reduce(
        DataFrame.union,
        (
            df.select(F.lit(name).alias("lookup"), *FACT_COLUMNS)
            for name, df in lookups.items()
        ),
    )


def fact_compaction(
    spark: SparkSession, data_dir: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the small files produced by hourly loads and return the fact table."""
    table = Warehouse.temporary(spark).fact
    table.append(Snapshot(spark, data_dir).fact)
    logger.info("%s: %s", table.name, table.compact(F.lit(True), target_bytes))
    return table.read().select(*FACT_COLUMNS)


def daily_event_summary(
    spark: SparkSession, data_dir: str, days: DayRange = REPORTING_DAYS
) -> DataFrame:
    """Total, public and private events per day and event type."""
    return summarize(events_within(Snapshot(spark, data_dir).fact, days), EVENT_SUMMARY)


def repo_activity_summary(
    spark: SparkSession, data_dir: str, days: DayRange = REPORTING_DAYS
) -> DataFrame:
    """Count events per day, repository id and name; a rename during a day produces two rows."""
    return summarize(events_within(Snapshot(spark, data_dir).fact, days), REPO_SUMMARY)


def user_activity_summary(
    spark: SparkSession, data_dir: str, days: DayRange = REPORTING_DAYS
) -> DataFrame:
    """Total, public and private events per day and user id."""
    return summarize(events_within(Snapshot(spark, data_dir).fact, days), USER_SUMMARY)


def scheduled_summary_runs(
    spark: SparkSession, data_dir: str, run_times: Sequence[datetime] = RUN_TIMES
) -> DataFrame:
    """Return the summary rows upserted by each scheduled run, starting from empty tables."""
    warehouse = Warehouse.temporary(spark)
    upserted = []
    for run_at in run_times:
        refreshed_days = schedule.run_scheduled(
            warehouse, Snapshot(spark, data_dir).fact, run_at
        )
        summary_rows = stored_summaries(warehouse).filter(
            is_in_days("aggregation_date", refreshed_days)
        )
        upserted.append(
            materialize(summary_rows.select(F.lit(run_at).alias("run_at"), "*"))
        )
    return reduce(DataFrame.union, upserted)


def parameterized_sql(
    spark: SparkSession, data_dir: str, days: DayRange = REPORTING_DAYS
) -> DataFrame:
    """Count private pushes and their distinct users per repository with a parameterized query."""
    session = SqlSession(spark, {"fact_events": Snapshot(spark, data_dir).fact})
    parameters = {
        "table": "fact_events",
        "start": days.start_time,
        "end": days.end_time,
        "is_public": False,
        "event_type": PUSH,
    }
    return session.execute(REPO_EVENTS_STATEMENT, parameters)


def adhoc_sql_session(
    spark: SparkSession,
    data_dir: str,
    statements: Sequence[str] = LAYER_COVERAGE_STATEMENTS,
) -> DataFrame:
    """Run ``statements`` over the raw, clean, fact and summary tables; return the last result.

    The default statements report daily record counts and date gaps for each layer.
    """
    snapshot = Snapshot(spark, data_dir)
    table_names = ["archive_lines", "clean_events", "fact_events"]
    table_names += [f"stored_{summary.name}_summary" for summary in SUMMARIES]
    session = SqlSession(spark, {name: snapshot.table(name) for name in table_names})
    return session.execute_all(statements)[-1]
