"""Command-line interface for scheduled and manual runs.

A command exits with status 1 if its work is incomplete, such as a failed download or rejected day.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame

from hourmill.functions.times import (
    DAY,
    HOUR,
    DayRange,
    as_utc,
    is_in_archive_hours,
    utc_hour,
)
from hourmill.named_queries import named_queries
from hourmill.operators.hours import hours_between, list_hours
from hourmill.plans import erasure, ingest, publish, refresh
from hourmill.plans.schedule import PUBLICATION_DELAY
from hourmill.plans.sql import SqlSession
from hourmill.quality.raw_layer import find_corrupt_hours, hours_to_refetch
from hourmill.session import build_session
from hourmill.sources.archives import ArchiveSource
from hourmill.sources.database import URL_SETTING, Database
from hourmill.sources.tables import TARGET_FILE_BYTES
from hourmill.sources.warehouse import Warehouse
from hourmill.streaming.ingest import ingest_new_files

Options = argparse.Namespace


def _build_warehouse(options: Options) -> Warehouse:
    return Warehouse(
        build_session(),
        options.root,
        options.database,
        fact_name=options.fact_name,
        raw_root=options.raw_root,
        clean_root=options.clean_root,
    )


def _get_hour_range(options: Options) -> tuple[datetime, datetime]:
    current_hour = options.now.replace(minute=0, second=0, microsecond=0)
    first = options.first or options.last or current_hour - PUBLICATION_DELAY
    return first, options.last or first


def _get_day_range(options: Options) -> DayRange:
    start = options.start or (options.end or options.now.date()) - DAY
    return DayRange(start, options.end or start + DAY)


def _report_statuses(results: DataFrame, failure_status: str) -> bool:
    counts = dict(results.groupBy("status").count().collect())
    for status, n_hours in sorted(counts.items()):
        print(f"{status}: {n_hours}")
    return failure_status not in counts


def _output_result(result: DataFrame, options: Options) -> bool:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)
    return True


def _ingest(options: Options) -> bool:
    """Fetch, clean and load archive hours, overwriting their existing data in each layer."""
    warehouse = _build_warehouse(options)
    hours = hours_between(warehouse.spark, *_get_hour_range(options))
    job = ingest.ingest_and_summarize if options.summarize else ingest.ingest_hours
    return _report_statuses(
        job(warehouse, ArchiveSource(options.source), hours), "failed"
    )


def _backfill(options: Options) -> bool:
    """Ingest the hours in a range that have not been loaded yet."""
    results = ingest.backfill(
        _build_warehouse(options),
        ArchiveSource(options.source),
        *_get_hour_range(options),
    )
    return _report_statuses(results, "failed")


def _check_raw(options: Options) -> bool:
    """Find corrupt raw files, and re-ingest them if a source is given."""
    warehouse = _build_warehouse(options)
    is_valid = _report_statuses(find_corrupt_hours(warehouse), "damaged")
    if is_valid or not options.source:
        return is_valid
    corrupt_hours = hours_to_refetch(warehouse).read()
    results = ingest.ingest_hours(
        warehouse, ArchiveSource(options.source), corrupt_hours
    )
    return results.filter("status <> 'loaded'").isEmpty()


def _stream(options: Options) -> bool:
    """Clean and load new files as they arrive in the raw layer."""
    trigger_interval = timedelta(seconds=options.every) if options.every else None
    ingest_new_files(_build_warehouse(options), every=trigger_interval)
    return True


def _refresh(options: Options) -> bool:
    """Recompute and upsert summaries for the given days (default: all stale days that are due)."""
    warehouse = _build_warehouse(options)
    if options.start or options.end:
        policy = refresh.NullKeys(options.null_keys)
        return not refresh.refresh_days(
            warehouse, _get_day_range(options), null_keys=policy
        )
    print(
        "refreshed:",
        *refresh.refresh_due_days(warehouse, options.now, options.wait * HOUR),
    )
    return True


def _refresh_stale(options: Options) -> bool:
    """Recompute summaries for every day changed by a load, without waiting for the day to end."""
    print("refreshed:", *refresh.refresh_stale_days(_build_warehouse(options)))
    return True


def _catch_up(options: Options) -> bool:
    """Backfill the days in a range that are missing from each summary."""
    for summary, days in refresh.catch_up(
        _build_warehouse(options), _get_day_range(options)
    ).items():
        print(f"{summary.table}:", *days)
    return True


def _compact(options: Options) -> bool:
    """Compact the small fact table files written by hourly loads for the given days."""
    partition_filter = _get_day_range(options).holds_day("archive_date")
    report = _build_warehouse(options).fact.compact(
        partition_filter, options.target_bytes
    )
    print(f"files: {report.files_before} -> {report.files_after}")
    print(f"rows: {report.rows_before} -> {report.rows_after}")
    return True


def _erase(options: Options) -> bool:
    """Remove the listed accounts from every layer, and report what was removed."""
    warehouse = _build_warehouse(options)
    accounts = warehouse.spark.read.parquet(options.accounts)
    return _output_result(erasure.erase_accounts(warehouse, accounts), options)


def _get_database(warehouse: Warehouse) -> Database:
    return Database(warehouse.spark, warehouse.spark.conf.get(URL_SETTING))


def _publish_events(options: Options) -> bool:
    """Append clean events for the given hours to the event table of a relational database."""
    warehouse = _build_warehouse(options)
    hours = list_hours(hours_between(warehouse.spark, *_get_hour_range(options)))
    target = publish.event_table(_get_database(warehouse), warehouse.fact_name)
    clean_events = warehouse.clean.read_settled().filter(is_in_archive_hours(hours))
    publish.publish_events(warehouse, clean_events, target)
    return True


def _publish(options: Options) -> bool:
    """Recompute summaries for whole days and write them to a relational database."""
    warehouse = _build_warehouse(options)
    fact = warehouse.fact.read_settled()
    for summary in warehouse.summaries:
        target = publish.summary_table(_get_database(warehouse), summary)
        publish.publish_summary(
            warehouse, fact, summary, _get_day_range(options), target
        )
    return True


def _sql(options: Options) -> bool:
    """Run SQL statements against the warehouse layers, and show or write the last result."""
    session = SqlSession.over(_build_warehouse(options))
    params = dict(pair.split("=", 1) for pair in options.value)
    return _output_result(
        session.execute_all(options.statements, params or None)[-1], options
    )


def _query(options: Options) -> bool:
    """Run a named query over a snapshot folder."""
    return _output_result(
        named_queries()[options.name](build_session(), options.data_dir), options
    )


def _list(options: Options) -> bool:
    """List the named queries."""
    for name, query in named_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
    return True


def _parse_timestamp(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


def _parse_hour(text: str) -> datetime:
    return utc_hour(_parse_timestamp(text))


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    warehouse_args, source_args, hour_args, day_args, output_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    warehouse_args.add_argument(
        "--root", required=True, help="the warehouse's folder on shared storage"
    )
    warehouse_args.add_argument(
        "--database", default="hourmill", help="its database in the Spark catalog"
    )
    warehouse_args.add_argument(
        "--fact-name", default="fact_events", help="the name of the fact table"
    )
    warehouse_args.add_argument(
        "--raw-root", help="the raw layer, if not under the root"
    )
    warehouse_args.add_argument(
        "--clean-root", help="the clean layer, if not under the root"
    )
    warehouse_args.add_argument(
        "--now",
        type=_parse_timestamp,
        default=datetime.now(UTC),
        help="the time of the run",
    )
    source_args.add_argument(
        "--source", required=True, help="where YYYY-MM-DD-H.json.gz are published"
    )
    hour_args.add_argument(
        "--first", type=_parse_hour, help="the first UTC hour (default: two hours ago)"
    )
    hour_args.add_argument(
        "--last", type=_parse_hour, help="the last hour, included (default: the first)"
    )
    day_args.add_argument(
        "--start", type=date.fromisoformat, help="the first day (default: yesterday)"
    )
    day_args.add_argument(
        "--end", type=date.fromisoformat, help="the day after the last"
    )
    output_args.add_argument(
        "--output", help="a new folder to write the whole result to, as Parquet"
    )
    output_args.add_argument(
        "--rows", type=int, default=20, help="how many rows to show otherwise"
    )

    parser = argparse.ArgumentParser(prog="hourmill", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler: Callable, *parents: argparse.ArgumentParser):
        subparser = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        subparser.set_defaults(run=handler)
        return subparser

    add_command("ingest", _ingest, warehouse_args, source_args, hour_args).add_argument(
        "--summarize",
        action="store_true",
        help="also refresh the days that the hours touch",
    )
    add_command("backfill", _backfill, warehouse_args, source_args, hour_args)
    add_command("check-raw", _check_raw, warehouse_args).add_argument("--source")
    add_command("stream", _stream, warehouse_args).add_argument(
        "--every",
        type=float,
        metavar="SECONDS",
        help="keep running, and look for files this often",
    )
    refresh_parser = add_command("refresh", _refresh, warehouse_args, day_args)
    refresh_parser.add_argument(
        "--null-keys",
        choices=[policy.value for policy in refresh.NullKeys],
        default=refresh.NullKeys.REFUSE_DAY.value,
        help="what a null key does to a given day; on due days its event is set aside",
    )
    refresh_parser.add_argument(
        "--wait",
        type=float,
        default=24,
        metavar="HOURS",
        help="when a day is due, after its end",
    )
    add_command("refresh-stale", _refresh_stale, warehouse_args)
    add_command("catch-up", _catch_up, warehouse_args, day_args)
    add_command("compact", _compact, warehouse_args, day_args).add_argument(
        "--target-bytes",
        type=int,
        default=TARGET_FILE_BYTES,
        help="the file size to aim for",
    )
    add_command("erase", _erase, warehouse_args, output_args).add_argument(
        "accounts", help="a Parquet table with the column user_id"
    )
    add_command("publish-events", _publish_events, warehouse_args, hour_args)
    add_command("publish", _publish, warehouse_args, day_args)
    sql_parser = add_command("sql", _sql, warehouse_args, output_args)
    sql_parser.add_argument("statements", nargs="+", metavar="STATEMENT")
    sql_parser.add_argument("--value", action="append", default=[], metavar="NAME=TEXT")
    query_parser = add_command("query", _query, output_args)
    query_parser.add_argument("name", choices=named_queries(), metavar="NAME")
    query_parser.add_argument("data_dir", help="a folder of NAME.parquet tables")
    add_command("list", _list)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("hourmill").setLevel(logging.INFO)
    return 0 if options.run(options) else 1
