"""Tests for partitioned table writes and recovery from interrupted writes."""

import re
import shutil
from datetime import date

import pytest
from pyspark.sql import functions as F

from hourmill import Warehouse
from hourmill.analytics import names
from hourmill.functions.times import is_in_days, is_in_archive_hours
from hourmill.operators.constraints import ConstraintError
from hourmill.schemas import FACT_COLUMNS, REPO_SUMMARY
from hourmill.sources import merging
from hourmill.sources.tables import Table
from tests.support import (
    at,
    event,
    facts,
    list_data_files,
    table_path,
    make_df,
    collect_rows,
    collect_values,
)

DAY = date(2024, 1, 1)
OTHER_DAY = date(2023, 12, 31)
EXISTING_ROWS = [
    (OTHER_DAY, "200", "o/c", 1),
    (DAY, "100", "o/a", 9),
    (DAY, "300", "o/z", None),
]
INCOMING_ROWS = [(DAY, "100", "o/a", 3), (DAY, "100", "o/a ", 1)]
MERGED_ROWS = [EXISTING_ROWS[0], *INCOMING_ROWS, EXISTING_ROWS[2]]


def counts(spark, rows):
    return make_df(spark, rows, REPO_SUMMARY.ddl.replace(" int", " bigint"))


def reopen_warehouse(warehouse):
    """Reopen the warehouse files with an empty catalog to simulate a new application."""
    return Warehouse(warehouse.spark, warehouse.root, f"{warehouse.database}_again")


@pytest.fixture
def summary(spark, warehouse):
    table = warehouse.summary(REPO_SUMMARY)
    table.append(counts(spark, EXISTING_ROWS))
    return table


def test_upsert_inserts_updates_and_preserves_unmatched_rows(spark, summary):
    untouched_files = set(table_path(summary).glob(f"*={OTHER_DAY}/*.parquet"))
    for _ in range(2):
        summary.upsert(counts(spark, INCOMING_ROWS))
        assert collect_rows(summary.read()) == MERGED_ROWS
    assert set(table_path(summary).glob(f"*={OTHER_DAY}/*.parquet")) == untouched_files
    assert not list(table_path(summary).glob("_journal/*"))


@pytest.mark.parametrize(
    ("row", "fault"),
    [
        ((DAY, "100", None, 1), "null key"),
        ((DAY, "100", "o/a", 4), "repeated key"),
        ((DAY, "7", "o/b", 2**31), "beyond 32 bits"),
        ((OTHER_DAY, "7", "o/b", 1), "unexpected partition"),
    ],
)
def test_constraint_violation_leaves_table_unchanged(spark, summary, row, fault):
    with pytest.raises(ConstraintError, match=fault):
        summary.upsert(
            counts(spark, [*INCOMING_ROWS, row]), is_in_days("aggregation_date", [DAY])
        )
    summary.recover()
    assert collect_rows(summary.read()) == EXISTING_ROWS


def test_interrupted_overwrite_recovers_without_data_loss(
    spark, warehouse, summary, stop_once
):
    stop_once(Table, "_overwrite")
    with pytest.raises(RuntimeError, match="stopped"):
        summary.upsert(counts(spark, INCOMING_ROWS))
    shutil.rmtree(table_path(summary) / f"aggregation_date={DAY}")

    reopened_table = reopen_warehouse(warehouse).summary(REPO_SUMMARY)
    reopened_table.upsert(counts(spark, [(DAY, "100", "o/a", 4)]))
    reopened_table.recover()
    assert collect_rows(reopened_table.read()) == [
        MERGED_ROWS[0],
        (DAY, "100", "o/a", 4),
        *MERGED_ROWS[2:],
    ]


def test_append_ignores_uncommitted_files_from_killed_append(spark, summary):
    stale_task_dir = table_path(summary) / "_temporary/0/task_1_0001_m_000000"
    partition = f"aggregation_date={DAY}"
    counts(spark, INCOMING_ROWS).drop("aggregation_date").write.parquet(
        str(stale_task_dir / partition)
    )
    summary.append(counts(spark, INCOMING_ROWS))
    assert summary.read().count() == len(EXISTING_ROWS) + len(INCOMING_ROWS)


def test_rejects_table_name_registered_at_another_location(spark, warehouse, tmp_path):
    def open_fact_table(root):
        return Warehouse(spark, str(tmp_path / root), warehouse.database).fact

    assert open_fact_table("a 100% lake").path == open_fact_table("a 100% lake").path
    with pytest.raises(ValueError, match="another table"):
        open_fact_table("elsewhere")


def test_replace_partitions_clears_partitions_without_incoming_rows(spark, summary):
    summary.replace_partitions(F.lit(True), counts(spark, INCOMING_ROWS))
    assert collect_rows(summary.read()) == INCOMING_ROWS


def test_rows_and_added_columns_persist_across_catalogs(spark, warehouse):
    warehouse.fact.append(
        facts(spark, [event(event_id="old"), event(None, event_id="untimed")])
    )
    for _ in range(2):
        warehouse.fact.add_column("org_login", "string")
    warehouse.fact.append(
        facts(spark, [event(event_id="new")]).withColumn("org_login", F.lit("o"))
    )
    expected = [("new", "o"), ("old", None), ("untimed", None)]
    assert (
        collect_rows(reopen_warehouse(warehouse).fact.read(), "event_id", "org_login")
        == expected
    )


def test_compaction_merges_files_and_keeps_rows(spark, warehouse):
    for event_id in "112":
        warehouse.fact.append(facts(spark, [event(event_id=event_id)]))
    warehouse.fact.compact(is_in_days("archive_date", ["2024-03-01"]))
    assert len(list(table_path(warehouse.fact).rglob("*.parquet"))) == 1
    assert collect_values(warehouse.fact.read(), "event_id") == ["1", "1", "2"]


def test_clustered_files_in_partition_have_non_overlapping_key_ranges(
    spark, warehouse, setting
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    events = [
        event(event_type=event_type, user_id=f"{n:03}")
        for n in range(200)
        for event_type in "AB"
    ]
    warehouse.fact.append(facts(spark, events), clustered=True)
    cluster_key = F.concat("event_type", "user_id")
    grouped_by_file = warehouse.fact.read().groupBy(F.input_file_name().alias("file"))
    ranges = collect_rows(
        grouped_by_file.agg(F.min(cluster_key), F.max(cluster_key)).drop("file")
    )
    bounds = [bound for file_range in ranges for bound in file_range]
    assert len(ranges) > 1 and bounds == sorted(bounds)


def make_archive_hour_events(hour, *times):
    return [event(time, archive_hour=at(f"2024-03-01T{hour}")) for time in times]


def replace_hour(spark, table, hour, rows):
    table.replace_rows(
        is_in_archive_hours([at(f"2024-03-01T{hour}")]), facts(spark, rows)
    )


def test_replacing_hour_rewrites_only_its_partitions(spark, warehouse, monkeypatch):
    event_times = [None, *(f"{year}-03-01T10:00" for year in range(2000, 2025))]
    other_rows = make_archive_hour_events(11, "2024-03-01T10:00", None)
    corrected_rows = make_archive_hour_events(10, "2024-03-01T10:30")
    warehouse.fact.append(
        facts(spark, make_archive_hour_events(10, *event_times) + other_rows)
    )
    untouched_files = list_data_files(warehouse.fact, "*/hour_of_day=11")
    clear_calls = []
    original_write_nothing = warehouse.fact._write_nothing
    monkeypatch.setattr(
        Table,
        "_write_nothing",
        lambda _, location: clear_calls.append(original_write_nothing(location)),
    )

    replace_hour(spark, warehouse.fact, 10, corrected_rows)

    assert len(clear_calls) == 1
    assert (
        untouched_files < list_data_files(warehouse.fact)
        and len(list_data_files(warehouse.fact) - untouched_files) == 1
    )
    for table in (warehouse.fact, reopen_warehouse(warehouse).fact):
        assert collect_rows(table.read(), *FACT_COLUMNS) == collect_rows(
            facts(spark, other_rows + corrected_rows)
        )


def test_partition_filters_reference_partition_columns_directly(warehouse, capsys):
    partitions = {("2024-03-01", "10", "2024-02-01"), ("2024-03-02", "11", None)}
    warehouse.fact.read().filter(warehouse.fact._is_in(partitions)).explain("formatted")
    (filters,) = re.findall("PartitionFilters: .*", capsys.readouterr().out)
    assert re.search(
        r"archive_date#\d+ IN .*hour_of_day#\d+ IN .*event_date#\d+ = ", filters
    )


def test_interrupted_initial_hour_load_is_rolled_back(spark, warehouse, stop_once):
    replace_hour(spark, warehouse.fact, 10, make_archive_hour_events(10, None))
    stop_once(Table, "_insert", after=True)
    with pytest.raises(RuntimeError, match="stopped"):
        replace_hour(
            spark,
            warehouse.fact,
            11,
            make_archive_hour_events(11, None, "2024-03-01T11:00"),
        )
    min(list_data_files(warehouse.fact, "*/hour_of_day=11")).unlink()
    assert collect_values(
        reopen_warehouse(warehouse).fact.read_settled(), "hour_of_day"
    ) == [10]


def test_compaction_recovers_from_failure_and_keeps_hours_replaceable(
    spark, warehouse, stop_once
):
    rows = [
        row
        for hour in (10, 11, 12)
        for row in make_archive_hour_events(hour, None, *["2024-03-01T10:00"] * 2)
    ]
    table = warehouse.fact
    all_partitions = F.lit(True)
    table.append(facts(spark, rows))
    assert table.compact(all_partitions, target_bytes=100) == (6, 9, 6, 9)
    stop_once(Table, "_insert")
    with pytest.raises(RuntimeError, match="stopped"):
        table.compact(all_partitions)

    assert table.compact(all_partitions) == (2, 9, 2, 9)
    compacted_files = list_data_files(table)
    assert (
        table.compact(all_partitions) == (2, 9, 2, 9)
        and list_data_files(table) == compacted_files
    )
    assert collect_rows(table.read(), *FACT_COLUMNS) == collect_rows(facts(spark, rows))

    replace_hour(spark, table, 10, make_archive_hour_events(10, None))
    assert table.compact(all_partitions) == (3, 7, 2, 7)
    assert collect_rows(table.read(), *FACT_COLUMNS) == collect_rows(
        facts(spark, rows[:1] + rows[3:])
    )


def test_merge_on_read_table_defers_compaction_until_deltas_reach_threshold(
    spark, warehouse, monkeypatch
):
    def merge_repos(time, repo_ids):
        rows = [
            event(time, repo_id=str(n), repo_name=f"{time}/{n**9}") for n in repo_ids
        ]
        names.merge_into_directory(warehouse, facts(spark, rows))

    monkeypatch.setattr(merging, "MAX_RECENT_FILES", 2)
    table = warehouse.table("repo_directory", names.DIRECTORY_LAYOUT)
    merge_repos("2024-03-01", range(5_000))
    base_files = list_data_files(table)
    for repo_id in (1, 2, 5_000):
        merge_repos("2024-03-02", [repo_id])
    assert (
        base_files < list_data_files(table)
        and len(list_data_files(table) - base_files) == 1
    )
    assert (table.read().count(), names.read_directory(warehouse).count()) == (
        5_003,
        5_001,
    )

    merge_repos("2024-02-01", range(4_000))
    assert table.read().count() == 5_001
    renamed_df = names.read_directory(warehouse).filter("repo_id = '1'")
    assert collect_rows(renamed_df) == [
        ("1", "2024-03-02/1", "u", at("2024-02-01"), at("2024-03-02"))
    ]
