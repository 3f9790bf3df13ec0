"""Tests for the hourly and daily batch jobs on small archives with synthetic malformed lines."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from hourmill import Warehouse
from hourmill.functions.times import DayRange
from hourmill.operators.hours import events_within
from hourmill.operators.summaries import summarize
from hourmill.plans import erasure, ingest, load, schedule
from hourmill.schemas import USER_SUMMARY, EventField
from hourmill.sources.tables import Table
from tests.support import (
    at,
    clean_events,
    event,
    event_line,
    facts,
    list_data_files,
    make_df,
    lines,
    collect_rows,
    collect_values,
)

FEB_29, MAR_1, MAR_2, MAR_3 = date(2024, 2, 29), *(
    date(2024, 3, day) for day in (1, 2, 3)
)
HOUR = "2024-03-01T10:00"
NEXT_HOUR = "2024-03-01T11:00"

PRIVATE_EVENT_LINE = event_line(
    "2", "2024-03-01T23:59:59Z", public=False, actor={"id": 10, "login": "new"}
)
RENAMED_REPO = {"id": 100, "name": "b"}
ARCHIVE_LINES = [
    event_line("1", "2024-03-01T00:00:00Z"),
    PRIVATE_EVENT_LINE,
    PRIVATE_EVENT_LINE,
    event_line(
        "3", type="WatchEvent", public=None, actor={"id": 11}, repo=RENAMED_REPO
    ),
    event_line("4", "2024-03-02T00:00:00Z", actor=None),
    event_line("5", "not-a-time"),
    event_line("6", repo={"id": 100, "name": "😀" * 256}),
    '{"id":"7","type":"PushEv',
    "",
]


def stored(warehouse, summary):
    return collect_rows(warehouse.summary(summary).read())


@pytest.fixture
def user_warehouse(spark):
    return Warehouse.temporary(spark, summaries=[USER_SUMMARY], fact_name="all_events")


def test_replaying_empty_hour_clears_it_in_every_layer(spark, user_warehouse):
    ingest.replay_lines(
        user_warehouse,
        lines(spark, {HOUR: ARCHIVE_LINES, NEXT_HOUR: [event_line("9")]}),
    )
    ingest.replay_lines(user_warehouse, lines(spark, {HOUR: [""]}))
    assert collect_values(user_warehouse.clean.read(), "event_id") == ["9"]
    assert collect_values(user_warehouse.fact.read(), "event_id") == ["9"]
    assert user_warehouse.rejected_lines.read().isEmpty()
    assert user_warehouse.refused_events.read().isEmpty()
    assert user_warehouse.null_key_events.read().isEmpty()
    assert stored(user_warehouse, USER_SUMMARY) == [
        (MAR_1, "10", 1, 1, 0),
        (MAR_1, "11", 1, 0, 0),
    ]


def test_appends_are_idempotent_only_with_same_load_id(spark, warehouse):
    max_length_event = event(repo_name="😀" * 255)
    clean_df = clean_events(
        spark, [max_length_event, event(user_login="x" * 255 + " ")]
    )
    for load_id in (None, None, "nightly", "nightly"):
        load.append_events(warehouse, clean_df, load_id)
    assert (
        collect_values(warehouse.fact.read(), "repo_name")
        == [max_length_event["repo_name"]] * 3
    )
    assert warehouse.refused_events.read().count() == 3


def test_schema_evolution_validates_added_columns(spark, warehouse):
    warehouse.fact.append(facts(spark, [event(event_id="0")]))
    raw_lines = [
        event_line(str(n), org=org) for n, org in enumerate([{"login": "o"}, "o"], 1)
    ]
    raw_lines += [event_line("3", org={"login": "x" * 256}), "not json"]
    added_fields = [EventField("org_login", "org.login")]
    load.widen_and_append(warehouse, lines(spark, {HOUR: raw_lines}), added_fields)
    expected = [("0", None), ("1", "o"), ("2", None)]
    assert collect_rows(warehouse.fact.read(), "event_id", "org_login") == expected
    assert collect_values(warehouse.refused_events.read(), "org_login") == ["x" * 256]
    assert collect_values(warehouse.rejected_lines.read(), "line_text") == ["not json"]


def test_day_range_rejects_datetimes():
    with pytest.raises(TypeError):
        DayRange(at(HOUR), at(NEXT_HOUR))


def test_daily_summary_prunes_scan_and_shuffles_once(spark, warehouse, capsys):
    warehouse.fact.append(facts(spark, [event(), event("2024-03-02T01:00")]))
    one_day_df = events_within(warehouse.fact.read(), DayRange(MAR_1, MAR_2))
    summarize(one_day_df, USER_SUMMARY).explain("formatted")
    plan = capsys.readouterr().out
    assert re.search(r"PartitionFilters: .*event_date.* < 2024-03-02", plan)
    assert (
        "ReadSchema: struct<event_created_at:timestamp,is_public:boolean,user_id:string>"
        in plan
    )
    assert len(re.findall(r"\) Exchange", plan)) == 1


def test_scheduled_runs_wait_catch_up_and_recover_from_failure(
    spark, user_warehouse, stop_once
):
    late_event = event(archive_hour=at("2024-03-02T23"))
    events_df = facts(
        spark,
        [event(), event("2024-03-01T23:59"), event("2024-03-02T00:00"), late_event],
    )

    def run_at(time):
        return schedule.run_scheduled(user_warehouse, events_df, at(time))

    assert run_at("2024-03-02T23:59") == []
    assert run_at("2024-03-03T00:00") == ["2024-03-01"]
    assert stored(user_warehouse, USER_SUMMARY) == [(MAR_1, "10", 2, 2, 0)]
    stop_once(schedule, "store_facts", after=True)
    with pytest.raises(RuntimeError, match="stopped"):
        run_at("2024-03-04T00:00")
    assert run_at("2024-03-09T00:00") == ["2024-03-01", "2024-03-02"]
    assert run_at("2024-03-09T00:00") == []
    assert stored(user_warehouse, USER_SUMMARY) == [
        (MAR_1, "10", 3, 3, 0),
        (MAR_2, "10", 1, 1, 0),
    ]


def test_erasure_counts_duplicates_and_nulls_and_skips_unaffected_partitions(
    spark, warehouse
):
    null_time_events = [event(None), event(None, user_id=None)]
    other_user_events = [event("2024-03-02T10:00", user_id="11")] * 2
    warehouse.fact.append(
        facts(spark, [event(), event(), *null_time_events, *other_user_events])
    )
    compacted_events = [
        event("2024-03-01T12:00"),
        event("2024-03-01T13:00", user_id=""),
    ]
    warehouse.fact.append(facts(spark, compacted_events), merged=F.lit(True))
    unaffected_files = list_data_files(warehouse.fact, "archive_date=2024-03-02")
    accounts_df = make_df(spark, [("10",), ("10",), (None,)], "user_id string")

    def erase(user_ids_df):
        return collect_rows(erasure.erase_accounts(warehouse, user_ids_df))

    assert erase(accounts_df.limit(0)) == [("fact", MAR_1, 0, 6), ("fact", MAR_2, 0, 2)]
    assert erase(accounts_df) == [("fact", MAR_1, 4, 2), ("fact", MAR_2, 0, 2)]
    on_disk_df = spark.read.parquet(*map(str, list_data_files(warehouse.fact)))
    assert collect_values(on_disk_df, "user_id") == [None, "", "11", "11"]
    assert (
        list_data_files(warehouse.fact, "archive_date=2024-03-02")
        == unaffected_files
        != set()
    )


def test_erasure_does_not_rescan_table_to_find_partitions(
    spark, warehouse, monkeypatch
):
    warehouse.fact.append(facts(spark, [event(), event(user_id="11")]))
    original_partitions_of = Table._partitions_of
    plans = []

    def capture_plan(table, df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_partitions_of(table, df)

    monkeypatch.setattr(Table, "_partitions_of", capture_plan)
    report_df = erasure.erase_accounts(
        warehouse, make_df(spark, [("10",)], "user_id string")
    )
    assert collect_rows(report_df) == [("fact", MAR_1, 1, 1)]
    assert not any(warehouse.fact_name in plan for plan in plans)
