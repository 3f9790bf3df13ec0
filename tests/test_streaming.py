"""Streaming job tests with a restart before each micro-batch and injected mid-batch failures."""

from datetime import date, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from hourmill.schemas import FACT_COLUMNS, REPO_SUMMARY, USER_SUMMARY
from hourmill.streaming import identities, ingest, stars, summaries
from tests.support import (
    at,
    clean_events,
    event,
    facts,
    list_data_files,
    lines,
    collect_rows,
    collect_values,
)

MAR_1, MAR_2 = date(2024, 3, 1), date(2024, 3, 2)


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Append rows to the stream source and run a job until all available input is processed."""

    def run(job, rows, build_df=facts):
        batch_df = build_df(spark, rows)
        if rows:
            batch_df.coalesce(1).write.mode("append").parquet(str(tmp_path))
        job(warehouse, spark.readStream.schema(batch_df.schema).parquet(str(tmp_path)))

    return run


@pytest.fixture
def deliver_twice(deliver, stop_once):
    """Run a job on new rows, fail it after the given step, then restart it to replay the batch."""

    def run(job, module, step, rows, build_df=facts):
        stop_once(module, step, after=True)
        with pytest.raises(StreamingQueryException, match="stopped"):
            deliver(job, rows, build_df)
        deliver(job, [], build_df)

    return run


def make_star_event(time, **columns):
    return event(time, event_type="WatchEvent", **columns)


def make_fork_event(time, **columns):
    return event(time, event_type="ForkEvent", **columns)


def test_append_and_refresh_counts_new_and_existing_rows_once(
    spark, warehouse, deliver, deliver_twice
):
    warehouse.fact.append(facts(spark, [event(), event("2024-03-02T10:00")]))
    deliver(ingest.append_and_refresh, [event()], clean_events)
    deliver_twice(
        ingest.append_and_refresh, ingest, "append_events", [event()], clean_events
    )
    assert warehouse.fact.read().count() == 4
    assert collect_rows(warehouse.summary(USER_SUMMARY).read()) == [
        (MAR_1, "10", 3, 3, 0)
    ]


def test_summaries_include_arbitrarily_late_events(warehouse, deliver, deliver_twice):
    deliver(
        summaries.maintain_summaries, [event(), event("2024-03-02T10:00"), event(None)]
    )
    late_rows = [
        event(is_public=False, archive_hour=at("2025-01-01T00")),
        event(user_id=None),
    ]
    deliver_twice(
        summaries.maintain_summaries, summaries, "_add_batch_counts", late_rows
    )
    user_rows = collect_rows(warehouse.summary(USER_SUMMARY).read())
    assert user_rows == [(MAR_1, "10", 2, 1, 1), (MAR_2, "10", 1, 1, 0)]
    assert collect_values(warehouse.summary(REPO_SUMMARY).read(), "total_events") == [
        1,
        3,
    ]
    assert collect_values(summaries.uncounted_events(warehouse).read(), "summary") == [
        "user"
    ]


def test_day_is_published_once_at_its_deadline(warehouse, deliver, deliver_twice):
    def make_archived_event(archive_hour, time="2024-03-01T10:00", **columns):
        return event(time, archive_hour=at(archive_hour), **columns)

    future_event = make_archived_event("2024-03-01T10", "2030-01-01T00:00")
    deliver(
        summaries.close_days,
        [event(), future_event, make_archived_event("2024-03-02T22")],
    )
    assert summaries.closed_days(warehouse).read().isEmpty()

    boundary_rows = [
        make_archived_event("2024-03-02T23"),
        make_archived_event("2024-03-03T00", event_id="late"),
    ]
    deliver_twice(summaries.close_days, summaries, "_close_due_days", boundary_rows)
    deliver(
        summaries.close_days,
        [make_archived_event("2024-03-02T05", event_id="out of order")],
    )

    assert collect_rows(summaries.closed_days(warehouse).read()) == [
        (MAR_1, "PushEvent", 3, 3, 0)
    ]
    late_event_ids = collect_values(summaries.late_events(warehouse).read(), "event_id")
    assert late_event_ids == ["late", "out of order"]


def test_deduplicate_keeps_first_arrival_per_event_id(
    warehouse, deliver, deliver_twice
):
    deliver(
        identities.deduplicate,
        [event("2024-03-01T12:00"), event(), event(event_id=None)],
    )
    second_batch = [
        event("2025-03-01T10:00", event_id=event_id)
        for event_id in ("1", "1", "1 ", None)
    ]
    deliver_twice(
        identities.deduplicate, identities, "_append_first_arrivals", second_batch
    )
    assert collect_rows(
        identities.unique_events(warehouse).read(), "event_id", "archive_hour"
    ) == [
        ("1", at("2024-03-01T10")),
        ("1 ", at("2025-03-01T10")),
    ]
    assert identities.unidentified_events(warehouse).read().count() == 2


def test_deduplicate_preserves_entire_first_row_including_nulls(
    spark, warehouse, deliver
):
    null_row = dict.fromkeys(FACT_COLUMNS)
    first_arrivals = [
        event(),
        event(event_id="2", user_id=None),
        null_row | {"event_id": ""},
    ]
    new_event = event("2024-03-02T10:00", event_id="3", repo_name="z")
    deliver(
        identities.deduplicate,
        [*first_arrivals, event(), event(event_id="2"), null_row, null_row],
    )
    deliver(identities.deduplicate, [event("2024-02-01T10:00"), first_arrivals[2]])
    deliver(
        identities.deduplicate,
        [event("2024-03-02T11:00", event_id="3"), *[new_event] * 50],
    )
    deliver(identities.deduplicate, [null_row])
    stored_rows = collect_rows(
        identities.unique_events(warehouse).read(), *FACT_COLUMNS
    )
    assert stored_rows == collect_rows(facts(spark, [*first_arrivals, new_event]))
    assert identities.unidentified_events(warehouse).read().count() == 3


def test_deduplicate_scans_batch_once(warehouse, deliver, monkeypatch):
    plans = {}

    def capture_plan(table, df, batch_id):
        plans[table] = df._jdf.queryExecution().optimizedPlan()

    monkeypatch.setattr(identities, "append_batch", capture_plan)
    deliver(identities.deduplicate, [event(), event(), event(event_id="2")])
    assert plans[identities.unique_events(warehouse)].collectLeaves().size() == 1


def test_late_event_does_not_overwrite_newer_login(warehouse, deliver, deliver_twice):
    deliver(
        identities.track_logins, [event(), event(user_login="Ann"), event(user_id="11")]
    )
    late_rows = [
        event("2024-01-01T00:00", user_login="zed"),
        event("2024-04-01T00:00", user_login=None),
    ]
    deliver_twice(identities.track_logins, identities, "_upsert_logins", late_rows)
    assert collect_rows(identities.user_logins(warehouse)) == [
        ("10", "ann", at("2024-03-01T10"), 3),
        ("11", "ann", at("2024-03-01T10"), 1),
    ]


@pytest.mark.parametrize("step", ["add_to_totals", "_recount_alerts"])
def test_late_star_triggers_burst_alert(warehouse, deliver, deliver_twice, step):
    times = ("2024-03-01T10:15", "2024-03-01T10:20", "2025-01-01T00:00")
    deliver(stars.flag_bursts, [make_star_event(time) for time in times])
    deliver_twice(stars.flag_bursts, stars, step, [make_star_event("2024-03-01T11:00")])
    alerts = collect_rows(
        stars.burst_alerts(warehouse).read(), "window_start", "n_stars"
    )
    assert alerts == [(at("2024-03-01T10:15"), 3)]


def test_detects_bursts_across_midnight_without_rewriting_other_partitions(
    warehouse, deliver
):
    initial_times = (
        "2024-02-01T10:00",
        "2024-03-01T23:15",
        "2024-03-01T23:20",
        "2024-03-05T00:14",
    )
    deliver(stars.flag_bursts, [make_star_event(time) for time in initial_times])
    old_partition_df = (
        stars.star_counts(warehouse).read().filter("star_date = DATE '2024-02-01'")
    )
    old_files = collect_values(
        old_partition_df.select(F.input_file_name().alias("file")), "file"
    )
    incoming_times = ("2024-03-02T00:10", "2024-03-04T23:15", "2024-03-04T23:15")
    deliver(stars.flag_bursts, [make_star_event(time) for time in incoming_times])
    deliver(stars.flag_bursts, [make_fork_event("2024-03-02T00:10")])
    alerts = collect_rows(
        stars.burst_alerts(warehouse).read(), "window_start", "n_stars"
    )
    assert alerts == [(at("2024-03-01T23:15"), 3), (at("2024-03-04T23:15"), 3)]
    assert (
        set() < set(old_files) < set(stars.star_counts(warehouse).read().inputFiles())
    )


def test_max_lateness_expires_old_windows(warehouse, deliver, deliver_twice):
    job = partial(stars.flag_bursts, min_stars=2, max_lateness=timedelta(days=1))
    rows = [make_star_event("2024-03-01T10:15"), make_star_event("2025-01-01T00:00")]
    deliver(job, rows)
    deliver_twice(job, stars, "_upsert_alerts", rows)
    assert collect_values(stars.burst_alerts(warehouse).read(), "n_stars") == [2] * 4
    window_ends = collect_values(stars.burst_alerts(warehouse).read(), "window_end")
    assert {end.year for end in window_ends} == {2025}


def test_star_fork_join_matches_in_either_arrival_order(
    warehouse, deliver, deliver_twice
):
    fork_times = [
        "2024-03-01T23:29:59",
        "2024-03-02T00:30",
        "2024-03-02T00:30:00.000001",
    ]
    deliver(stars.match_stars_to_forks, [make_fork_event(time) for time in fork_times])
    star_events = [make_star_event("2024-03-01T23:30")] * 2 + [
        make_star_event("2024-03-01T23:30", user_id="11")
    ]
    deliver_twice(stars.match_stars_to_forks, stars, "_append_matches", star_events)
    deliver(
        stars.match_stars_to_forks,
        [
            make_fork_event("2024-03-01T23:30"),
            make_fork_event(fork_times[1]),
            star_events[0],
        ],
    )
    assert collect_rows(
        stars.star_fork_matches(warehouse).read(), "user_id", "forked_at"
    ) == [
        ("10", at("2024-03-01T23:30")),
        ("10", at("2024-03-02T00:30")),
    ]


def test_running_totals_keep_one_row_per_key_across_batches(warehouse, deliver):
    for _ in range(3):
        deliver(summaries.maintain_summaries, [event()])
    totals_df = warehouse.table(
        "running_totals", summaries.RUNNING_TOTALS_LAYOUT
    ).read()
    assert collect_rows(totals_df, "total_events", "last_batch_id") == [(3, 2)] * 3


def test_small_login_batch_appends_without_rewriting_existing_files(warehouse, deliver):
    deliver(identities.track_logins, [event(user_id=str(n**5)) for n in range(3_000)])
    table = warehouse.table("user_logins", identities.USER_LOGINS_LAYOUT)
    files_before = list_data_files(table)
    deliver(
        identities.track_logins,
        [event("2024-04-01T00:00", user_id="1", user_login="new")],
    )
    assert files_before < list_data_files(table) and table.read().count() == 3_001
    changed_df = identities.user_logins(warehouse).filter("n_logins > 1")
    assert collect_rows(changed_df) == [("1", "new", at("2024-04-01"), 2)]
