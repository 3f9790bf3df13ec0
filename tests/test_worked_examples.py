"""Tests for named queries using small synthetic datasets and hand-computed expected results."""

from datetime import date

import pytest

from hourmill.functions.times import DayRange
from hourmill.named_queries import named_queries
from hourmill.sources.snapshot import TABLE_SCHEMAS
from tests.support import (
    at,
    clean_events,
    event,
    event_line,
    make_df,
    lines,
    collect_rows,
)

MAR_1, MAR_2 = date(2024, 3, 1), date(2024, 3, 2)
STAR = "WatchEvent"
FORK = "ForkEvent"
REQUEST = "PullRequestEvent"

DRIFTED = {
    "fact_events": [
        event(),
        event(),
        event(user_id="11", is_public=False),
        event(user_id=None),
    ],
    "stored_event_summary": [(MAR_1, "PushEvent", 4, 3, 1)],
    "stored_repo_summary": [(MAR_1, "100", "o/a", 4), (MAR_2, "100", "o/a", None)],
    "stored_user_summary": [(MAR_1, "10", 2, 2, None), (MAR_1, "12", 2, 2, 0)],
}


@pytest.fixture
def run(spark, tmp_path):
    """Run a named query on a snapshot of the given tables."""

    def run_query(query_name, *args, **tables):
        for table_name, data in tables.items():
            if table_name.endswith("_lines"):
                data = lines(spark, {"2024-03-01T10": data})
            elif table_name == "clean_events":
                data = clean_events(spark, data)
            else:
                data = make_df(spark, data, TABLE_SCHEMAS[table_name])
            data.coalesce(1).write.parquet(f"{tmp_path}/{table_name}.parquet")
        return collect_rows(named_queries()[query_name](spark, str(tmp_path), *args))

    return run_query


def clock(time):
    return at(f"2024-03-01T{time}")


def test_gap_of_exactly_30_minutes_continues_session(run):
    rows = [event(clock("10:00")), event(clock("10:30"), repo_id="200")] * 2
    rows += [
        event(clock("11:00:00.000001"), repo_id=None),
        event(None),
        event(user_id=None),
    ]
    rows += [event(clock("23:50")), event("2024-03-02T00:10")]
    assert run("user_sessions", fact_events=rows) == [
        ("10", clock("10:00"), clock("10:30"), 4, 2),
        ("10", clock("11:00:00.000001"), clock("11:00:00.000001"), 1, 0),
        ("10", clock("23:50"), at("2024-03-02T00:10"), 2, 1),
    ]


def test_funnel_counts_steps_with_equal_timestamps(run):
    steps_by_user = {
        "at once": [(STAR, "10"), (FORK, "10"), (REQUEST, "10")],
        "forks again": [(FORK, "09"), (STAR, "10"), (REQUEST, "11"), (FORK, "12")],
        "forked before": [(FORK, "09"), (STAR, "10"), (STAR, "10"), (REQUEST, "11")],
        "no star": [(FORK, "10"), (REQUEST, "11")],
    }
    rows = [
        event(clock(hour), user_id=user, event_type=event_type)
        for user, steps in steps_by_user.items()
        for event_type, hour in steps
    ]
    assert run("contribution_funnel", fact_events=rows) == [("100", 3, 2, 1)]


def test_trend_baseline_covers_seven_calendar_days(run):
    stargazers = {
        "02-20": "abcc",
        "02-21": "ab",
        "02-27": "abcd",
        "02-28": "abc",
        "03-07": "abc",
    }
    rows = [
        event(f"2024-{day}T23:59", event_type=STAR, user_id=user)
        for day, users in stargazers.items()
        for user in users
    ]
    assert run("trending_repos", fact_events=rows) == [
        (date(2024, 2, 20), "100", 3, 0, 3.0),
        (date(2024, 2, 27), "100", 4, 5, 28 / 12),
        (date(2024, 3, 7), "100", 3, 0, 3.0),
    ]


def test_pull_request_outcome_ignores_close_before_open(run):
    def make_pr_line(number, action, time, merged=False):
        payload = {
            "number": number,
            "action": action,
            "pull_request": {"merged": merged},
        }
        return event_line(time=f"2024-03-01T{time}Z", type=REQUEST, payload=payload)

    json_lines = [
        make_pr_line(number, "opened", "10:00:00.5") for number in (1, 2, 3, "4")
    ]
    json_lines += [
        make_pr_line(1, "closed", "09:00", True),
        make_pr_line(5, "closed", "11:00"),
    ]
    json_lines += [
        make_pr_line(2, "closed", "10:00:02"),
        make_pr_line(2, "closed", "10:00:02", True),
    ]
    json_lines += [
        make_pr_line(3, "closed", "10:00:00.5", "true"),
        make_pr_line(3, "closed", "12:00", True),
    ]
    opened_at = clock("10:00:00.5")
    assert run("pull_request_outcomes", archive_lines=json_lines) == [
        (100, 1, opened_at, None, "open", None),
        (100, 2, opened_at, clock("10:00:02"), "merged", 1),
        (100, 3, opened_at, opened_at, "closed", 0),
    ]


def test_issue_response_is_first_comment_at_or_after_open(run):
    def make_issue_line(number, action, time, event_type="IssuesEvent"):
        payload = {"issue": {"number": number}, "action": action}
        return event_line(time=f"2024-03-01T{time}Z", type=event_type, payload=payload)

    def make_comment_line(number, time, action="created"):
        return make_issue_line(number, action, time, "IssueCommentEvent")

    json_lines = [
        make_issue_line(number, "opened", "10:00") for number in (1, 2, 2.5)
    ] + [make_comment_line(3, "11:00")]
    json_lines += [
        make_issue_line(1, "opened", "10:30"),
        make_issue_line(1, "closed", "10:00"),
        make_comment_line(1, "10:01:00.9"),
    ]
    json_lines += [
        make_comment_line(2, "09:59"),
        make_comment_line(2, "11:00", "edited"),
        make_issue_line(2, "created", "11:00"),
    ]
    assert run("issue_response_times", issue_lines=json_lines) == [
        (100, 1, clock("10:00"), clock("10:01:00.9"), clock("10:00"), 60, 0),
        (100, 2, clock("10:00"), None, None, None, None),
    ]


def test_non_object_commits_keep_their_array_position(run):
    commits = [
        {"sha": "a", "author": {"name": "É"}, "message": "x\ny"},
        "b",
        None,
        {"author": 1},
    ]
    json_lines = [
        event_line(payload={"commits": commits, "size": 1}, repo={"id": "100"}),
        event_line(payload={"commits": {"sha": "c"}}),
        event_line(payload={"commits": commits}, type=FORK),
    ]
    assert run("push_commits_extract", archive_lines=json_lines) == [
        (0, 1, None, "a", "É", "x\ny"),
        *((0, position, None, None, None, None) for position in (2, 3, 4)),
    ]


def test_late_event_does_not_overwrite_newer_repo_name(run):
    existing_rows = [
        event(clock("10"), repo_name="new"),
        event(clock("12"), repo_name=None, repo_url=""),
    ]
    incoming_rows = [
        event(clock("09"), repo_name="old", archive_hour=at("2024-03-09T00"))
    ]
    incoming_rows += [
        event(repo_id="7", repo_name=name, repo_url=None) for name in ("B", "a")
    ]
    assert run(
        "repo_directory_merge", fact_events=existing_rows, clean_events=incoming_rows
    ) == [
        ("100", "new", "", clock("09"), clock("12")),
        ("7", "a", None, clock("10"), clock("10")),
    ]


def test_missing_hour_reports_first_matching_reason(run):
    downloads = [
        (1, 200, 0),
        (1, 200, 5),
        (2, 404, 9),
        (2, 200, 0),
        (3, 200, None),
        (4, 404, 0),
    ]
    runs = [
        (run_id, clock(f"{hour:02}"), None, "success", status, n_bytes)
        for run_id, (hour, status, n_bytes) in enumerate(downloads)
    ]
    loaded_rows = [
        event(clock("00:30"), archive_hour=clock(f"{hour:02}")) for hour in range(4, 24)
    ]
    assert run(
        "missing_hours",
        DayRange(MAR_1, MAR_2),
        fact_events=loaded_rows,
        hourly_runs=runs,
    ) == [
        (clock("00"), "never_run", 0),
        (clock("01"), "not_loaded", 2),
        (clock("02"), "empty", 2),
        (clock("03"), "fetch_failed", 1),
    ]


def test_row_is_counted_for_each_violated_constraint(run):
    rows = [event(user_id=None, repo_name="x" * 255 + " ")] * 2
    rows += [event(None, repo_id=None), event(event_type="", repo_url="😀" * 255)]
    assert run("constraint_violations", clean_events=rows) == [
        (clock("10"), "null_key", "user_id", 2),
        (clock("10"), "null_time", "event_created_at", 1),
        (clock("10"), "too_long", "repo_name", 2),
    ]


def test_drift_audit_distinguishes_missing_orphaned_and_stale_keys(run):
    assert run("summary_drift_audit", **DRIFTED) == [
        ("event", MAR_1, 0, 0, 0, 1, 4, 4),
        ("repo", MAR_1, 0, 0, 0, 1, 4, 4),
        ("repo", MAR_2, 0, 1, 0, 0, 0, 0),
        ("user", MAR_1, 1, 1, 1, 0, 4, 3),
    ]


def test_drift_repair_upserts_stale_and_missing_keys_without_deleting(run):
    assert run("summary_drift_repair", **DRIFTED) == [
        ("event", MAR_1, "PushEvent", "", 4, 3, 1),
        ("repo", MAR_1, "100", "o/a", 4, None, None),
        ("repo", MAR_2, "100", "o/a", None, None, None),
        ("user", MAR_1, "10", "", 2, 2, 0),
        ("user", MAR_1, "11", "", 1, 0, 1),
        ("user", MAR_1, "12", "", 2, 2, 0),
    ]


def test_totals_check_requires_date_in_every_summary(run):
    expected = [(MAR_1, 4, 4, 4, True), (MAR_2, None, None, None, False)]
    assert run("summary_totals_check", **DRIFTED) == expected


def test_duplicate_events_conflict_on_differing_or_missing_values(run):
    rows = [event(), event(archive_hour=clock("11"), user_login="Ann", repo_url=None)]
    rows += [event(event_id="2"), event(event_id="2", archive_hour=clock("11"))]
    expected = [("1", 2, clock("10"), clock("11"), "user_login,repo_url")]
    assert run("conflicting_event_copies", fact_events=rows) == expected


def test_repo_name_reuse_links_each_repo_to_its_predecessor(run):
    observations = [("10", "3"), ("13", "3"), ("11", "2"), ("12", "1")]
    rows = [event(clock(hour), repo_id=repo_id) for hour, repo_id in observations]
    assert run("repo_name_reuse", fact_events=[*rows, event(repo_name="O/a")]) == [
        ("o/a", "1", clock("12"), "2", clock("11")),
        ("o/a", "2", clock("11"), "3", clock("13")),
    ]


def test_reverting_to_previous_login_creates_new_version(run):
    observations = [
        ("10", "a"),
        ("11", "a"),
        ("12", "a"),
        ("12", "b"),
        ("13", None),
        ("14", "a"),
    ]
    rows = [event(clock(hour), user_login=login) for hour, login in observations]
    assert run("user_login_history", fact_events=rows) == [
        ("10", 1, "a", clock("10"), clock("12")),
        ("10", 2, "b", clock("12"), clock("14")),
        ("10", 3, "a", clock("14"), None),
    ]
