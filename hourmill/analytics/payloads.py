"""Tables derived from event payloads, which are only stored in the raw layer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourmill.functions.events import (
    FORK,
    ISSUE,
    ISSUE_COMMENT,
    PULL_REQUEST,
    PUSH,
    all_not_null,
    is_type,
)
from hourmill.functions.json_fields import text_at
from hourmill.functions.times import is_in_archive_hours
from hourmill.operators.hours import list_hours
from hourmill.operators.parsing import parse_events_of_type, parse_events_of_types
from hourmill.operators.skew import salted_join
from hourmill.schemas import EventField
from hourmill.sources.scratch import materialize
from hourmill.sources.tables import Layout, Table
from hourmill.sources.warehouse import BY_ARCHIVE_DATE, Warehouse

REPO_ID = EventField("repo_id", "repo.id", "bigint")

COMMITS_LAYOUT = Layout(
    "line_id bigint, commit_no int, repo_id bigint, sha string, author_name string,"
    " message string, archive_hour timestamp, archive_date date",
    partition_by=("archive_date",),
    derived=BY_ARCHIVE_DATE,
    sort_by=("repo_id",),
)


def extract_push_commits(lines: DataFrame) -> DataFrame:
    """Explode push events into one row per commit, with its 1-based position as ``commit_no``."""
    commit = F.col("commit")
    passthrough_columns = [column for column in lines.columns if column != "line_text"]
    commits_field = EventField("commits", "payload.commits", "array<variant>")
    exploded_commits = parse_events_of_type(lines, PUSH, REPO_ID, commits_field).select(
        *passthrough_columns,
        "repo_id",
        F.posexplode("commits").alias("index", "commit"),
    )
    return exploded_commits.select(
        *passthrough_columns,
        (F.col("index") + 1).alias("commit_no"),
        "repo_id",
        text_at(commit, "sha").alias("sha"),
        text_at(commit, "author.name").alias("author_name"),
        text_at(commit, "message").alias("message"),
    )


def write_commits(warehouse: Warehouse, lines: DataFrame) -> Table:
    """Overwrite the commits table's rows for the archive hours present in ``lines``."""
    table = warehouse.table("commits", COMMITS_LAYOUT)
    table.replace_rows(
        is_in_archive_hours(list_hours(lines)), extract_push_commits(lines)
    )
    return table


def _seconds_since_opened(timestamp_column: str) -> Column:
    return F.expr(
        f"(unix_micros({timestamp_column}) - unix_micros(opened_at)) div 1000000"
    )


def pull_request_outcomes(lines: DataFrame) -> DataFrame:
    """Return each pull request's outcome (open, merged or closed) and time to close.

    Uses the first close event at or after the pull request was first opened.
    """
    event_time = F.col("happened_at")
    pr_keys = ["repo_id", "pr_number"]
    actions = materialize(
        parse_events_of_type(
            lines,
            PULL_REQUEST,
            REPO_ID,
            EventField("pr_number", "payload.number", "bigint"),
            EventField("action", "payload.action"),
            EventField("happened_at", "created_at", "timestamp"),
            EventField("merged", "payload.pull_request.merged", "boolean"),
        )
        .filter(
            F.col("action").isin("opened", "closed")
            & all_not_null(*pr_keys, "happened_at")
        )
        .groupBy(*pr_keys, "action", "happened_at")
        .agg(F.bool_or("merged").alias("merged"))
    )

    opens = actions.filter("action = 'opened'")
    closes = actions.filter("action = 'closed'")
    opened = opens.groupBy(pr_keys).agg(F.min(event_time).alias("opened_at"))
    closed = (
        salted_join(closes, opened, pr_keys, ["happened_at"])
        .filter(event_time >= F.col("opened_at"))
        .groupBy(pr_keys)
        .agg(
            F.min(event_time).alias("closed_at"),
            F.min_by("merged", event_time).alias("merged"),
        )
    )
    outcome = F.when(F.col("closed_at").isNull(), "open").when(
        F.col("merged"), "merged"
    )
    return opened.join(closed, pr_keys, "left").select(
        *pr_keys,
        "opened_at",
        "closed_at",
        outcome.otherwise("closed").alias("outcome"),
        _seconds_since_opened("closed_at").alias("seconds_open"),
    )


def issue_response_times(lines: DataFrame) -> DataFrame:
    """Compute each issue's time to first comment and time to first close.

    Both are measured from when the issue was first opened; earlier events are ignored.
    """
    event_time = F.col("happened_at")
    issue_keys = ["repo_id", "issue_number"]
    is_open_or_close = is_type(ISSUE) & F.col("action").isin("opened", "closed")
    is_comment = is_type(ISSUE_COMMENT) & (F.col("action") == "created")
    actions = materialize(
        parse_events_of_types(
            lines,
            [ISSUE, ISSUE_COMMENT],
            REPO_ID,
            EventField("issue_number", "payload.issue.number", "bigint"),
            EventField("action", "payload.action"),
            EventField("happened_at", "created_at", "timestamp"),
        )
        .filter(
            (is_open_or_close | is_comment) & all_not_null(*issue_keys, "happened_at")
        )
        .select(*issue_keys, "action", event_time)
    )

    def first_at(action: str) -> Column:
        return F.min(F.when(F.col("action") == action, event_time))

    opened = (
        actions.filter("action = 'opened'")
        .groupBy(issue_keys)
        .agg(F.min(event_time).alias("opened_at"))
    )
    return (
        salted_join(actions, opened, issue_keys, ["happened_at"])
        .filter(event_time >= F.col("opened_at"))
        .groupBy(*issue_keys, "opened_at")
        .agg(
            first_at("created").alias("first_comment_at"),
            first_at("closed").alias("closed_at"),
        )
        .withColumn("seconds_to_comment", _seconds_since_opened("first_comment_at"))
        .withColumn("seconds_to_close", _seconds_since_opened("closed_at"))
    )


def extract_fork_parents(lines: DataFrame) -> DataFrame:
    """Map each fork's ``repo_id`` to its ``parent_id``, using the smallest if events conflict."""
    fork_id_field = EventField("fork_id", "payload.forkee.id", "bigint")
    return (
        parse_events_of_type(lines, FORK, REPO_ID, fork_id_field)
        .filter(all_not_null("fork_id", "repo_id"))
        .groupBy("fork_id")
        .agg(F.min("repo_id"))
        .toDF("repo_id", "parent_id")
    )
