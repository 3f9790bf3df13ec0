"""Schemas for events in each layer and for the three daily summaries."""

from dataclasses import dataclass

MAX_TEXT_LENGTH = 255


@dataclass(frozen=True)
class EventField:
    """A clean layer column and its source JSON field."""

    column: str
    path: str
    clean_type: str = "string"

    @property
    def fact_type(self) -> str:
        """The column's type in the fact table, which stores ids as decimal strings."""
        return "string" if self.clean_type == "bigint" else self.clean_type


EVENT_FIELDS = (
    EventField("event_id", "id"),
    EventField("event_type", "type"),
    EventField("event_created_at", "created_at", "timestamp"),
    EventField("is_public", "public", "boolean"),
    EventField("user_id", "actor.id", "bigint"),
    EventField("user_login", "actor.login"),
    EventField("user_display_login", "actor.display_login"),
    EventField("repo_id", "repo.id", "bigint"),
    EventField("repo_name", "repo.name"),
    EventField("repo_url", "repo.url"),
)

EVENT_COLUMNS = tuple(field.column for field in EVENT_FIELDS)
FACT_COLUMNS = (*EVENT_COLUMNS, "archive_hour")

CLEAN_EVENT_DDL = ", ".join(
    f"{field.column} {field.clean_type}" for field in EVENT_FIELDS
)
FACT_EVENT_DDL = ", ".join(
    f"{field.column} {field.fact_type}" for field in EVENT_FIELDS
)
CLEAN_DDL = f"{CLEAN_EVENT_DDL}, archive_hour timestamp"
FACT_DDL = f"{FACT_EVENT_DDL}, archive_hour timestamp"
LINES_DDL = "line_id bigint, archive_hour timestamp, line_text string"

# Common fields of raw archive events. Each payload contains only the fields for its event type.
RAW_EVENT_DDL = """
    id string, type string, created_at timestamp, public boolean,
    actor struct<id: bigint, login: string, display_login: string, url: string>,
    repo struct<id: bigint, name: string, url: string>,
    org struct<id: bigint, login: string>,
    payload struct<
        action: string, number: bigint, ref: string, ref_type: string, size: bigint,
        commits: array<
            struct<sha: string, author: struct<name: string>, message: string, `distinct`: boolean>
        >,
        pull_request: struct<title: string, body: string, merged: boolean>,
        issue: struct<number: bigint, title: string, body: string, labels: array<string>>,
        comment: struct<body: string, user: struct<login: string, type: string>>,
        forkee: struct<id: bigint, full_name: string, public: boolean>,
        release: struct<tag_name: string, body: string>
    >
"""


@dataclass(frozen=True)
class Summary:
    """A table of event counts grouped by UTC day and the ``group_by`` columns."""

    name: str
    table: str
    group_by: tuple[str, ...]
    counts: tuple[str, ...] = (
        "total_events",
        "total_public_events",
        "total_private_events",
    )

    @property
    def key(self) -> tuple[str, ...]:
        """The primary key columns."""
        return ("aggregation_date", *self.group_by)

    @property
    def ddl(self) -> str:
        """The table schema as a DDL string."""
        group_fields = [f"{column} string" for column in self.group_by]
        count_fields = [f"{column} int" for column in self.counts]
        return ", ".join(["aggregation_date date", *group_fields, *count_fields])


EVENT_SUMMARY = Summary("event", "daily_event_summary", ("event_type",))
REPO_SUMMARY = Summary(
    "repo", "repo_activity_summary", ("repo_id", "repo_name"), ("total_events",)
)
USER_SUMMARY = Summary("user", "user_activity_summary", ("user_id",))
SUMMARIES = (EVENT_SUMMARY, REPO_SUMMARY, USER_SUMMARY)
