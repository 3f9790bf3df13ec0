"""Shared SQL fragments for the DuckDB equivalents of the named queries.

Each package's ``equivalent_sql`` module defines one plain statement for every query with an exact
result. These document the expected output and let the tests verify it against a second engine. The
fragments here are common table expressions over the snapshot tables; timestamps are naive UTC.
"""

from hourmill.schemas import SUMMARIES, Summary

_NAIVE_HOUR = "make_timestamp(epoch_us(archive_hour)) AS archive_hour"
_NAIVE_TIMES = (
    f"make_timestamp(epoch_us(event_created_at)) AS event_created_at, {_NAIVE_HOUR}"
)

IN_REPORTING_DAYS = (
    "event_created_at >= DATE '2024-02-12' AND event_created_at < DATE '2024-03-11'"
)
IS_BLANK = r"regexp_full_match(line_text, '[ \t]*')"
FITS_FACT_TABLE = """coalesce(greatest(
    length(event_id), length(event_type), length(user_login), length(user_display_login),
    length(repo_name), length(repo_url)), 0) <= 255"""
TEXT_IDS = "user_id::VARCHAR AS user_id, repo_id::VARCHAR AS repo_id"

FACTS = f"facts AS (SELECT * REPLACE ({_NAIVE_TIMES}) FROM fact_events)"
PENDING_EVENTS = (
    f"waiting AS (SELECT * REPLACE ({_NAIVE_TIMES}, {TEXT_IDS}) FROM clean_events)"
)
RUNS = f"runs AS (SELECT * REPLACE ({_NAIVE_HOUR}) FROM hourly_runs)"
LINES = f"lines AS (SELECT line_id, {_NAIVE_HOUR}, line_text, 0 AS revision FROM archive_lines)"
LATEST_LINES = f"""{LINES},
reissues AS (
    SELECT line_id, {_NAIVE_HOUR}, line_text, revision FROM reissued_lines
    QUALIFY revision = max(revision) OVER (PARTITION BY archive_hour)),
newest_lines AS (
    FROM reissues
    UNION ALL FROM lines WHERE archive_hour NOT IN (SELECT archive_hour FROM reissues))"""
REPORTING_HOURS = """hours AS (
    SELECT unnest(range(TIMESTAMP '2024-02-12', TIMESTAMP '2024-03-11', INTERVAL 1 HOUR))
        AS archive_hour)"""

DOCUMENT = """CASE WHEN json_valid(line_text) THEN
    CASE WHEN json_type(line_text) = 'OBJECT' THEN line_text::JSON END END"""
DOCUMENTS = f"{LINES}, parsed AS (SELECT *, {DOCUMENT} AS doc FROM lines)"
CREATED_AT = r"""CASE
    WHEN regexp_full_match(doc->>'created_at', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?')
        THEN try_cast(doc->>'created_at' AS TIMESTAMP)
    WHEN regexp_full_match(
            doc->>'created_at', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
        THEN make_timestamp(epoch_us(try_cast(doc->>'created_at' AS TIMESTAMPTZ)))
    END"""


def integer_at(path: str) -> str:
    """Build SQL that extracts the integer at ``path`` in ``doc``, or null if there is none."""
    return (
        f"CASE WHEN json_type(doc, '$.{path}') IN ('BIGINT', 'UBIGINT')"
        f" THEN try_cast(doc->>'$.{path}' AS BIGINT) END"
    )


def boolean_at(path: str) -> str:
    """Build SQL that extracts the boolean at ``path`` in ``doc``, or null if there is none."""
    return f"CASE WHEN json_type(doc, '$.{path}') = 'BOOLEAN' THEN (doc->>'$.{path}') = 'true' END"


def clean_events_sql(lines: str, extra_columns: str = "") -> str:
    """Build SQL that parses the ``lines`` relation into clean events."""
    return f"""
    SELECT doc->>'id' AS event_id, doc->>'type' AS event_type, {CREATED_AT} AS event_created_at,
        {boolean_at("public")} AS is_public,
        {integer_at("actor.id")} AS user_id, doc->>'$.actor.login' AS user_login,
        doc->>'$.actor.display_login' AS user_display_login,
        {integer_at("repo.id")} AS repo_id, doc->>'$.repo.name' AS repo_name,
        doc->>'$.repo.url' AS repo_url, archive_hour, {extra_columns}
    FROM (SELECT *, {DOCUMENT} AS doc FROM {lines}) WHERE doc IS NOT NULL"""


def loaded(lines: str, extra_columns: str = "") -> str:
    """Build SQL that converts the ``lines`` relation into fact table rows."""
    events = clean_events_sql(lines, extra_columns)
    return f"SELECT * REPLACE ({TEXT_IDS}) FROM ({events}) WHERE {FITS_FACT_TABLE}"


def summary_counts_sql(summary: Summary, events: str, null_keys: bool = False) -> str:
    """Build SQL that aggregates the ``events`` relation into a summary's daily counts."""
    count_exprs = {
        "total_events": "count(*)",
        "total_public_events": "count(*) FILTER (is_public)",
        "total_private_events": "count(*) FILTER (NOT is_public)",
    }
    required_cols = ["event_created_at", *(() if null_keys else summary.group_by)]
    return f"""
    SELECT event_created_at::DATE AS aggregation_date, {", ".join(summary.group_by)},
        {", ".join(f"({count_exprs[name]})::INT AS {name}" for name in summary.counts)}
    FROM {events} WHERE {" AND ".join(f"{column} IS NOT NULL" for column in required_cols)}
    GROUP BY ALL"""


def upsert_summary_sql(summary: Summary, events: str, target: str | None = None) -> str:
    """Build SQL that returns a stored summary with the counts from ``events`` upserted."""
    updates = summary_counts_sql(summary, events)
    return f"""
    FROM ({updates})
    UNION ALL BY NAME
    FROM {target or f"stored_{summary.name}_summary"}
    ANTI JOIN ({updates}) USING ({", ".join(summary.key)})"""


def union_summaries_sql(tables: dict[Summary, str]) -> str:
    """Build SQL that unions the three summaries under a common schema."""
    selects = []
    for summary in SUMMARIES:
        key_col, *name_cols = summary.group_by
        selects.append(f"""
        SELECT '{summary.name}' AS summary, aggregation_date, {key_col} AS key_value,
            {name_cols[0] if name_cols else "''"} AS key_name, {", ".join(summary.counts)}
        FROM ({tables[summary]})""")
    return " UNION ALL BY NAME ".join(selects)


STORED_SUMMARIES = union_summaries_sql(
    {s: f"FROM stored_{s.name}_summary" for s in SUMMARIES}
)
