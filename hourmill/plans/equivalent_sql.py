"""DuckDB SQL equivalents of the batch job queries."""

from hourmill import equivalent_sql as sql
from hourmill.schemas import (
    EVENT_SUMMARY,
    REPO_SUMMARY,
    SUMMARIES,
    USER_SUMMARY,
    Summary,
)

_IN_RANGE_CTES = f"{sql.FACTS}, in_range AS (FROM facts WHERE {sql.IN_REPORTING_DAYS})"
_HOUR_REPLACE_CTES = f"""{sql.FACTS}, {sql.PENDING_EVENTS},
accepted AS (FROM waiting WHERE {sql.FITS_FACT_TABLE}),
removed AS (FROM facts SEMI JOIN waiting USING (archive_hour)),
updated AS (FROM facts ANTI JOIN waiting USING (archive_hour) UNION ALL FROM accepted)"""


def _on_days_without_null_keys(summary: Summary) -> str:
    has_null = " OR ".join(f"{column} IS NULL" for column in summary.group_by)
    return f"""(FROM in_range WHERE event_created_at::DATE NOT IN (
        SELECT event_created_at::DATE FROM in_range WHERE {has_null}))"""


def _on_days_not_stored(summary: Summary) -> str:
    return f"""(FROM in_range WHERE event_created_at::DATE NOT IN (
        SELECT aggregation_date FROM stored_{summary.name}_summary))"""


HOUR_MANIFEST = f"""
WITH {sql.RUNS},
hours AS (
    SELECT unnest(generate_series(min(archive_hour), max(archive_hour), INTERVAL 1 HOUR))
        AS archive_hour
    FROM runs)
SELECT archive_hour,
    strftime(archive_hour, 'http://archive.example/%Y-%m-%d-%-H.json.gz') AS source_url,
    strftime(archive_hour, 'archive/raw/%Y-%m-%d/%H/events.json.gz') AS raw_key,
    's3://datalake/' || raw_key AS raw_uri,
    strftime(archive_hour, 's3://datalake/archive/clean/%Y-%m-%d/%H/events.parquet') AS clean_uri,
    replace(clean_uri, 's3://datalake', '') AS clean_key
FROM hours"""

ARCHIVE_FETCH = f"""
WITH {sql.LINES},
hours AS (
    SELECT unnest(generate_series(min(archive_hour), max(archive_hour), INTERVAL 1 HOUR))
        AS archive_hour
    FROM lines),
files AS (
    SELECT archive_hour, bool_and({sql.IS_BLANK}) AS is_blank, count(*) AS n,
        sum(strlen(line_text) + 1)::BIGINT AS size
    FROM lines GROUP BY ALL)
SELECT archive_hour,
    CASE WHEN is_blank THEN 'empty' WHEN NOT is_blank THEN 'landed' ELSE 'missing' END AS status,
    if(status = 'landed', n, 0) AS n_lines, if(status = 'landed', size, 0) AS n_bytes
FROM hours LEFT JOIN files USING (archive_hour)"""

RAW_LANDING = f"""
WITH {sql.LATEST_LINES}
SELECT archive_hour, row_number() OVER (PARTITION BY archive_hour ORDER BY line_id) AS line_no,
    line_text
FROM newest_lines"""

JSON_SCAN_TOLERANT = f"""
WITH {sql.DOCUMENTS}
SELECT line_id, archive_hour, line_text FROM parsed WHERE doc IS NULL AND NOT {sql.IS_BLANK}"""

CLEAN_LAYER_REBUILD = f"WITH {sql.LATEST_LINES} {sql.clean_events_sql('newest_lines')}"

HOURLY_ARCHIVE_INGEST = f"WITH {sql.LINES} {sql.loaded('lines')}"

ARCHIVE_TO_SUMMARIES = f"""
WITH {sql.LINES}, facts AS ({sql.loaded("lines")})
{sql.union_summaries_sql({summary: sql.summary_counts_sql(summary, "facts") for summary in SUMMARIES})}"""

HOURLY_RANGE_BACKFILL = f"""
WITH {sql.LINES}, {sql.RUNS}, facts AS ({sql.loaded("lines")}),
hours AS (
    SELECT archive_hour,
        CASE WHEN archive_hour IN (SELECT archive_hour FROM runs WHERE run_state = 'success')
                THEN 'finished'
            WHEN archive_hour NOT IN (SELECT archive_hour FROM lines) THEN 'missing'
            WHEN archive_hour IN (SELECT archive_hour FROM lines WHERE NOT {sql.IS_BLANK})
                THEN 'loaded'
            ELSE 'empty' END AS status
    FROM generate_series(TIMESTAMP '2024-03-12', TIMESTAMP '2024-03-13 22:00:00', INTERVAL 1 HOUR)
        AS series (archive_hour))
SELECT hours.archive_hour, status, count(facts.archive_hour) AS loaded_events,
    min(event_created_at) AS first_event_at, max(event_created_at) AS last_event_at
FROM hours LEFT JOIN facts ON hours.archive_hour = facts.archive_hour AND status = 'loaded'
GROUP BY ALL"""

REISSUED_HOUR_REPLAY = f"""
WITH {sql.LATEST_LINES},
first_facts AS ({sql.loaded("lines")}), final_facts AS ({sql.loaded("newest_lines")}),
first_counts AS ({sql.summary_counts_sql(REPO_SUMMARY, "first_facts")})
{sql.upsert_summary_sql(REPO_SUMMARY, "final_facts", "first_counts")}"""

FACT_APPEND_LOAD = f"""
WITH {sql.FACTS}, {sql.PENDING_EVENTS} FROM facts UNION ALL FROM waiting WHERE {sql.FITS_FACT_TABLE}"""

FACT_HOUR_REPLACE = f"WITH {_HOUR_REPLACE_CTES} FROM updated"

FACT_WIDEN_FROM_RAW = f"""
WITH {sql.FACTS}, {sql.LINES},
wide AS ({
    sql.loaded(
        "lines", "doc->>'$.org.login' AS org_login, doc->>'$.payload.action' AS payload_action"
    )
})
FROM facts
UNION ALL BY NAME
FROM wide WHERE coalesce(greatest(length(org_login), length(payload_action)), 0) <= 255"""

FACT_CLUSTERED_LOOKUP = f"""
WITH {sql.FACTS}
SELECT 'time' AS lookup, * FROM facts WHERE event_created_at::DATE = DATE '2024-02-29'
UNION ALL SELECT 'type', * FROM facts WHERE event_type = 'ReleaseEvent'
UNION ALL SELECT 'user', * FROM facts WHERE user_id = '52913'"""

FACT_DATABASE_LOAD = f"""
WITH {sql.PENDING_EVENTS} SELECT * EXCLUDE (archive_hour) FROM waiting WHERE {sql.FITS_FACT_TABLE}"""

DAILY_EVENT_SUMMARY = f"WITH {_IN_RANGE_CTES} {sql.summary_counts_sql(EVENT_SUMMARY, 'in_range', null_keys=True)}"
REPO_ACTIVITY_SUMMARY = f"WITH {_IN_RANGE_CTES} {sql.summary_counts_sql(REPO_SUMMARY, 'in_range', null_keys=True)}"
USER_ACTIVITY_SUMMARY = f"WITH {_IN_RANGE_CTES} {sql.summary_counts_sql(USER_SUMMARY, 'in_range', null_keys=True)}"

UPSERT_EVENT_SUMMARY = (
    f"WITH {_IN_RANGE_CTES} {sql.upsert_summary_sql(EVENT_SUMMARY, 'in_range')}"
)
UPSERT_REPO_SUMMARY = (
    f"WITH {_IN_RANGE_CTES} {sql.upsert_summary_sql(REPO_SUMMARY, 'in_range')}"
)
UPSERT_USER_SUMMARY = (
    f"WITH {_IN_RANGE_CTES} {sql.upsert_summary_sql(USER_SUMMARY, 'in_range')}"
)
SUMMARY_DATABASE_UPSERT = UPSERT_USER_SUMMARY

DAILY_SUMMARY_REFRESH = f"""
WITH {_IN_RANGE_CTES}
{sql.union_summaries_sql({s: sql.upsert_summary_sql(s, _on_days_without_null_keys(s)) for s in SUMMARIES})}"""

DAILY_SUMMARY_CATCHUP = f"""
WITH {_IN_RANGE_CTES}
{sql.union_summaries_sql({s: sql.upsert_summary_sql(s, _on_days_not_stored(s)) for s in SUMMARIES})}"""

LATE_DATA_REFRESH = f"""
WITH {_HOUR_REPLACE_CTES},
touched AS (
    FROM updated WHERE event_created_at::DATE IN (
        SELECT event_created_at::DATE FROM (FROM accepted UNION ALL FROM removed)))
{sql.union_summaries_sql({summary: sql.upsert_summary_sql(summary, "touched") for summary in SUMMARIES})}"""

PARAMETERIZED_SQL = f"""
WITH {_IN_RANGE_CTES}
SELECT repo_id, count(*) AS n_events, count(DISTINCT user_id) AS n_users
FROM in_range WHERE NOT is_public AND event_type = 'PushEvent' AND repo_id IS NOT NULL
GROUP BY ALL"""

ADHOC_SQL_SESSION = f"""
WITH {sql.LINES}, {sql.PENDING_EVENTS}, {sql.FACTS},
days (layer, day, n_records) AS (
    SELECT 'raw', archive_hour::DATE, count(*) FROM lines GROUP BY ALL
    UNION ALL SELECT 'clean', archive_hour::DATE, count(*) FROM waiting GROUP BY ALL
    UNION ALL SELECT 'fact', archive_hour::DATE, count(*) FROM facts GROUP BY ALL
    UNION ALL
    SELECT summary || '_summary', aggregation_date, coalesce(sum(total_events), 0)::BIGINT
    FROM ({sql.STORED_SUMMARIES}) GROUP BY ALL)
SELECT *, (day - lag(day) OVER (PARTITION BY layer ORDER BY day) - 1)::INT AS days_skipped
FROM days"""

FACT_COMPACTION = f"WITH {sql.FACTS} FROM facts"

RAW_TYPED_TABLE = f"""
WITH {sql.DOCUMENTS}
SELECT line_id, {sql.CREATED_AT} AS created_at, {sql.boolean_at("public")} AS is_public,
    {sql.integer_at("actor.id")} AS actor_id, doc->>'$.repo.name' AS repo_name,
    {sql.integer_at("org.id")} AS org_id,
    CASE WHEN json_type(doc, '$.payload.commits') = 'ARRAY'
        THEN json_array_length(doc, '$.payload.commits')::INT END AS n_commits,
    doc->>'$.payload.commits[0].author.name' AS first_author,
    {sql.boolean_at("payload.pull_request.merged")} AS pr_merged,
    CASE WHEN json_type(doc, '$.origin.weight') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (doc->>'$.origin.weight')::DOUBLE END AS origin_weight
FROM parsed WHERE doc IS NOT NULL"""

ACCOUNT_ERASURE = f"""
WITH {sql.DOCUMENTS}, {sql.PENDING_EVENTS}, {sql.FACTS},
stored (layer, data_date, user_id) AS (
    SELECT 'raw', archive_hour::DATE, ({sql.integer_at("actor.id")})::VARCHAR FROM parsed
    UNION ALL SELECT 'clean', archive_hour::DATE, user_id FROM waiting
    UNION ALL SELECT 'fact', archive_hour::DATE, user_id FROM facts
    UNION ALL SELECT 'user_summary', aggregation_date, user_id FROM stored_user_summary)
SELECT layer, data_date, count(*) FILTER (is_automated) AS n_removed,
    count(*) FILTER (is_automated IS NOT TRUE) AS n_kept
FROM stored LEFT JOIN account_labels USING (user_id) GROUP BY ALL"""


def _scheduled_run(previous_run: str, current_run: str) -> str:
    def is_eligible(run_day: str) -> str:
        return f"""(archive_hour <= TIMESTAMP '{run_day}' - INTERVAL 2 HOUR
            AND event_created_at < TIMESTAMP '{run_day}' - INTERVAL 24 HOUR)"""

    due_events_sql = f"""(FROM facts WHERE {is_eligible(current_run)} AND event_created_at::DATE IN (
        SELECT event_created_at::DATE FROM facts
        WHERE {is_eligible(current_run)} AND NOT {is_eligible(previous_run)}))"""
    counts_sql = sql.union_summaries_sql(
        {
            summary: sql.summary_counts_sql(summary, due_events_sql)
            for summary in SUMMARIES
        }
    )
    return f"SELECT TIMESTAMP '{current_run}' AS run_at, * FROM ({counts_sql})"


SCHEDULED_SUMMARY_RUNS = f"""
WITH {sql.FACTS}
{_scheduled_run("1900-01-01", "2024-03-09")}
UNION ALL {_scheduled_run("2024-03-09", "2024-03-10")}
UNION ALL {_scheduled_run("2024-03-10", "2024-03-12")}"""
