"""DuckDB SQL equivalents of the data quality queries."""

from hourmill import equivalent_sql as sql
from hourmill.schemas import EVENT_COLUMNS, SUMMARIES

JSON_SCHEMA_INFERENCE = rf"""
WITH {sql.DOCUMENTS}
SELECT regexp_replace(replace(node.fullkey[3:], '"', ''), '\[\d+\]', '[]', 'g') AS path,
    CASE node.type WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'float'
        WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer' ELSE lower(node.type) END
        AS json_type,
    count(DISTINCT line_id) AS n_events
FROM parsed, json_tree(doc) AS node WHERE node.fullkey <> '$'
GROUP BY 1, 2"""

SCHEMA_DRIFT_BY_HOUR = f"""
WITH {sql.DOCUMENTS},
fields AS (
    SELECT *, unnest(['id', 'type', 'created_at', 'public', 'actor.id', 'actor.login',
        'actor.display_login', 'repo.id', 'repo.name', 'repo.url']) AS field
    FROM parsed WHERE doc IS NOT NULL),
judged AS (
    SELECT archive_hour, field, (doc->>('$.' || field)) IS NULL AS is_absent,
        CASE field WHEN 'created_at' THEN ({sql.CREATED_AT}) IS NULL
            WHEN 'public' THEN json_type(doc, '$.public') <> 'BOOLEAN'
            WHEN 'actor.id' THEN ({sql.integer_at("actor.id")}) IS NULL
            WHEN 'repo.id' THEN ({sql.integer_at("repo.id")}) IS NULL END AS gives_null
    FROM fields)
SELECT archive_hour, field, count(*) AS n_events, count(*) FILTER (is_absent) AS n_absent,
    count(*) FILTER (gives_null AND NOT is_absent) AS n_unusable,
    n_absent + n_unusable = n_events AS is_lost
FROM judged GROUP BY archive_hour, field"""

LAYER_RECONCILIATION = f"""
WITH {sql.DOCUMENTS},
events AS (SELECT *, {sql.FITS_FACT_TABLE} AS fits FROM ({sql.clean_events_sql("lines", "line_id")}))
SELECT archive_hour, count(*) AS n_lines, count(*) FILTER ({sql.IS_BLANK}) AS n_blank,
    count(*) FILTER (doc IS NULL AND NOT {sql.IS_BLANK}) AS n_rejected, count(doc) AS n_clean,
    count(*) FILTER (NOT fits) AS n_refused, count(*) FILTER (fits) AS n_loaded,
    count(*) FILTER (fits AND event_created_at IS NULL) AS n_untimed,
    count(event_created_at) FILTER (
        fits AND (event_type || user_id || repo_id || repo_name) IS NULL) AS n_null_key
FROM parsed LEFT JOIN events USING (archive_hour, line_id) GROUP BY ALL"""

CONSTRAINT_VIOLATIONS = f"""
WITH {sql.PENDING_EVENTS},
cells AS (
    FROM waiting UNPIVOT INCLUDE NULLS (content FOR column_name IN (event_id, event_type, user_id,
        user_login, user_display_login, repo_id, repo_name, repo_url))),
findings AS (
    SELECT archive_hour, 'too_long' AS rule, column_name FROM cells WHERE length(content) > 255
    UNION ALL
    SELECT archive_hour, 'null_key', column_name FROM cells
    WHERE content IS NULL AND event_created_at IS NOT NULL
        AND column_name IN ('event_type', 'user_id', 'repo_id', 'repo_name')
    UNION ALL
    SELECT archive_hour, 'null_time', 'event_created_at' FROM waiting
    WHERE event_created_at IS NULL)
SELECT *, count(*) AS n_rows FROM findings GROUP BY ALL"""

MISSING_HOURS = f"""
WITH {sql.FACTS}, {sql.RUNS}, {sql.REPORTING_HOURS}
SELECT archive_hour,
    CASE WHEN count(run_id) = 0 THEN 'never_run'
        WHEN bool_or(http_status = 200 AND n_bytes > 0) THEN 'not_loaded'
        WHEN bool_or(http_status = 200 AND n_bytes = 0) THEN 'empty'
        ELSE 'fetch_failed' END AS reason,
    count(run_id) AS n_runs
FROM hours ANTI JOIN facts USING (archive_hour) LEFT JOIN runs USING (archive_hour)
GROUP BY archive_hour"""

HOURLY_VOLUME_OUTLIERS = f"""
WITH {sql.FACTS}, {sql.REPORTING_HOURS},
volumes AS (
    SELECT hours.archive_hour, count(facts.archive_hour) AS n_events
    FROM hours LEFT JOIN facts ON hours.archive_hour = facts.archive_hour GROUP BY ALL)
SELECT *, median(n_events) OVER (PARTITION BY hour(archive_hour)) AS usual_events,
    CASE WHEN n_events < 0.5 * usual_events THEN 'low'
        WHEN n_events > 1.5 * usual_events THEN 'high' ELSE 'normal' END AS verdict
FROM volumes"""

ARRIVAL_LATENESS = f"""
WITH {sql.FACTS},
delays AS (
    SELECT event_created_at::DATE AS event_date, archive_hour,
        date_diff('hour', date_trunc('hour', event_created_at), archive_hour) AS delay
    FROM facts WHERE event_created_at IS NOT NULL)
SELECT event_date, count(*) FILTER (delay < 0) AS n_early, count(*) FILTER (delay = 0) AS n_on_time,
    count(*) FILTER (delay > 0) AS n_late,
    count(*) FILTER (archive_hour >= event_date + INTERVAL 48 HOUR) AS n_missed,
    max(delay) AS max_delay_hours
FROM delays GROUP BY ALL"""

FACT_DEDUPLICATE = f"""
WITH {sql.FACTS}
SELECT *, if(event_id IS NULL, 1, count(*) OVER (PARTITION BY event_id)) AS n_copies FROM facts
QUALIFY event_id IS NULL OR 1 = row_number() OVER (
    PARTITION BY event_id
    ORDER BY archive_hour, event_type NULLS FIRST, event_created_at NULLS FIRST,
        is_public NULLS FIRST, user_id NULLS FIRST, user_login NULLS FIRST,
        user_display_login NULLS FIRST, repo_id NULLS FIRST, repo_name NULLS FIRST,
        repo_url NULLS FIRST)"""

SUMMARY_DRIFT_AUDIT = f"""
WITH {sql.FACTS},
kept AS ({sql.STORED_SUMMARIES}),
fresh AS ({sql.union_summaries_sql({s: sql.summary_counts_sql(s, "facts") for s in SUMMARIES})}),
compared AS (
    SELECT summary, aggregation_date, kept.total_events AS was, fresh.total_events AS now,
        CASE WHEN kept.summary IS NULL THEN 'missing' WHEN fresh.summary IS NULL THEN 'orphaned'
            WHEN kept IS DISTINCT FROM fresh THEN 'stale' ELSE 'matching' END AS state
    FROM kept FULL JOIN fresh USING (summary, aggregation_date, key_value, key_name))
SELECT summary, aggregation_date, count(*) FILTER (state = 'missing') AS n_missing,
    count(*) FILTER (state = 'orphaned') AS n_orphaned,
    count(*) FILTER (state = 'stale') AS n_stale,
    count(*) FILTER (state = 'matching') AS n_matching,
    coalesce(sum(was), 0)::BIGINT AS stored_total, coalesce(sum(now), 0)::BIGINT AS fresh_total
FROM compared GROUP BY ALL"""

SUMMARY_DRIFT_REPAIR = f"""
WITH {sql.FACTS} {sql.union_summaries_sql({s: sql.upsert_summary_sql(s, "facts") for s in SUMMARIES})}"""

SUMMARY_TOTALS_CHECK = f"""
SELECT aggregation_date, (sum(total_events) FILTER (summary = 'event'))::BIGINT AS event_total,
    (sum(total_events) FILTER (summary = 'repo'))::BIGINT AS repo_total,
    (sum(total_events) FILTER (summary = 'user'))::BIGINT AS user_total,
    coalesce(event_total = repo_total AND repo_total = user_total, false) AS is_consistent
FROM ({sql.STORED_SUMMARIES}) GROUP BY aggregation_date"""

_DIFFERING_COLUMNS_SQL = ", ".join(
    f"if(count(DISTINCT [{c}]) > 1, '{c}', NULL)" for c in EVENT_COLUMNS
)
CONFLICTING_EVENT_COPIES = f"""
WITH {sql.FACTS}
SELECT event_id, count(*) AS n_copies, min(archive_hour) AS first_hour,
    max(archive_hour) AS last_hour, concat_ws(',', {_DIFFERING_COLUMNS_SQL}) AS differing_columns
FROM facts WHERE event_id IS NOT NULL GROUP BY event_id HAVING length(differing_columns) > 0"""
