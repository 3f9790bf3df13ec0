"""DuckDB queries equivalent to each stream's stored output after all input has been processed."""

from hourmill import equivalent_sql as sql
from hourmill.quality.equivalent_sql import FACT_DEDUPLICATE
from hourmill.schemas import EVENT_SUMMARY, SUMMARIES, USER_SUMMARY

STREAM_ARCHIVE_INGEST = f"WITH {sql.LINES} {sql.loaded('lines')}"

STREAM_REISSUED_HOURS = f"""
WITH {sql.LATEST_LINES}
SELECT archive_hour, event_created_at::DATE AS event_date, revision, count(*) AS n_events
FROM ({sql.loaded("newest_lines", "revision")}) WHERE event_created_at IS NOT NULL GROUP BY ALL"""

STREAM_LATE_REFRESH = f"""
WITH {sql.FACTS}, {sql.PENDING_EVENTS},
accepted AS (FROM waiting WHERE {sql.FITS_FACT_TABLE}),
touched AS (
    FROM (FROM facts UNION ALL FROM accepted)
    WHERE event_created_at::DATE IN (SELECT event_created_at::DATE FROM accepted))
{sql.upsert_summary_sql(USER_SUMMARY, "touched")}"""

STREAM_DAILY_SUMMARIES = f"""
WITH {sql.FACTS} {sql.union_summaries_sql({summary: sql.summary_counts_sql(summary, "facts") for summary in SUMMARIES})}"""

STREAM_DAY_CLOSE = f"""
WITH {sql.FACTS},
timely AS (
    SELECT *, event_created_at::DATE + INTERVAL 48 HOUR AS deadline FROM facts
    WHERE archive_hour < deadline AND deadline <= (SELECT max(archive_hour) FROM facts))
{sql.summary_counts_sql(EVENT_SUMMARY, "timely")}"""

STREAM_EVENT_DEDUP = f"""
SELECT * EXCLUDE (n_copies) FROM ({FACT_DEDUPLICATE}) WHERE event_id IS NOT NULL"""

STREAM_USER_LOGINS = f"""
WITH {sql.FACTS}
SELECT user_id, last(user_login ORDER BY event_created_at, user_login) AS user_login,
    max(event_created_at) AS last_seen_at, count(DISTINCT user_login)::INT AS n_logins
FROM facts WHERE (user_id || user_login) IS NOT NULL AND event_created_at IS NOT NULL
GROUP BY user_id"""

STREAM_REPO_BURSTS = f"""
WITH {sql.FACTS},
windowed AS (
    SELECT repo_id,
        time_bucket(INTERVAL 15 MINUTE, event_created_at) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start
    FROM facts
    WHERE event_type = 'WatchEvent' AND repo_id IS NOT NULL AND event_created_at IS NOT NULL)
SELECT *, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS n_stars
FROM windowed GROUP BY ALL HAVING n_stars >= 3"""

STREAM_STAR_FORK_MATCHES = f"""
WITH {sql.FACTS}
SELECT DISTINCT user_id, repo_id, star.event_created_at AS starred_at,
    fork.event_created_at AS forked_at
FROM facts star JOIN facts fork USING (user_id, repo_id)
WHERE star.event_type = 'WatchEvent' AND fork.event_type = 'ForkEvent'
    AND forked_at BETWEEN starred_at AND starred_at + INTERVAL 1 HOUR"""
