"""Equivalent DuckDB SQL for the report queries. Queries that return estimates are not covered."""

from hourmill import equivalent_sql as sql

_ACTIVE_DAYS = f"""{sql.FACTS},
active AS (
    SELECT DISTINCT user_id, event_created_at::DATE AS day FROM facts
    WHERE user_id IS NOT NULL AND event_created_at IS NOT NULL)"""
_NON_BOT_EVENTS = """people AS (
    FROM fact_events
    ANTI JOIN (FROM fact_events WHERE ends_with(user_login, '[bot]')) USING (user_id))"""
_OVERLAPS = """sized AS (SELECT *, count(*) OVER (PARTITION BY repo_id) AS size FROM links),
pairs AS (
    SELECT a.repo_id AS repo_a, b.repo_id AS repo_b, count(*) AS n_common,
        n_common / (a.size + b.size - n_common) AS jaccard, least(a.size, b.size) AS smaller
    FROM sized a JOIN sized b ON a.user_id = b.user_id AND a.repo_id < b.repo_id
    GROUP BY a.repo_id, b.repo_id, a.size, b.size)"""

TOP_REPOS_DAILY = f"""
WITH {sql.FACTS},
counts AS (
    SELECT event_created_at::DATE AS event_date, repo_id, count(*) AS n_events,
        count(DISTINCT user_id) AS n_users
    FROM facts WHERE repo_id IS NOT NULL AND event_created_at IS NOT NULL GROUP BY ALL)
SELECT event_date,
    (row_number() OVER (PARTITION BY event_date ORDER BY n_events DESC, repo_id))::INT AS place,
    repo_id, n_events, n_users, n_events / sum(n_events) OVER (PARTITION BY event_date) AS share
FROM counts QUALIFY place <= 10"""

TRENDING_REPOS = f"""
WITH {sql.FACTS},
daily AS (
    SELECT event_created_at::DATE AS event_date, repo_id, count(DISTINCT user_id) AS n_stars
    FROM facts WHERE event_type = 'WatchEvent' AND repo_id IS NOT NULL GROUP BY ALL),
compared AS (
    SELECT *, (
        SELECT coalesce(sum(n_stars), 0)::BIGINT FROM daily past
        WHERE past.repo_id = today.repo_id AND today.event_date - past.event_date BETWEEN 1 AND 7)
        AS prior_stars
    FROM daily today WHERE event_date >= DATE '2024-02-19' AND event_date < DATE '2024-03-11')
SELECT *, 7 * n_stars / (prior_stars + 7) AS lift FROM compared WHERE n_stars >= 3 AND lift >= 2"""

OWNER_ACTIVITY = f"""
WITH {sql.FACTS}
SELECT date_trunc('week', event_created_at)::DATE AS week_start,
    translate(split_part(repo_name, '/', 1),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS owner,
    count(*) AS n_events, count(DISTINCT repo_id) AS n_repos, count(DISTINCT user_id) AS n_users,
    count(*) FILTER (NOT is_public) AS n_private,
    count(*) FILTER (ends_with(user_login, '[bot]')) AS n_bot
FROM facts WHERE event_created_at IS NOT NULL AND contains(repo_name, '/') AND owner <> ''
GROUP BY ALL"""

REPO_CONTRIBUTOR_CONCENTRATION = """
WITH counts AS (
    SELECT repo_id, user_id, count(*) AS n FROM fact_events
    WHERE event_type IN ('PushEvent', 'PullRequestEvent') AND (repo_id || user_id) IS NOT NULL
    GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER ordered AS place, sum(n) OVER ordered AS running,
        sum(n) OVER (PARTITION BY repo_id) AS total
    FROM counts WINDOW ordered AS (PARTITION BY repo_id ORDER BY n DESC, user_id))
SELECT repo_id, sum(n)::BIGINT AS n_contributions, count(*) AS n_contributors,
    arg_min(user_id, place) AS top_user_id, max(n) / sum(n) AS top_share,
    min(place) FILTER (2 * running >= total) AS core_contributors
FROM ranked GROUP BY ALL"""

CONTRIBUTION_FUNNEL = """
WITH starred AS (
    SELECT user_id, repo_id, min(event_created_at) AS since FROM fact_events
    WHERE event_type = 'WatchEvent' AND (user_id || repo_id) IS NOT NULL
        AND event_created_at IS NOT NULL
    GROUP BY ALL),
forked AS (
    SELECT user_id, repo_id, min(event_created_at) AS since
    FROM starred JOIN fact_events USING (user_id, repo_id)
    WHERE event_type = 'ForkEvent' AND event_created_at >= starred.since GROUP BY ALL),
contributed AS (
    SELECT user_id, repo_id, min(event_created_at) AS since
    FROM forked JOIN fact_events USING (user_id, repo_id)
    WHERE event_type = 'PullRequestEvent' AND event_created_at >= forked.since GROUP BY ALL)
SELECT repo_id, count(*) AS n_starred, count(forked.since) AS n_forked,
    count(contributed.since) AS n_contributed
FROM starred LEFT JOIN forked USING (user_id, repo_id)
    LEFT JOIN contributed USING (user_id, repo_id)
GROUP BY ALL"""

SUMMARY_PERIOD_ROLLUP = """
SELECT period, date_trunc(period, aggregation_date)::DATE AS period_start, repo_id,
    coalesce(sum(total_events), 0)::BIGINT AS total_events,
    count(DISTINCT aggregation_date)::INT AS active_days
FROM (SELECT *, unnest(['week', 'month']) AS period FROM stored_repo_summary) GROUP BY ALL"""

REPO_COSTAR_PAIRS = f"""
WITH links AS (
    SELECT DISTINCT user_id, repo_id FROM fact_events
    WHERE event_type = 'WatchEvent' AND (user_id || repo_id) IS NOT NULL),
{_OVERLAPS}
SELECT repo_a, repo_b, n_common, jaccard FROM pairs WHERE n_common >= 2"""

APPROX_SIMILAR_REPOS = f"""
WITH {_NON_BOT_EVENTS},
links AS (SELECT DISTINCT user_id, repo_id FROM people WHERE (user_id || repo_id) IS NOT NULL),
{_OVERLAPS}
SELECT repo_a, repo_b, jaccard FROM pairs WHERE smaller >= 3 AND jaccard >= 0.5"""

REPO_DIRECTORY_MERGE = f"""
WITH {sql.FACTS}, {sql.PENDING_EVENTS}
SELECT repo_id, any_value(repo_name ORDER BY event_created_at DESC, repo_name DESC) AS repo_name,
    any_value(repo_url ORDER BY event_created_at DESC, repo_url DESC) AS repo_url,
    min(event_created_at) AS first_seen_at, max(event_created_at) AS last_seen_at
FROM (FROM facts UNION ALL FROM waiting)
WHERE repo_id IS NOT NULL AND event_created_at IS NOT NULL GROUP BY ALL"""

_NAME_HISTORY = """
WITH {facts},
sightings AS (
    SELECT {id}, event_created_at AS valid_from, max({name}) AS {name} FROM facts
    WHERE ({id} || {name}) IS NOT NULL AND event_created_at IS NOT NULL GROUP BY ALL),
changes AS (
    FROM sightings
    QUALIFY {name} IS DISTINCT FROM lag({name}) OVER (PARTITION BY {id} ORDER BY valid_from))
SELECT {id}, (row_number() OVER ordered)::INT AS version, {name}, valid_from,
    lead(valid_from) OVER ordered AS valid_to
FROM changes WINDOW ordered AS (PARTITION BY {id} ORDER BY valid_from)"""
REPO_NAME_HISTORY = _NAME_HISTORY.format(
    facts=sql.FACTS, id="repo_id", name="repo_name"
)
USER_LOGIN_HISTORY = _NAME_HISTORY.format(
    facts=sql.FACTS, id="user_id", name="user_login"
)

REPO_NAME_REUSE = f"""
WITH {sql.FACTS}
SELECT repo_name, repo_id, min(event_created_at) AS first_seen_at,
    lag(repo_id) OVER ordered AS previous_repo_id,
    lag(max(event_created_at)) OVER ordered AS previous_last_seen_at
FROM facts WHERE (repo_id || repo_name) IS NOT NULL AND event_created_at IS NOT NULL
GROUP BY repo_name, repo_id
WINDOW ordered AS (PARTITION BY repo_name ORDER BY min(event_created_at), repo_id)
QUALIFY previous_repo_id IS NOT NULL"""

USER_PROFILES = f"""
WITH {sql.FACTS}
SELECT user_id, any_value(user_login ORDER BY event_created_at DESC, user_login DESC) AS user_login,
    min(event_created_at) AS first_seen_at, max(event_created_at) AS last_seen_at,
    count(*) AS n_events, count(*) FILTER (is_public) AS n_public,
    count(*) FILTER (NOT is_public) AS n_private,
    count(DISTINCT event_created_at::DATE)::INT AS active_days, count(DISTINCT repo_id) AS n_repos
FROM facts WHERE user_id IS NOT NULL AND event_created_at IS NOT NULL GROUP BY ALL"""

TOP_USERS_BY_TYPE = f"""
WITH {_NON_BOT_EVENTS}
SELECT event_type,
    (row_number() OVER (PARTITION BY event_type ORDER BY count(*) DESC, user_id))::INT AS place,
    user_id, count(*) AS n_events
FROM people WHERE (user_id || event_type) IS NOT NULL
GROUP BY event_type, user_id QUALIFY place <= 20"""

ACTIVE_USERS_ROLLING = f"""
WITH {_ACTIVE_DAYS},
firsts AS (SELECT *, min(day) OVER (PARTITION BY user_id) AS first_day FROM active),
calendar AS (SELECT DATE '2024-02-12' + range::INT AS event_date FROM range(28))
SELECT event_date, count(DISTINCT user_id) FILTER (day = event_date) AS active_1d,
    count(DISTINCT user_id) FILTER (day > event_date - 7) AS active_7d,
    count(DISTINCT user_id) AS active_28d,
    count(DISTINCT user_id) FILTER (first_day = event_date) AS new_users
FROM calendar LEFT JOIN firsts ON day BETWEEN event_date - 27 AND event_date GROUP BY ALL"""

USER_RETENTION_COHORTS = """
WITH weeks AS (
    SELECT DISTINCT user_id, date_trunc('week', aggregation_date)::DATE AS week
    FROM stored_user_summary WHERE total_events > 0),
cohorts AS (
    SELECT user_id, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM weeks GROUP BY user_id)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS week_no, cohort_size, count(*) AS n_active,
    count(*) / cohort_size AS retention
FROM weeks JOIN cohorts USING (user_id) GROUP BY 1, 2, 3"""

USER_ACTIVITY_STREAKS = f"""
WITH {_ACTIVE_DAYS},
starts AS (
    FROM active a
    WHERE NOT EXISTS (FROM active b WHERE b.user_id = a.user_id AND b.day = a.day - 1)),
streaks AS (
    SELECT active.user_id, count(*)::INT AS longest_days, starts.day AS longest_start,
        max(active.day) AS longest_end
    FROM active ASOF JOIN starts ON active.user_id = starts.user_id AND active.day >= starts.day
    GROUP BY ALL)
SELECT user_id, (count(*) OVER (PARTITION BY user_id))::INT AS n_streaks, * EXCLUDE (user_id)
FROM streaks
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY longest_days DESC, longest_start) = 1"""

USER_SESSIONS = f"""
WITH {sql.FACTS},
gaps AS (
    SELECT *, coalesce(event_created_at > INTERVAL 30 MINUTE
        + lag(event_created_at) OVER (PARTITION BY user_id ORDER BY event_created_at), true)
        AS opens
    FROM facts WHERE user_id IS NOT NULL AND event_created_at IS NOT NULL),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY event_created_at) AS session_no
    FROM gaps)
SELECT user_id, min(event_created_at) AS session_start, max(event_created_at) AS session_end,
    count(*) AS n_events, count(DISTINCT repo_id) AS n_repos
FROM numbered GROUP BY user_id, session_no"""

HOUR_OF_WEEK_ACTIVITY = f"""
WITH {sql.FACTS},
counts AS (
    SELECT isodow(event_created_at)::INT AS weekday, hour(event_created_at)::INT AS hour_of_day,
        coalesce(ends_with(user_login, '[bot]'), false) AS is_bot, count(*) AS n_events,
        count(DISTINCT user_id) AS n_users
    FROM facts WHERE event_created_at IS NOT NULL GROUP BY ALL)
SELECT *, n_events / sum(n_events) OVER (PARTITION BY is_bot) AS share FROM counts"""

EVENT_TYPE_TRANSITIONS = """
WITH steps AS (
    SELECT lag(event_type) OVER (
            PARTITION BY user_id ORDER BY event_created_at, event_id NULLS FIRST, event_type)
            AS from_type,
        event_type AS to_type
    FROM fact_events WHERE (user_id || event_type) IS NOT NULL AND event_created_at IS NOT NULL)
SELECT from_type, to_type, count(*) AS n_transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS probability
FROM steps WHERE from_type IS NOT NULL GROUP BY from_type, to_type"""

PUSH_COMMITS_EXTRACT = f"""
WITH {sql.DOCUMENTS},
pushes AS (
    SELECT *, json_extract(doc, '$.payload.commits[*]') AS commits FROM parsed
    WHERE (doc->>'type') = 'PushEvent'),
listed AS (
    SELECT line_id, doc, unnest(commits) AS element, generate_subscripts(commits, 1) AS position
    FROM pushes)
SELECT line_id, position::INT AS commit_no, {sql.integer_at("repo.id")} AS repo_id,
    element->>'$.sha' AS sha, element->>'$.author.name' AS author_name,
    element->>'$.message' AS message
FROM listed"""

PULL_REQUEST_OUTCOMES = f"""
WITH {sql.DOCUMENTS},
actions AS (
    SELECT {sql.integer_at("repo.id")} AS repo_id, {sql.integer_at("payload.number")} AS pr_number,
        {sql.CREATED_AT} AS moment, doc->>'$.payload.action' AS action,
        (doc->'$.payload.pull_request.merged')::VARCHAR = 'true' AS merged
    FROM parsed WHERE (doc->>'type') = 'PullRequestEvent'),
opened AS (
    SELECT repo_id, pr_number, min(moment) AS opened_at FROM actions
    WHERE action = 'opened' AND repo_id IS NOT NULL AND pr_number IS NOT NULL AND moment IS NOT NULL
    GROUP BY ALL),
closed AS (
    SELECT repo_id, pr_number, moment AS closed_at, bool_or(merged) AS merged FROM actions
    WHERE action = 'closed' GROUP BY ALL)
SELECT opened.*, closed_at,
    CASE WHEN closed_at IS NULL THEN 'open' WHEN merged THEN 'merged' ELSE 'closed' END AS outcome,
    (epoch_us(closed_at) - epoch_us(opened_at)) // 1000000 AS seconds_open
FROM opened ASOF LEFT JOIN closed
    ON opened.repo_id = closed.repo_id AND opened.pr_number = closed.pr_number
    AND opened_at <= closed_at"""

ISSUE_RESPONSE_TIMES = f"""
WITH actions AS (
    SELECT {sql.integer_at("repo.id")} AS repo_id,
        {sql.integer_at("payload.issue.number")} AS issue_number, {sql.CREATED_AT} AS moment,
        (doc->>'type') || ' ' || (doc->>'$.payload.action') AS action
    FROM (SELECT {sql.DOCUMENT} AS doc FROM issue_lines)),
since_opening AS (
    SELECT *, min(moment) FILTER (action = 'IssuesEvent opened')
        OVER (PARTITION BY repo_id, issue_number) AS opened_at
    FROM actions WHERE repo_id IS NOT NULL AND issue_number IS NOT NULL
    QUALIFY moment >= opened_at)
SELECT repo_id, issue_number, opened_at,
    min(moment) FILTER (action = 'IssueCommentEvent created') AS first_comment_at,
    min(moment) FILTER (action = 'IssuesEvent closed') AS closed_at,
    (epoch_us(first_comment_at) - epoch_us(opened_at)) // 1000000 AS seconds_to_comment,
    (epoch_us(closed_at) - epoch_us(opened_at)) // 1000000 AS seconds_to_close
FROM since_opening GROUP BY repo_id, issue_number, opened_at"""

APPROX_HEAVY_HITTERS = """
WITH ids AS (
    SELECT 'user' AS key_type, user_id AS key_id FROM fact_events
    UNION ALL SELECT 'repo', repo_id FROM fact_events)
SELECT key_type, key_id, count(*) AS approx_events,
    (sum(count(*)) OVER (PARTITION BY key_type))::BIGINT AS n_total
FROM ids WHERE key_id IS NOT NULL
GROUP BY key_type, key_id QUALIFY 200 * approx_events >= n_total"""
