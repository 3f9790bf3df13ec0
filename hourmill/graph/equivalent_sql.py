"""Equivalent DuckDB SQL for the graph queries. Heuristic queries have no SQL equivalent."""

from hourmill import equivalent_sql as sql


def _arcs_sql(condition: str = "true") -> str:
    return f"""
    links AS (
        SELECT DISTINCT 'user:' || user_id AS a, 'repo:' || repo_id AS b FROM fact_events
        WHERE user_id IS NOT NULL AND repo_id IS NOT NULL AND {condition}),
    arcs (node, neighbour) AS (SELECT a, b FROM links UNION ALL SELECT b, a FROM links),
    degrees AS (SELECT node, count(*) AS degree FROM arcs GROUP BY node)"""


_NODE = "node[:4] AS node_type, node[6:] AS node_id"

COLLABORATION_COMPONENTS = f"""
WITH RECURSIVE {_arcs_sql("event_type IN ('PushEvent', 'PullRequestEvent')")},
labels (node, label) USING KEY (node) AS (
    SELECT node, node FROM degrees
    UNION ALL
    SELECT arcs.neighbour, min(changed.label)
    FROM labels changed JOIN arcs USING (node)
        JOIN recurring.labels known ON known.node = arcs.neighbour
    WHERE changed.label < known.label GROUP BY arcs.neighbour)
SELECT {_NODE}, label[6:] AS component_id,
    count(*) FILTER (node LIKE 'user:%') OVER (PARTITION BY label) AS n_users,
    count(*) FILTER (node LIKE 'repo:%') OVER (PARTITION BY label) AS n_repos
FROM labels"""

REPO_INFLUENCE_RANK = f"""
WITH RECURSIVE {_arcs_sql()},
scores (iteration, node, score) AS (
    SELECT 0, node, 1 / (SELECT count(*) FROM degrees) FROM degrees
    UNION ALL
    SELECT iteration + 1, neighbour,
        0.15::DOUBLE / (SELECT count(*) FROM degrees) + 0.85 * sum(score / degree)
    FROM scores JOIN degrees USING (node) JOIN arcs USING (node)
    WHERE iteration < 10 GROUP BY iteration, neighbour)
SELECT {_NODE}, degree, score FROM scores JOIN degrees USING (node) WHERE iteration = 10"""

COLLABORATION_CORE = f"""
WITH RECURSIVE {_arcs_sql()},
peeled (node, is_peeled) USING KEY (node) AS (
    SELECT node, true FROM degrees WHERE degree < 3
    UNION ALL
    SELECT arcs.node, true
    FROM arcs LEFT JOIN recurring.peeled gone ON gone.node = arcs.neighbour
    WHERE arcs.node IN (SELECT neighbour FROM arcs JOIN peeled USING (node))
        AND arcs.node NOT IN (SELECT node FROM recurring.peeled)
    GROUP BY arcs.node HAVING count(*) - count(gone.node) < 3)
SELECT {_NODE}, count(*) AS core_degree, degree FROM arcs JOIN degrees USING (node)
WHERE node NOT IN (SELECT node FROM peeled) AND neighbour NOT IN (SELECT node FROM peeled)
GROUP BY node, degree"""

FORK_FAMILY_ROOTS = f"""
WITH RECURSIVE {sql.DOCUMENTS},
claims AS (
    SELECT {sql.integer_at("payload.forkee.id")} AS repo_id,
        {sql.integer_at("repo.id")} AS parent_id
    FROM parsed WHERE (doc->>'type') = 'ForkEvent'),
forks AS (
    SELECT repo_id, min(parent_id) AS parent_id FROM claims
    WHERE repo_id IS NOT NULL AND parent_id IS NOT NULL GROUP BY repo_id),
rooted (repo_id, root_id, depth) AS (
    SELECT repo_id, parent_id, 1 FROM forks WHERE parent_id NOT IN (SELECT repo_id FROM forks)
    UNION ALL
    SELECT forks.repo_id, root_id, depth + 1 FROM forks JOIN rooted ON parent_id = rooted.repo_id)
FROM forks LEFT JOIN rooted USING (repo_id)"""
