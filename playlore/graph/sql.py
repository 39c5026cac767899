"""DuckDB SQL reference implementations of the named friend-graph queries."""

from playlore.functions.sql import GRAPH_CTE

_FIRST_PAGES_CTE = """
first_pages AS (FROM edges QUALIFY row_number() OVER (PARTITION BY src ORDER BY dst) <= 200)"""


def build_two_hop_cte(edge_table: str) -> str:
    """Build the ``circle`` CTE of users within two hops of the start user in ``edge_table``."""
    return f"""
circle AS (
    SELECT username, min(hop) AS hop FROM (
        SELECT 'origin_kvale' AS username, 0 AS hop
        UNION ALL SELECT dst, 1 FROM {edge_table} WHERE src = 'origin_kvale'
        UNION ALL SELECT b.dst, 2 FROM {edge_table} AS a JOIN {edge_table} AS b ON a.dst = b.src
                  WHERE a.src = 'origin_kvale')
    GROUP BY username)"""


CRAWL_POPULATION = f"""
WITH {GRAPH_CTE}, {_FIRST_PAGES_CTE}, {build_two_hop_cte("first_pages")}
SELECT username, hop, count(*) OVER () AS found FROM circle ORDER BY hop, username LIMIT 150"""

FRIEND_HOPS = f"""
WITH RECURSIVE {GRAPH_CTE},
reached(username, hop, via) USING KEY (username) AS (
    SELECT 'origin_kvale', 0, NULL::VARCHAR
    UNION ALL
    SELECT dst, min(hop) + 1, min(src) FROM reached JOIN edges ON username = src
    WHERE dst NOT IN (SELECT username FROM recurring.reached) GROUP BY dst)
FROM reached"""

FRIEND_COMPONENTS = f"""
WITH RECURSIVE {GRAPH_CTE},
labels(username, component) USING KEY (username) AS (
    SELECT username, username FROM users
    UNION ALL
    SELECT dst, min(changed.component)
    FROM labels AS changed JOIN neighbours ON changed.username = src
    JOIN recurring.labels AS known ON known.username = dst
    WHERE changed.component < known.component GROUP BY dst)
SELECT *, count(*) OVER (PARTITION BY component) AS size FROM labels"""

FRIEND_PAGERANK = f"""
WITH RECURSIVE {GRAPH_CTE},
population AS (SELECT count(*) FROM users),
weighted AS (SELECT *, 1 / count(*) OVER (PARTITION BY src) AS share FROM edges),
scores(step, username, score) AS (
    SELECT 0, username, 1 / (FROM population) FROM users
    UNION ALL
    SELECT step + 1, username, 0.15 / (FROM population) + 0.85 * (
        coalesce(received, 0)
        + (SELECT coalesce(sum(score), 0) FROM scores ANTI JOIN edges ON username = src)
        / (FROM population))
    FROM scores LEFT JOIN (
        SELECT dst, sum(score * share) AS received
        FROM scores JOIN weighted ON username = src GROUP BY dst) ON username = dst
    WHERE step < 20)
SELECT username, score FROM scores WHERE step = 20"""

FRIEND_TRIANGLES = f"""
WITH {GRAPH_CTE},
degrees AS (SELECT src AS username, count(*) AS linked FROM neighbours GROUP BY src),
closed AS (
    SELECT a.src AS username, count(*) AS pairs
    FROM neighbours AS a JOIN neighbours AS b USING (src)
    JOIN links ON a.dst = user_a AND b.dst = user_b GROUP BY a.src)
SELECT username, coalesce(linked, 0) AS degree, coalesce(pairs, 0) AS triangles,
       CASE WHEN degree < 2 THEN 0 ELSE triangles / (degree * (degree - 1) / 2) END AS clustering
FROM users LEFT JOIN degrees USING (username) LEFT JOIN closed USING (username)"""

FRIEND_SUGGESTIONS = f"""
WITH {GRAPH_CTE}, {_FIRST_PAGES_CTE},
candidates AS (
    SELECT a.src, b.dst, count(*) AS mutual
    FROM first_pages AS a JOIN first_pages AS b ON a.dst = b.src WHERE a.src <> b.dst GROUP BY ALL)
SELECT src AS username,
       (row_number() OVER (PARTITION BY src ORDER BY mutual DESC, dst))::INTEGER AS position,
       dst AS candidate, mutual
FROM candidates ANTI JOIN edges USING (src, dst) QUALIFY position <= 10"""

# Exact counts used as the baseline for the reach estimates.
EXACT_CRAWL_REACH = f"""
WITH {GRAPH_CTE},
one AS (FROM edges UNION SELECT username, username FROM users),
two AS (SELECT DISTINCT a.src, b.dst FROM one AS a JOIN one AS b ON a.dst = b.src),
three AS (SELECT DISTINCT a.src, b.dst FROM two AS a JOIN one AS b ON a.dst = b.src)
SELECT src AS username, reach_1, reach_2, reach_3
FROM (SELECT src, count(*) AS reach_1 FROM one GROUP BY src)
JOIN (SELECT src, count(*) AS reach_2 FROM two GROUP BY src) USING (src)
JOIN (SELECT src, count(*) AS reach_3 FROM three GROUP BY src) USING (src)"""
