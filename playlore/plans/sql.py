"""DuckDB SQL equivalents of the named load queries."""

from playlore.catalog.sql import REFRESHED_CTE
from playlore.charts.sql import build_charts_cte
from playlore.functions.sql import (
    SESSIONIZE_CTE,
    FETCHED_CTE,
    LOAD_CTE,
    HIGH_WATER_MARK_CTE,
    SESSIONS_CTE,
    build_catalog_cte,
    build_date_expr,
    build_periods_cte,
    build_plays_cte,
)
from playlore.genres.sql import build_genre_listens_cte
from playlore.graph.sql import build_two_hop_cte
from playlore.ingest.sql import FETCH_COMPLETENESS, HISTORY_FETCH

INGEST_LISTENS = f"""
WITH {LOAD_CTE}
SELECT *, year(date)::INTEGER AS year, month(date)::INTEGER AS month, day(date)::INTEGER AS day
FROM new_plays"""

INGEST_FULL_RUN = f"""
WITH {LOAD_CTE}, {build_two_hop_cte("friends")}
SELECT new_plays.*, coalesce(tags[1], 'no-genre') AS genre, coalesce(duration, -1) AS duration
FROM new_plays SEMI JOIN circle USING (username)
LEFT JOIN (SELECT DISTINCT * FROM track_info) USING (artist, title)"""

INGEST_FIRST_RUN = f"""
WITH {FETCHED_CTE}
SELECT date, count(*) AS plays, count(DISTINCT username) AS users,
       count(DISTINCT (artist, title)) AS songs
FROM fetched WHERE start_song >= 0 AND date < DATE '2024-02-07' GROUP BY date"""

LATE_PLAYS_MERGE = f"""
WITH {HIGH_WATER_MARK_CTE}, {FETCHED_CTE},
late AS (
    SELECT date, count(*) AS added, count(DISTINCT username) AS users
    FROM fetched ANTI JOIN listens USING (username, artist, title, start_song)
    WHERE start_song >= 0 AND date < (FROM mark) GROUP BY date),
stored AS (SELECT {build_date_expr()} AS date, count(*) AS size FROM listens GROUP BY ALL)
SELECT date, coalesce(size, 0) AS rows_before, added, users, rows_before + added AS rows_after
FROM late LEFT JOIN stored USING (date)"""

# Metrics for the daily outputs. Requires the ``in_window`` and ``new_plays`` CTEs.
_OUTPUT_METRICS_SQL = f"""{REFRESHED_CTE},
history AS (FROM listens UNION ALL SELECT * EXCLUDE (date) FROM new_plays),
{build_periods_cte("2024-02-07")}, {build_plays_cte("history")}, {build_catalog_cte("refreshed")}, {SESSIONIZE_CTE},
{build_charts_cte("history")}, {build_genre_listens_cte("songs")}
SELECT 'listens' AS output, count(*) AS row_count, count(DISTINCT username) AS total FROM history
UNION ALL SELECT 'catalog', count(*), coalesce(sum(duration), 0)::BIGINT FROM refreshed
UNION ALL SELECT 'sessions', count(*), coalesce(sum(duration), 0)::BIGINT FROM session_plays
UNION ALL SELECT 'chart_' || period, count(count), coalesce(sum(count), 0)::BIGINT
          FROM periods LEFT JOIN charts USING (period) GROUP BY period
UNION ALL SELECT 'genre_' || period, count(genre), count(DISTINCT genre)
          FROM periods LEFT JOIN genre_listens USING (period)
          WHERE period IN ('daily', 'weekly') GROUP BY period"""

DAILY_RUN = f"WITH {LOAD_CTE}, {_OUTPUT_METRICS_SQL}"

CRAWL_FETCH_PUBLISH = f"""
WITH {HIGH_WATER_MARK_CTE}, {build_two_hop_cte("friends")},
latest AS (SELECT username, max(fetch_id) AS fetch_id FROM history_pages GROUP BY username),
in_window AS (
    SELECT DISTINCT username, artist, title, start_song, {build_date_expr()} AS date
    FROM ({HISTORY_FETCH}) SEMI JOIN latest USING (fetch_id, username)
    SEMI JOIN circle USING (username)
    WHERE artist IS NOT NULL AND title IS NOT NULL
      AND date >= (FROM mark) AND date < DATE '2024-02-07'),
new_plays AS (FROM in_window ANTI JOIN listens USING (username, artist, title, start_song)),
{_OUTPUT_METRICS_SQL}
UNION ALL SELECT 'users', count(*), sum(hop)::BIGINT FROM circle WHERE username IS NOT NULL"""

FAILED_WINDOW_RECOVERY = f"""
WITH {HIGH_WATER_MARK_CTE},
users AS (
    SELECT username, min(fetch_id) AS first_fetch, max(fetch_id) AS last_fetch,
           arg_min(status, fetch_id) = 'complete' AND mark < DATE '2024-02-03' AS first_settles,
           arg_max(status, fetch_id) = 'complete' AS last_settles, mark::DATE AS start
    FROM ({FETCH_COMPLETENESS}), mark GROUP BY username, mark),
owed AS (SELECT *, if(first_settles, DATE '2024-02-03', start) AS since FROM users),
plays AS (
    SELECT DISTINCT fetch_id, username, entry.artist, entry.title, entry.played_at::DATE AS date,
           floor(epoch(entry.played_at))::BIGINT AS start_song
    FROM (SELECT fetch_id, username, unnest(entries) AS entry FROM history_pages)
    WHERE entry.now_playing IS NOT TRUE AND entry.artist IS NOT NULL AND entry.title IS NOT NULL),
added AS (
    SELECT username, date >= since AND date < DATE '2024-02-03' AS recovered
    FROM plays JOIN owed USING (username)
    ANTI JOIN listens USING (username, artist, title, start_song)
    WHERE (fetch_id = first_fetch AND date >= start AND date < since)
       OR (fetch_id = last_fetch AND last_settles AND date >= since AND date < DATE '2024-02-07'))
SELECT username, count(recovered) AS added, count(*) FILTER (recovered) AS recovered,
       if(last_settles OR since >= DATE '2024-02-07', NULL, since) AS open_since
FROM owed LEFT JOIN added USING (username) GROUP BY username, open_since"""

USER_ERASURE = f"""
WITH {SESSIONS_CTE},
gone AS (
    SELECT username FROM history_pages GROUP BY ALL
    HAVING bool_or(failure IN ('no such user', 'history is private')) AND count(failure) = count(*)
    UNION
    SELECT username FROM listens GROUP BY ALL
    HAVING max(start_song) >= 0 AND max(start_song) < epoch(DATE '2023-11-02')),
stored(dataset, date, one, other) AS (
    SELECT 'listens', {build_date_expr()}, username, NULL FROM listens
    UNION ALL SELECT 'sessions', {build_date_expr()}, username, NULL FROM session_plays
    UNION ALL SELECT 'friends', NULL, src, dst FROM friends)
SELECT dataset, date, count(*) AS rows_before,
       count(*) FILTER (a.username IS NULL AND b.username IS NULL) AS rows_after,
       len(list_distinct(list(a.username) || list(b.username))) AS users_erased
FROM stored LEFT JOIN gone a ON one = a.username LEFT JOIN gone b ON other = b.username
GROUP BY ALL"""
