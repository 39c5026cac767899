"""DuckDB SQL for the results of the named streaming queries after all input is processed."""

from playlore.charts.sql import CHART_ORDER
from playlore.functions.sql import CATALOG_CTE, GRAPH_CTE, PLAYS_CTE, build_date_expr
from playlore.sessions.sql import SESSION_SPANS

_ENTRIES_CTE = """
shown AS (
    SELECT username, fetched_at, unnest(entries, recursive := true)
    FROM history_pages WHERE failure IS NULL)"""

STREAM_INGEST = f"""
WITH {_ENTRIES_CTE},
fetched AS (
    SELECT DISTINCT username, artist, title, floor(epoch(played_at))::BIGINT AS start_song,
           played_at::DATE AS date
    FROM shown WHERE now_playing IS NOT TRUE AND artist IS NOT NULL AND title IS NOT NULL
      AND played_at >= TIMESTAMP '1970-01-01')
FROM fetched ANTI JOIN listens USING (username, artist, title, start_song)"""

STREAM_NEW_SONGS = f"""
WITH {_ENTRIES_CTE}, {CATALOG_CTE},
strange AS (
    SELECT artist, title, min(fetched_at) AS first_fetched FROM shown
    WHERE artist IS NOT NULL AND title IS NOT NULL AND NOT EXISTS (
        FROM snapshot WHERE duration <> -1
         AND artist_key = lower(shown.artist) AND title_key = lower(shown.title))
    GROUP BY ALL)
SELECT strange.*, coalesce(tags[1], 'no-genre') AS genre, coalesce(duration, -1) AS duration,
       info.artist IS NOT NULL AS found
FROM strange LEFT JOIN (SELECT DISTINCT * FROM track_info) AS info USING (artist, title)"""

STREAM_NOW_PLAYING = """
SELECT username, fetched_at AS seen_at, len(running) > 0 AS playing,
       running[1].artist AS artist, running[1].title AS title
FROM (SELECT *, coalesce([entry FOR entry IN entries IF entry.now_playing], []) AS running
      FROM history_pages WHERE page_no = 1 AND failure IS NULL)
QUALIFY row_number() OVER (PARTITION BY username ORDER BY fetched_at DESC, fetch_id DESC) = 1"""

STREAM_DAILY_CHARTS = f"""
SELECT date, (row_number() OVER (PARTITION BY date ORDER BY {CHART_ORDER}))::INTEGER AS position,
       artist, title, count(*) AS count
FROM (SELECT *, {build_date_expr()} AS date FROM listens WHERE start_song >= 0)
GROUP BY date, artist, title QUALIFY position <= 20"""

STREAM_SLIDING_SONG_COUNTS = f"""
WITH {PLAYS_CTE}
SELECT window_start, window_start + 7 AS window_end, artist, title, count(*) AS plays
FROM (SELECT *, date - unnest(range(7))::INTEGER AS window_start FROM plays)
GROUP BY ALL HAVING count(*) > 10"""

STREAM_POPULAR_GENRES = f"""
WITH {PLAYS_CTE}, {CATALOG_CTE}
SELECT date, genre, count(*) AS plays, sum(greatest(duration, 0))::BIGINT AS seconds
FROM plays JOIN songs USING (artist_key, title_key) GROUP BY ALL HAVING count(*) > 10"""

STREAM_SESSIONS = SESSION_SPANS

STREAM_FRIEND_CO_LISTENS = f"""
WITH {GRAPH_CTE}, {PLAYS_CTE}
SELECT DISTINCT user_a, user_b, a.artist_key, a.title_key,
       a.start_song AS start_a, b.start_song AS start_b
FROM links JOIN plays AS a ON a.username = user_a
JOIN plays AS b
  ON b.username = user_b AND a.artist_key = b.artist_key AND a.title_key = b.title_key
WHERE abs(a.start_song - b.start_song) <= 3600"""
