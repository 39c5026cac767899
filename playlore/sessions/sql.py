"""DuckDB SQL reference implementations of the named session queries."""

from playlore.functions.sql import CATALOG_CTE, PLAYS_CTE, SESSIONS_CTE, build_date_expr

_STORED_COLUMNS = """
    username, session, title, artist, make_timestamp(start_song * 1000000) AS start_song,
    make_timestamp(end_song * 1000000) AS end_song, duration, start_after,
    DATE '2024-01-31' AS data"""

LISTENING_SESSIONS = f"WITH {SESSIONS_CTE} SELECT {_STORED_COLUMNS} FROM session_plays"

LISTENING_SESSIONS_COMPAT = f"""
WITH {PLAYS_CTE}, {CATALOG_CTE},
paired AS (
    SELECT DISTINCT username, start_song, snapshot.title, snapshot.artist, duration,
           start_song + duration AS end_song
    FROM plays JOIN snapshot USING (artist_key, title_key) WHERE duration > 0),
gaps AS (
    SELECT *, start_song - lag(end_song) OVER (
        PARTITION BY username ORDER BY start_song, title, artist, duration) AS start_after
    FROM paired),
numbered AS (
    SELECT *, count(*) FILTER (abs(start_after) > 10) OVER (
        PARTITION BY username ORDER BY start_song) AS session
    FROM gaps
    QUALIFY start_after IS NOT NULL OR count(*) OVER (PARTITION BY username, start_song) > 1)
SELECT {_STORED_COLUMNS} FROM numbered QUALIFY count(*) OVER (PARTITION BY username, session) > 1"""

SESSION_SPANS = f"""
WITH {SESSIONS_CTE}
SELECT username, session, min(start_song) AS session_start, max(end_song) AS session_end,
       count(*) AS plays
FROM session_plays GROUP BY ALL"""

SESSION_SUMMARY = f"""
WITH {SESSIONS_CTE}
SELECT username, session, min(start_song) AS session_start, max(end_song) AS session_end,
       count(*) AS plays, count(DISTINCT (artist, title)) AS songs,
       count(DISTINCT artist_key) AS artists,
       first(genre ORDER BY genre_plays DESC, genre) AS top_genre
FROM (SELECT *, count(*) OVER (PARTITION BY username, session, genre) AS genre_plays
      FROM session_plays)
GROUP BY ALL"""

SESSION_TOLERANCE_SWEEP = f"""
WITH {SESSIONS_CTE},
tolerances AS (SELECT unnest([0, 10, 60, 1800, 7200]) AS tolerance),
cut AS (
    SELECT tolerance, username,
           count(*) FILTER (start_after IS NULL OR abs(start_after) > tolerance) OVER (
               PARTITION BY tolerance, username ORDER BY start_song) AS session
    FROM (SELECT *, unnest((SELECT list(tolerance) FROM tolerances)) AS tolerance FROM gaps)),
sizes AS (SELECT tolerance, username, session, count(*) AS size FROM cut GROUP BY ALL)
SELECT tolerance, count(*) FILTER (size > 1) AS sessions,
       count(DISTINCT username) FILTER (size > 1) AS users,
       coalesce(sum(size) FILTER (size > 1), 0)::BIGINT AS plays,
       coalesce(max(size) FILTER (size > 1), 0) AS max_plays,
       count(*) FILTER (size = 1) AS lone_plays
FROM tolerances LEFT JOIN sizes USING (tolerance) GROUP BY tolerance"""

IDLE_GAP_SESSIONS = f"""
WITH {PLAYS_CTE},
silences AS (
    SELECT *,
           start_song - lag(start_song) OVER (PARTITION BY username ORDER BY start_song) AS silence
    FROM distinct_plays),
visits AS (
    SELECT *, count(*) FILTER (silence IS NULL OR silence > 1800) OVER (
        PARTITION BY username ORDER BY start_song) AS visit
    FROM silences)
SELECT username, visit, min(start_song) AS first_start, max(start_song) AS last_start,
       count(*) AS plays
FROM visits GROUP BY ALL"""

SONG_SKIP_RATES = f"""
WITH {SESSIONS_CTE},
followed AS (
    SELECT *, lead(start_song) OVER (
        PARTITION BY username ORDER BY start_song, title, artist) AS next_start
    FROM timed)
SELECT artist, title, count(*) AS judged, count(*) FILTER (next_start < end_song - 10) AS skipped,
       skipped / judged AS skip_rate,
       avg(next_start - start_song) FILTER (next_start < end_song - 10) AS mean_heard
FROM followed WHERE next_start > start_song GROUP BY artist, title"""

SONG_TRANSITIONS = f"""
WITH {SESSIONS_CTE},
steps AS (
    SELECT artist, title, lead(artist) OVER played AS next_artist,
           lead(title) OVER played AS next_title
    FROM session_plays
    WINDOW played AS (PARTITION BY username, session ORDER BY start_song, title, artist))
SELECT artist, title, (row_number() OVER (
           song ORDER BY count(*) DESC, next_artist, next_title))::INTEGER AS position,
       next_artist, next_title, count(*) AS transitions,
       count(*) / sum(count(*)) OVER song AS probability
FROM steps WHERE next_artist IS NOT NULL GROUP BY artist, title, next_artist, next_title
WINDOW song AS (PARTITION BY artist, title) QUALIFY position <= 5"""

LONGEST_SESSIONS_TOP_SONGS = f"""
WITH {SESSIONS_CTE},
longest AS (
    SELECT username, session FROM session_plays GROUP BY username, session
    ORDER BY count(*) DESC, username, session LIMIT 50)
SELECT (row_number() OVER (ORDER BY count(*) DESC, artist, title))::INTEGER AS position,
       artist, title, count(*) AS plays, count(DISTINCT (username, session)) AS sessions
FROM session_plays JOIN longest USING (username, session)
GROUP BY artist, title QUALIFY position <= 20"""

SESSION_ARTIST_RULES = f"""
WITH {SESSIONS_CTE},
baskets AS (
    SELECT *, count(*) OVER (PARTITION BY artist_key) AS holding
    FROM (SELECT DISTINCT username, session, artist_key FROM session_plays)),
total AS (SELECT count(DISTINCT (username, session)) FROM baskets)
SELECT a.artist_key, b.artist_key AS other_key, count(*) AS sessions,
       count(*) / a.holding AS confidence,
       count(*) / a.holding / (b.holding / (FROM total)) AS lift
FROM baskets AS a JOIN baskets AS b USING (username, session) WHERE a.artist_key <> b.artist_key
GROUP BY a.artist_key, b.artist_key, a.holding, b.holding HAVING count(*) >= 5"""

# Exact session lengths, used to validate the approximate percentiles.
SORTED_SESSION_LENGTHS = f"""
SELECT date_trunc('week', {build_date_expr("session_start")})::DATE AS week_start,
       list_sort(list(session_end - session_start)) AS lengths
FROM ({SESSION_SPANS}) GROUP BY ALL"""
