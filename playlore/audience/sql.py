"""DuckDB reference SQL for the named audience queries."""

from playlore.functions.sql import (
    CATALOG_CTE,
    PLAYS_CTE,
    PLAY_INTERVALS_CTE,
    build_date_expr,
)

_USER_ARTISTS_CTE = "heard AS (SELECT DISTINCT username, artist_key FROM plays)"

USER_PROFILES = f"""
WITH {PLAYS_CTE},
marked AS (
    SELECT *, (start_song % 86400 // 3600)::INTEGER AS hour,
           date - (dense_rank() OVER (PARTITION BY username ORDER BY date))::INTEGER AS streak
    FROM distinct_plays),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY username, artist_key) AS artist_plays,
           count(*) OVER (PARTITION BY username, hour) AS hour_plays,
           count(DISTINCT date) OVER (PARTITION BY username, streak) AS streak_days
    FROM marked)
SELECT username, count(*) AS plays, count(DISTINCT artist_key) AS artists,
       count(DISTINCT (artist_key, title_key)) AS songs, min(date) AS first_day,
       max(date) AS last_day, count(DISTINCT date) AS active_days,
       max(streak_days) AS longest_streak,
       first(artist_key ORDER BY artist_plays DESC, artist_key) AS top_artist,
       first(hour ORDER BY hour_plays DESC, hour) AS peak_hour
FROM counted GROUP BY username"""

PLAY_BURSTS = f"""
WITH {PLAYS_CTE},
rated AS (
    SELECT *, count(*) OVER (PARTITION BY username ORDER BY start_song
                             RANGE BETWEEN 59 PRECEDING AND CURRENT ROW) AS rate
    FROM distinct_plays)
SELECT username, date, count(*) AS plays, count(*) FILTER (rate > 10) AS flagged,
       max(rate) AS max_rate, min(start_song) FILTER (rate > 10) AS first_flagged
FROM rated GROUP BY username, date HAVING flagged > 0"""

ACTIVE_LISTENERS = f"""
WITH {PLAYS_CTE},
active AS (
    SELECT username, date, min(date) OVER (PARTITION BY username) AS first_day
    FROM plays GROUP BY username, date)
SELECT days.date, count(*) FILTER (active.date = days.date) AS daily,
       count(DISTINCT username) FILTER (active.date > days.date - 7) AS weekly,
       count(DISTINCT username) AS monthly, count(*) FILTER (first_day = days.date) AS newcomers
FROM (SELECT DISTINCT date FROM active) AS days
JOIN active ON active.date BETWEEN days.date - 29 AND days.date GROUP BY days.date"""

COHORT_RETENTION = f"""
WITH {PLAYS_CTE},
weeks AS (SELECT DISTINCT username, date_trunc('week', date)::DATE AS week FROM plays),
cohorts AS (
    SELECT username, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM weeks GROUP BY username)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS week_offset, count(*) AS active,
       cohort_size, count(*) / cohort_size AS retention
FROM weeks JOIN cohorts USING (username) GROUP BY cohort_week, week, cohort_size"""

USER_LISTENING_TIME = f"""
WITH {PLAYS_CTE}, {CATALOG_CTE}, {PLAY_INTERVALS_CTE},
events AS (
    SELECT username, start_song AS second, 1 AS change FROM timed
    UNION ALL SELECT username, end_song, -1 FROM timed
    UNION ALL
    SELECT username, 86400 * unnest(generate_series(start_song // 86400 + 1, end_song // 86400)), 0
    FROM timed),
stretches AS (
    SELECT username, second, sum(sum(change)) OVER own AS running,
           lead(second) OVER own - second AS length
    FROM events GROUP BY username, second WINDOW own AS (PARTITION BY username ORDER BY second))
SELECT username, {build_date_expr("second")} AS date, sum(length)::BIGINT AS seconds,
       sum(length * running)::BIGINT AS play_seconds
FROM stretches WHERE running > 0 GROUP BY ALL"""

CONCURRENT_PLAYS = f"""
WITH {PLAYS_CTE}, {CATALOG_CTE}, {PLAY_INTERVALS_CTE},
events AS (
    SELECT start_song AS second, 1 AS change FROM timed
    UNION ALL SELECT end_song, -1 FROM timed
    UNION ALL
    SELECT 3600 * unnest(generate_series(start_song // 3600 + 1, end_song // 3600)), 0 FROM timed),
levels AS (
    SELECT second, count(*) FILTER (change = 1) AS started,
           (sum(sum(change)) OVER (ORDER BY second))::BIGINT AS running
    FROM events GROUP BY second)
SELECT second // 3600 * 3600 AS hour_start, sum(started)::BIGINT AS started, max(running) AS peak,
       first(second ORDER BY running DESC, second) AS peak_at
FROM levels GROUP BY hour_start HAVING peak > 0"""

SIMILAR_ARTISTS = f"""
WITH {PLAYS_CTE}, {_USER_ARTISTS_CTE},
sized AS (SELECT *, count(*) OVER (PARTITION BY artist_key) AS size FROM heard),
pairs AS (
    SELECT a.artist_key, b.artist_key AS other_key, count(*) AS shared,
           count(*) / (a.size + b.size - count(*)) AS similarity
    FROM sized AS a JOIN sized AS b USING (username) WHERE a.artist_key <> b.artist_key
    GROUP BY a.artist_key, b.artist_key, a.size, b.size HAVING count(*) >= 5)
SELECT artist_key, (row_number() OVER (
           PARTITION BY artist_key ORDER BY similarity DESC, shared DESC, other_key
       ))::INTEGER AS position, other_key, shared, similarity
FROM pairs QUALIFY position <= 10"""

# Exact baseline for the approximate MinHash search, which finds nearly all of these pairs.
EXACT_SIMILAR_LISTENERS = f"""
WITH {PLAYS_CTE}, {_USER_ARTISTS_CTE},
sized AS (SELECT *, count(*) OVER (PARTITION BY username) AS size FROM heard QUALIFY size >= 10)
SELECT a.username AS user_a, b.username AS user_b, count(*) AS shared,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized AS a JOIN sized AS b USING (artist_key) WHERE a.username < b.username
GROUP BY a.username, b.username, a.size, b.size HAVING similarity >= 0.5"""
