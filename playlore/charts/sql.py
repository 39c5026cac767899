"""DuckDB reference SQL for the named chart queries."""

from playlore.functions.sql import PERIOD_JOIN, PERIODS_CTE, PLAYS_CTE, build_date_expr

CHART_ORDER = "count(*) DESC, artist NULLS FIRST, title NULLS FIRST"


def build_charts_cte(table: str) -> str:
    """Build the ``charts`` CTE: the top 20 songs in ``table`` for each period in ``periods``."""
    return f"""
charts AS (
    SELECT period, artist, title, count(*) AS count
    FROM (SELECT *, {build_date_expr()} AS date FROM {table} WHERE start_song >= 0) {PERIOD_JOIN}
    GROUP BY period, artist, title
    QUALIFY row_number() OVER (PARTITION BY period ORDER BY {CHART_ORDER}) <= 20)"""


SONG_CHARTS = f"""
WITH {PERIODS_CTE}, {build_charts_cte("listens")} SELECT *, DATE '2024-01-31' AS data FROM charts"""

SONG_CHARTS_COMPAT = f"""
WITH bounds(period, first_day) AS (VALUES
    ('daily', '2024-1-30'), ('weekly', '2024-1-24'), ('monthly', '2024-1-1'), ('all', '1900-1-1')),
spelled AS (SELECT *, strftime({build_date_expr()}, '%Y-%-m-%-d') AS day FROM listens)
SELECT period, artist, title, count(*) AS count, DATE '2024-01-31' AS data
FROM spelled JOIN bounds ON day = first_day OR (day > first_day AND period <> 'daily')
GROUP BY period, artist, title
QUALIFY row_number() OVER (PARTITION BY period ORDER BY {CHART_ORDER}) <= 20"""

CHART_BACKFILL = f"""
WITH run_dates AS (SELECT DATE '2024-01-01' + range::INTEGER AS data FROM range(31)),
spans(period, days) AS (VALUES ('daily', 1), ('weekly', 7), ('monthly', 30), ('all', NULL)),
dated AS (SELECT *, {build_date_expr()} AS date FROM listens WHERE start_song >= 0)
SELECT data, period,
       (row_number() OVER (PARTITION BY data, period ORDER BY {CHART_ORDER}))::INTEGER AS position,
       artist, title, count(*) AS count
FROM dated JOIN run_dates ON date < data JOIN spans ON days IS NULL OR date >= data - days
GROUP BY data, period, artist, title QUALIFY position <= 20"""

ARTIST_CHARTS = f"""
WITH {PERIODS_CTE}, {PLAYS_CTE}
SELECT period,
       (row_number() OVER (chart ORDER BY count(*) DESC, artist_key))::INTEGER AS position,
       artist_key, count(*) AS plays, count(DISTINCT username) AS listeners,
       count(DISTINCT title_key) AS songs, count(*) / sum(count(*)) OVER chart AS share
FROM plays {PERIOD_JOIN} GROUP BY period, artist_key
WINDOW chart AS (PARTITION BY period) QUALIFY position <= 20"""

CANONICAL_SONG_CHARTS = f"""
WITH {PERIODS_CTE}, {PLAYS_CTE},
merged AS (
    SELECT period, lower(coalesce(canonical_artist, artist)) AS artist_key,
           lower(coalesce(canonical_title, title)) AS title_key,
           count(DISTINCT username) AS listeners, count(DISTINCT (username, start_song)) AS plays,
           count(DISTINCT (artist, title)) AS spellings
    FROM plays LEFT JOIN track_info USING (artist, title) {PERIOD_JOIN} GROUP BY 1, 2, 3)
SELECT period, (row_number() OVER (
           PARTITION BY period ORDER BY listeners DESC, plays DESC, artist_key, title_key
       ))::INTEGER AS position, * EXCLUDE (period)
FROM merged QUALIFY position <= 20"""

USER_TOP_SONGS = f"""
WITH {PERIODS_CTE}, {PLAYS_CTE}
SELECT username, period, (row_number() OVER (
           PARTITION BY username, period ORDER BY {CHART_ORDER}))::INTEGER AS position,
       artist, title, count(*) AS plays
FROM plays {PERIOD_JOIN} GROUP BY username, period, artist, title QUALIFY position <= 20"""

CHART_MOVERS = f"""
WITH {PLAYS_CTE},
weekly AS (
    SELECT week_start, (row_number() OVER (
               PARTITION BY week_start ORDER BY {CHART_ORDER}))::INTEGER AS position,
           artist, title, count(*) AS plays
    FROM (SELECT *, date_trunc('week', date)::DATE AS week_start FROM plays)
    GROUP BY week_start, artist, title QUALIFY position <= 20),
records AS (
    SELECT now.*,
           min(past.position) FILTER (past.week_start = now.week_start - 7) AS previous_position,
           min(past.position) AS peak, count(*)::INTEGER AS weeks_on_chart
    FROM weekly AS now JOIN weekly AS past USING (artist, title)
    WHERE past.week_start <= now.week_start GROUP BY ALL)
SELECT *, CASE WHEN weeks_on_chart = 1 THEN 'new' WHEN previous_position IS NULL THEN 're-entry'
               WHEN position < previous_position THEN 'up'
               WHEN position > previous_position THEN 'down' ELSE 'same' END AS movement
FROM records"""

TRENDING_SONGS = f"""
WITH {PLAYS_CTE},
audiences AS (
    SELECT artist_key, title_key,
           count(DISTINCT username) FILTER (date BETWEEN '2024-01-24' AND '2024-01-30') AS recent,
           count(DISTINCT username) FILTER (date BETWEEN '2024-01-17' AND '2024-01-23') AS earlier,
           (recent + 10) / (earlier + 10) AS growth
    FROM plays GROUP BY artist_key, title_key)
SELECT (row_number() OVER (
           ORDER BY growth DESC, recent DESC, artist_key, title_key))::INTEGER AS position, *
FROM audiences WHERE recent > earlier QUALIFY position <= 20"""

# Exact counts used to validate the approximate queries.
EXACT_SONG_LISTENERS = f"""
WITH {PERIODS_CTE}, {PLAYS_CTE}
SELECT period, artist_key, title_key, count(*) AS plays, count(DISTINCT username) AS listeners
FROM plays {PERIOD_JOIN} GROUP BY ALL"""

EXACT_SONG_PLAYS = (
    f"WITH {PLAYS_CTE} SELECT artist, title, count(*) AS plays FROM plays GROUP BY ALL"
)
