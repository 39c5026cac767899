"""Shared SQL fragments for the DuckDB reference implementations of the named queries.

Each package's ``sql`` module defines its queries over views named after the exported tables,
favouring readability over scalability. Tests compare the Spark results against them.
"""


def build_date_expr(epoch_column: str = "start_song") -> str:
    return f"(DATE '1970-01-01' + CAST(floor({epoch_column} / 86400) AS INTEGER))"


def build_periods_cte(run_date: str) -> str:
    """Build the ``periods`` CTE with the first and last day of each reporting period."""
    return f"""
periods(period, first_day, last_day) AS (VALUES
    ('daily', DATE '{run_date}' - 1, DATE '{run_date}' - 1),
    ('weekly', DATE '{run_date}' - 7, DATE 'infinity'),
    ('monthly', DATE '{run_date}' - 30, DATE 'infinity'),
    ('all', DATE '-infinity', DATE 'infinity'))"""


def build_plays_cte(table: str) -> str:
    """Build the ``plays`` (valid plays, including duplicates) and ``distinct_plays`` CTEs."""
    return f"""
plays AS (
    SELECT username, artist, title, start_song, {build_date_expr()} AS date,
           lower(artist) AS artist_key, lower(title) AS title_key
    FROM {table} WHERE artist IS NOT NULL AND title IS NOT NULL AND start_song >= 0),
distinct_plays AS (SELECT DISTINCT * FROM plays)"""


def build_catalog_cte(source: str) -> str:
    """Build the ``snapshot`` (non-null artist and title) and ``songs`` (one row per key) CTEs."""
    return f"""
snapshot AS (
    SELECT artist, title, genre, duration, lower(artist) AS artist_key, lower(title) AS title_key
    FROM {source} WHERE artist IS NOT NULL AND title IS NOT NULL),
songs AS (
    SELECT * FROM snapshot
    QUALIFY row_number() OVER (
        PARTITION BY artist_key, title_key ORDER BY duration DESC, genre, artist, title) = 1)"""


PERIODS_CTE = build_periods_cte("2024-01-31")
PLAYS_CTE = build_plays_cte("listens")
CATALOG_CTE = build_catalog_cte("(FROM tracks WHERE snapshot_date = DATE '2024-01-31')")
PERIOD_JOIN = "JOIN periods ON date BETWEEN first_day AND last_day"

HIGH_WATER_MARK_CTE = """
mark AS (
    SELECT coalesce(max(try_strptime(last_ingestion, '%d-%m-%Y')), TIMESTAMP '1970-01-01') AS mark
    FROM ingestion_state)"""

FETCHED_CTE = """
fetched AS (
    SELECT DISTINCT username, entry.artist, entry.title,
           CAST(floor(epoch(entry.played_at)) AS BIGINT) AS start_song,
           CAST(entry.played_at AS DATE) AS date
    FROM (SELECT username, unnest(entries) AS entry FROM history_pages
          WHERE fetch_id NOT IN (SELECT fetch_id FROM history_pages WHERE failure IS NOT NULL))
    WHERE entry.now_playing IS NOT TRUE AND entry.played_at IS NOT NULL
      AND entry.artist IS NOT NULL AND entry.title IS NOT NULL)"""

# Defines ``in_window`` (fetched plays accepted by the 2024-02-07 load) and ``new_plays``.
LOAD_CTE = f"""{HIGH_WATER_MARK_CTE}, {FETCHED_CTE},
in_window AS (FROM fetched WHERE date >= (FROM mark) AND date < DATE '2024-02-07'),
new_plays AS (FROM in_window ANTI JOIN listens USING (username, artist, title, start_song))"""

GRAPH_CTE = """
users AS (
    SELECT src AS username FROM friends UNION SELECT dst FROM friends WHERE dst IS NOT NULL),
edges AS (SELECT DISTINCT src, dst FROM friends WHERE src <> dst),
neighbours AS (SELECT src, dst FROM edges UNION SELECT dst, src FROM edges),
links AS (SELECT src AS user_a, dst AS user_b FROM neighbours WHERE src < dst)"""

# Defines ``timed`` (distinct plays with a duration) and ``gaps``, which adds ``start_after``.
PLAY_INTERVALS_CTE = """
timed AS (
    SELECT DISTINCT username, start_song, start_song + duration AS end_song, songs.*
    FROM plays JOIN songs USING (artist_key, title_key) WHERE duration > 0),
gaps AS (
    SELECT *, start_song - lag(end_song) OVER (
        PARTITION BY username ORDER BY start_song, title, artist) AS start_after
    FROM timed)"""

# Defines ``session_plays``: the plays in sessions with at least two plays.
SESSIONIZE_CTE = f"""{PLAY_INTERVALS_CTE},
numbered AS (
    SELECT *, count(*) FILTER (start_after IS NULL OR abs(start_after) > 10) OVER (
        PARTITION BY username ORDER BY start_song) AS session
    FROM gaps),
session_plays AS (FROM numbered QUALIFY count(*) OVER (PARTITION BY username, session) > 1)"""

SESSIONS_CTE = f"{PLAYS_CTE}, {CATALOG_CTE}, {SESSIONIZE_CTE}"
