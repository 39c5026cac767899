"""DuckDB reference SQL for the named genre queries."""

from playlore.functions.sql import CATALOG_CTE, PERIOD_JOIN, PERIODS_CTE, PLAYS_CTE


def build_genre_listens_cte(catalog_table: str) -> str:
    """Build the ``genre_listens`` CTE: ``plays`` in popular genres, joined to ``catalog_table``."""
    return f"""
genre_listens AS (
    SELECT period, genre, plays.title, count(*) OVER (PARTITION BY period, genre) AS count
    FROM plays JOIN {catalog_table} USING (artist_key, title_key) {PERIOD_JOIN}
    WHERE period IN ('daily', 'weekly') QUALIFY count > 10)"""


POPULAR_GENRE_LISTENS = f"""
WITH {PERIODS_CTE}, {PLAYS_CTE}, {CATALOG_CTE}, {build_genre_listens_cte("songs")}
SELECT *, DATE '2024-01-31' AS data FROM genre_listens"""

POPULAR_GENRE_LISTENS_COMPAT = f"""
WITH {PERIODS_CTE}, {PLAYS_CTE}, {CATALOG_CTE}, {build_genre_listens_cte("snapshot")}
SELECT *, DATE '2024-01-31' AS data FROM genre_listens"""

TOP_SONGS_PER_GENRE = f"""
WITH {PERIODS_CTE}, {PLAYS_CTE}, {CATALOG_CTE}
SELECT period, genre, (row_number() OVER (
           chart ORDER BY count(*) DESC, songs.artist, songs.title))::INTEGER AS position,
       songs.artist, songs.title, count(*) AS plays,
       (sum(count(*)) OVER chart)::BIGINT AS genre_plays
FROM plays JOIN songs USING (artist_key, title_key) {PERIOD_JOIN}
WHERE period IN ('daily', 'weekly') GROUP BY period, genre, songs.artist, songs.title
WINDOW chart AS (PARTITION BY period, genre) QUALIFY position <= 20 AND genre_plays > 10"""

GENRE_ROLLUP = f"""
WITH {PLAYS_CTE}, {CATALOG_CTE},
levelled AS (
    SELECT username, genre, duration, unnest(['day', 'month', 'all']) AS level,
           unnest([date, date_trunc('month', date)::DATE, NULL]) AS period_start
    FROM plays JOIN songs USING (artist_key, title_key))
SELECT level, period_start, genre, count(*) AS plays, count(DISTINCT username) AS listeners,
       sum(greatest(duration, 0))::BIGINT AS seconds,
       count(*) / max(count(*)) OVER (PARTITION BY level, period_start) AS share
FROM levelled GROUP BY level, period_start, ROLLUP (genre)"""

TAG_POPULARITY = f"""
WITH {PLAYS_CTE},
tagged AS (
    SELECT DISTINCT artist, title, lower(unnest(tags)) AS tag, lower(tags[1]) AS first_tag
    FROM track_info)
SELECT tag, count(*) AS plays, count(DISTINCT username) AS listeners,
       count(DISTINCT (artist_key, title_key)) AS songs,
       count(*) FILTER (tag = first_tag) AS plays_as_genre
FROM plays JOIN tagged USING (artist, title) WHERE tag IS NOT NULL GROUP BY tag"""

# Exact distinct counts used to validate the HyperLogLog estimates.
EXACT_GENRE_AUDIENCE = f"""
WITH {PLAYS_CTE}, {CATALOG_CTE},
heard AS (
    SELECT DISTINCT genre, date, username FROM plays JOIN songs USING (artist_key, title_key))
SELECT genre, days.date,
       count(DISTINCT username) FILTER (heard.date = days.date) AS daily,
       count(DISTINCT username) FILTER (heard.date > days.date - 7) AS weekly,
       count(DISTINCT username) AS monthly
FROM (SELECT DISTINCT genre, date FROM heard) AS days JOIN heard USING (genre)
WHERE heard.date BETWEEN days.date - 29 AND days.date GROUP BY ALL"""
