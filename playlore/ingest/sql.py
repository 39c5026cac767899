"""DuckDB SQL reference implementations of the named ingestion queries."""

from playlore.functions.sql import HIGH_WATER_MARK_CTE, PLAYS_CTE, build_date_expr

HISTORY_PAGE_PLAN = f"""
WITH {PLAYS_CTE},
paged AS (
    SELECT username, start_song,
           ceil(row_number() OVER (PARTITION BY username ORDER BY start_song DESC) / 200) AS page,
           ceil(count(*) OVER (PARTITION BY username) / 200) AS pages
    FROM distinct_plays WHERE date >= DATE '2023-10-01' AND date < DATE '2024-01-31')
SELECT username, page::INTEGER AS page_no, pages::INTEGER AS total_pages, count(*) AS plays,
       max(start_song) AS newest, min(start_song) AS oldest
FROM paged GROUP BY ALL"""

_REQUIRED_PAGES_CTE = """
answers AS (
    FROM history_pages
    QUALIFY row_number() OVER (
        PARTITION BY fetch_id, username, page_no ORDER BY fetched_at DESC) = 1),
requests AS (
    SELECT fetch_id, username, 1 AS page_no FROM answers
    UNION
    SELECT fetch_id, username, unnest(generate_series(1, total_pages))::INTEGER
    FROM answers WHERE page_no = 1 AND failure IS NULL),
needed AS (
    SELECT fetch_id, username, page_no, total_pages, entries,
           CASE WHEN fetched_at IS NULL THEN 'no answer'
                WHEN failure IS NOT NULL THEN failure
                WHEN page_no = 1 AND total_pages IS NULL THEN 'no page count' END AS problem
    FROM requests LEFT JOIN answers USING (fetch_id, username, page_no))"""

HISTORY_FETCH = f"""
WITH {_REQUIRED_PAGES_CTE},
unusable AS (FROM needed WHERE problem IS NOT NULL OR (page_no = 1 AND total_pages < 1)),
listed AS (
    SELECT fetch_id, username, page_no, unnest(entries) AS entry,
           generate_subscripts(entries, 1)::INTEGER AS position
    FROM needed ANTI JOIN unusable USING (fetch_id, username))
SELECT fetch_id, username, page_no, position, entry.artist, entry.title,
       floor(epoch(entry.played_at))::BIGINT AS start_song
FROM listed WHERE entry.now_playing IS NOT TRUE AND entry.played_at IS NOT NULL"""

HISTORY_FETCH_FAILURES = f"""
WITH {_REQUIRED_PAGES_CTE}
SELECT fetch_id, username, page_no, problem AS failure FROM needed WHERE problem IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY fetch_id, username ORDER BY page_no) = 1"""

INGEST_REJECTS = f"""
WITH {HIGH_WATER_MARK_CTE},
items AS (
    SELECT fetch_id, username, 'page_failed' AS reason FROM history_pages WHERE failure IS NOT NULL
    UNION ALL
    SELECT fetch_id, username, CASE
        WHEN fetch_id IN (SELECT fetch_id FROM history_pages WHERE failure IS NOT NULL)
            THEN 'fetch_failed'
        WHEN entry.now_playing THEN 'now_playing'
        WHEN entry.played_at IS NULL THEN 'no_time'
        WHEN entry.artist IS NULL OR entry.title IS NULL THEN 'no_song'
        WHEN entry.played_at < (FROM mark) THEN 'before_mark'
        WHEN entry.played_at >= TIMESTAMP '2024-02-07' THEN 'after_window' END
    FROM (SELECT fetch_id, username, unnest(entries) AS entry FROM history_pages))
SELECT fetch_id, username, reason, count(*) AS items
FROM items WHERE reason IS NOT NULL GROUP BY ALL"""

FETCH_COMPLETENESS = """
WITH fetches AS (
    SELECT fetch_id, username, bool_or(failure IS NOT NULL) AS failed,
           max(total_pages) FILTER (failure IS NULL) AS expected_pages,
           count(DISTINCT page_no) FILTER (failure IS NULL) AS received_pages
    FROM history_pages GROUP BY ALL),
gaps AS (
    SELECT fetch_id, username, count(*) AS pages, min(page_no)::INTEGER AS first_missing
    FROM (SELECT *, unnest(generate_series(1, expected_pages)) AS page_no FROM fetches)
    ANTI JOIN (FROM history_pages WHERE failure IS NULL) USING (fetch_id, username, page_no)
    GROUP BY ALL),
judged AS (
    SELECT fetch_id, username, expected_pages, received_pages,
           coalesce(pages, 0) AS missing_pages, first_missing,
           CASE WHEN failed THEN 'failed'
                WHEN expected_pages IS NULL OR pages > 0 THEN 'incomplete'
                ELSE 'complete' END AS status
    FROM fetches LEFT JOIN gaps USING (fetch_id, username))
SELECT *, NOT bool_or(status = 'complete') OVER (PARTITION BY username) AS refetch FROM judged"""

LISTENS_COMPACTION = f"""
WITH {PLAYS_CTE}
SELECT username, artist, title, start_song, date, count(*) OVER play AS copies
FROM plays
WINDOW play AS (PARTITION BY username, start_song, artist_key, title_key)
QUALIFY row_number() OVER (play ORDER BY artist, title) = 1"""

LISTENS_QUALITY = f"""
WITH dated AS (
    SELECT *, {build_date_expr()} AS date,
           count(DISTINCT (artist, title)) OVER (PARTITION BY username, start_song) AS variants
    FROM listens)
SELECT date, count(*) AS row_count, count(DISTINCT username) AS users,
       count(*) FILTER (start_song < 0) AS markers,
       count(*) FILTER (artist IS NULL OR title IS NULL) AS null_songs,
       count(*) FILTER (artist SIMILAR TO ' *' OR title SIMILAR TO ' *') AS blank_songs,
       count(*) - count(DISTINCT (username, artist, title, start_song)) AS repeats,
       count(DISTINCT (username, start_song)) FILTER (variants > 1) AS clashes
FROM dated GROUP BY date"""

PERIOD_FILTER = f"""
WITH days AS (
    SELECT {build_date_expr()} AS date, DATE '2023-12-09' AS other, count(*) AS count
    FROM listens GROUP BY ALL),
kept AS (
    SELECT '=' AS operator, * FROM days WHERE date = other
    UNION ALL SELECT '>', * FROM days WHERE date > other
    UNION ALL SELECT '<', * FROM days WHERE date < other
    UNION ALL SELECT '>=', * FROM days WHERE date >= other
    UNION ALL SELECT '<=', * FROM days WHERE date <= other)
SELECT operator, year(date)::INTEGER AS year, month(date)::INTEGER AS month,
       day(date)::INTEGER AS day, count
FROM kept"""
