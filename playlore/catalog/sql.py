"""DuckDB reference SQL for the named catalog queries."""

from playlore.functions.sql import CATALOG_CTE, LOAD_CTE, PLAYS_CTE

# Defines ``refreshed``, the snapshot built by the 2024-02-07 load.
REFRESHED_CTE = """
refreshed AS (
    SELECT asked.artist AS asked_artist, asked.title AS asked_title,
           coalesce(canonical_artist, asked.artist) AS artist,
           coalesce(canonical_title, asked.title) AS title,
           coalesce(tags[1], 'no-genre') AS genre, coalesce(duration, -1) AS duration
    FROM (SELECT artist, title FROM listens
          WHERE artist IS NOT NULL AND title IS NOT NULL AND start_song >= 0
          UNION SELECT artist, title FROM in_window) AS asked
    LEFT JOIN (SELECT DISTINCT * FROM track_info) USING (artist, title))"""

_DEDUPED_TRACKS_CTE = """
kept AS (
    SELECT *, lower(artist) AS artist_key, lower(title) AS title_key
    FROM tracks WHERE duration <> -1 AND artist IS NOT NULL AND title IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, lower(artist), lower(title)
                               ORDER BY duration DESC, genre, artist, title) = 1)"""

CATALOG_REFRESH = f"WITH {LOAD_CTE}, {REFRESHED_CTE} SELECT *, DATE '2024-02-07' AS date FROM refreshed"

CATALOG_INCREMENTAL_REFRESH = f"""
WITH {PLAYS_CTE}, {CATALOG_CTE}
SELECT played.artist, played.title,
       coalesce(known.genre, info.tags[1], 'no-genre') AS genre,
       coalesce(known.duration, info.duration, -1) AS duration,
       CASE WHEN known.duration > 0 THEN 'carried'
            WHEN info.artist IS NOT NULL THEN 'looked_up' ELSE 'failed' END AS source
FROM (SELECT DISTINCT artist, title, artist_key, title_key FROM plays) AS played
LEFT JOIN (FROM songs WHERE duration > 0) AS known USING (artist_key, title_key)
LEFT JOIN (SELECT DISTINCT * FROM track_info) AS info
       ON info.artist = played.artist AND info.title = played.title"""

SONG_INDEX = f"""
WITH {PLAYS_CTE}
SELECT *, row_number() OVER (ORDER BY artist, title) AS song_index, count(*) OVER () AS total
FROM (SELECT DISTINCT artist, title FROM plays)"""

CATALOG_REPAIR = """
WITH unswapped AS (
    SELECT snapshot_date, artist, title, genre, duration FROM tracks WHERE duration <> -1
    UNION ALL SELECT snapshot_date, title, artist, genre, duration FROM tracks WHERE duration = -1)
SELECT *, count(*) OVER song AS copies, count(DISTINCT (genre, duration)) OVER song > 1 AS conflict
FROM unswapped WHERE artist IS NOT NULL AND title IS NOT NULL
WINDOW song AS (PARTITION BY snapshot_date, lower(artist), lower(title))
QUALIFY row_number() OVER (song ORDER BY duration DESC, genre, artist, title) = 1"""

CATALOG_UPSERT = f"""
WITH {_DEDUPED_TRACKS_CTE}
SELECT artist_key, title_key, artist, title, genre, duration,
       min(snapshot_date) OVER song AS first_seen, snapshot_date AS last_seen
FROM kept
WINDOW song AS (PARTITION BY artist_key, title_key)
QUALIFY snapshot_date = max(snapshot_date) OVER song"""

CATALOG_CHANGES = f"""
WITH {_DEDUPED_TRACKS_CTE}
SELECT artist_key, title_key,
       CASE WHEN a.genre IS NULL THEN 'added'
            WHEN b.genre IS NULL THEN 'removed' ELSE 'changed' END AS change,
       a.genre AS old_genre, b.genre AS new_genre,
       a.duration AS old_duration, b.duration AS new_duration
FROM (FROM kept WHERE snapshot_date = DATE '2024-01-24') AS a
FULL JOIN (FROM kept WHERE snapshot_date = DATE '2024-01-31') AS b USING (artist_key, title_key)
WHERE a.genre IS DISTINCT FROM b.genre OR a.duration IS DISTINCT FROM b.duration"""

CATALOG_HISTORY = f"""
WITH {_DEDUPED_TRACKS_CTE},
starts AS (
    FROM kept
    WINDOW song AS (PARTITION BY artist_key, title_key ORDER BY snapshot_date)
    QUALIFY genre IS DISTINCT FROM lag(genre) OVER song
         OR duration IS DISTINCT FROM lag(duration) OVER song)
SELECT artist_key, title_key, (row_number() OVER later)::INTEGER AS version, genre, duration,
       snapshot_date AS valid_from, lead(snapshot_date) OVER later AS valid_to
FROM starts
WINDOW later AS (PARTITION BY artist_key, title_key ORDER BY snapshot_date)"""

LISTENS_CATALOG_AS_OF = f"""
WITH {PLAYS_CTE}, {_DEDUPED_TRACKS_CTE}
SELECT username, p.artist, p.title, start_song, snapshot_date, genre, duration
FROM distinct_plays AS p
ASOF LEFT JOIN kept
  ON p.artist_key = kept.artist_key AND p.title_key = kept.title_key AND date >= snapshot_date"""

UNMATCHED_SONGS = f"""
WITH {PLAYS_CTE}, {CATALOG_CTE},
swapped AS (
    SELECT DISTINCT title_key AS artist_key, artist_key AS title_key, true AS failed
    FROM snapshot WHERE duration = -1)
SELECT artist_key, title_key,
       CASE WHEN duration IS NOT NULL THEN 'no_duration'
            WHEN failed THEN 'lookup_failed' ELSE 'not_in_catalog' END AS reason,
       count(*) AS plays, count(DISTINCT username) AS listeners, max(start_song) AS last_start
FROM plays
LEFT JOIN songs USING (artist_key, title_key)
LEFT JOIN swapped USING (artist_key, title_key)
WHERE coalesce(duration, 0) <= 0 GROUP BY ALL"""

CATALOG_COVERAGE = f"""
WITH {PLAYS_CTE},
listed AS (
    SELECT *, lower(artist) AS artist_key, lower(title) AS title_key
    FROM tracks WHERE artist IS NOT NULL AND title IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, lower(artist), lower(title)
                               ORDER BY duration DESC, genre, artist, title) = 1)
SELECT snapshot_date, count(DISTINCT (artist_key, title_key)) AS songs,
       count(DISTINCT (artist_key, title_key)) FILTER (duration = -1) AS failed_lookups,
       count(username) AS matched_plays,
       count(username) FILTER (genre <> 'no-genre') AS tagged_plays,
       count(username) FILTER (duration > 0) AS timed_plays,
       matched_plays / nullif((SELECT count(*) FROM plays), 0) AS coverage
FROM listed LEFT JOIN plays USING (artist_key, title_key) GROUP BY snapshot_date"""

# DuckDB computes edit distance on bytes, so first map each pair's code points to single bytes.
SONG_FUZZY_MATCH = f"""
WITH {PLAYS_CTE}, {CATALOG_CTE},
known AS (SELECT DISTINCT artist_key, title_key FROM snapshot WHERE duration <> -1),
strange AS (
    SELECT artist_key, title_key, count(*) AS plays
    FROM plays ANTI JOIN known USING (artist_key, title_key) GROUP BY ALL),
pairs AS (
    SELECT s.*, k.artist_key AS match_artist, k.title_key AS match_title,
           regexp_extract_all(s.title_key, '(?s).') AS played_letters,
           regexp_extract_all(k.title_key, '(?s).') AS known_letters,
           list_distinct(played_letters || known_letters) AS alphabet
    FROM strange AS s JOIN known AS k ON trim(s.artist_key, ' ') = trim(k.artist_key, ' ')
    WHERE abs(length(s.title_key) - length(k.title_key)) <= 2),
measured AS (
    SELECT artist_key, title_key, match_artist, match_title, levenshtein(
        array_to_string([chr(list_position(alphabet, x)) FOR x IN played_letters], ''),
        array_to_string([chr(list_position(alphabet, x)) FOR x IN known_letters], '')
    )::INTEGER AS distance, plays
    FROM pairs)
FROM measured WHERE distance <= 2
QUALIFY row_number() OVER (
    PARTITION BY artist_key, title_key ORDER BY distance, match_artist, match_title) = 1"""
