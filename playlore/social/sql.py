"""DuckDB SQL reference implementations of the named social queries."""

from playlore.functions.sql import GRAPH_CTE, PLAYS_CTE

FRIENDS_CHARTS = f"""
WITH {GRAPH_CTE}, {PLAYS_CTE},
counts AS (
    SELECT src AS username, artist_key, title_key, count(DISTINCT dst) AS friend_count
    FROM edges JOIN plays ON dst = plays.username WHERE date >= DATE '2024-01-24'
    GROUP BY src, artist_key, title_key HAVING friend_count >= 2),
own AS (SELECT DISTINCT username, artist_key, title_key, true AS played FROM plays)
SELECT username, (row_number() OVER (
           PARTITION BY username ORDER BY friend_count DESC, artist_key, title_key
       ))::INTEGER AS position, artist_key, title_key, friend_count, played IS NOT NULL AS heard
FROM counts LEFT JOIN own USING (username, artist_key, title_key) QUALIFY position <= 20"""

FRIEND_TASTE_SIMILARITY = f"""
WITH {GRAPH_CTE}, {PLAYS_CTE},
tastes AS (SELECT username, artist_key, count(*) AS plays FROM distinct_plays GROUP BY ALL),
sizes AS (
    SELECT username, count(*) AS artists, sqrt(sum(plays * plays)) AS norm
    FROM tastes GROUP BY username),
common AS (
    SELECT user_a, user_b, count(*) AS shared, sum(a.plays * b.plays) AS product
    FROM links JOIN tastes AS a ON a.username = user_a
    JOIN tastes AS b ON b.username = user_b AND a.artist_key = b.artist_key GROUP BY ALL)
SELECT user_a, user_b, coalesce(shared, 0) AS shared_artists,
       shared_artists / (a.artists + b.artists - shared_artists) AS jaccard,
       coalesce(product, 0) / (a.norm * b.norm) AS cosine
FROM links LEFT JOIN common USING (user_a, user_b)
JOIN sizes AS a ON a.username = user_a JOIN sizes AS b ON b.username = user_b"""

ARTIST_SPREAD = f"""
WITH {GRAPH_CTE}, {PLAYS_CTE},
adoptions AS (SELECT username, artist_key, min(start_song) AS adopted FROM plays GROUP BY ALL),
judged AS (
    SELECT artist_key, EXISTS (
        FROM edges JOIN adoptions AS friend ON friend.username = dst
        WHERE src = own.username AND friend.artist_key = own.artist_key
          AND own.adopted - friend.adopted BETWEEN 1 AND 604800) AS follows
    FROM adoptions AS own)
SELECT artist_key, count(*) AS adopters, count(*) FILTER (follows) AS followers,
       followers / adopters AS rate
FROM judged GROUP BY artist_key"""
