-- Per artist: tracks, albums, distinct play ids, distinct listeners, last play.
WITH artists AS (
    SELECT u.id, NULLIF(u.display_name, '') AS name
    FROM users u JOIN roles r ON r.id = u.role_id AND r.name = 'Artist'
), tr AS (
    SELECT user_id, count(DISTINCT id) AS n FROM tracks GROUP BY user_id
), al AS (
    SELECT user_id, count(DISTINCT id) AS n FROM albums GROUP BY user_id
), pl AS (
    SELECT t.user_id, count(DISTINCT pe.id) AS plays, count(DISTINCT pe.user_id) AS listeners,
           max(pe.played_at) AS last_played_at
    FROM play_events pe JOIN tracks t ON t.id = pe.track_id
    GROUP BY t.user_id
)
SELECT a.id AS artist_id,
       a.name AS artist_name,
       CAST(coalesce(tr.n, 0) AS BIGINT) AS total_tracks,
       CAST(coalesce(al.n, 0) AS BIGINT) AS total_albums,
       CAST(coalesce(pl.plays, 0) AS BIGINT) AS total_plays,
       CAST(coalesce(pl.listeners, 0) AS BIGINT) AS distinct_listeners,
       pl.last_played_at
FROM artists a
LEFT JOIN tr ON tr.user_id = a.id
LEFT JOIN al ON al.user_id = a.id
LEFT JOIN pl ON pl.user_id = a.id
