-- Per listener: distinct artists, total seconds and favourite artist.
WITH counted AS (
    SELECT pe.user_id AS listener_id, NULLIF(a.display_name, '') AS name, count(*) AS n
    FROM play_events pe
    JOIN tracks t ON t.id = pe.track_id
    JOIN users a ON a.id = t.user_id
    GROUP BY 1, 2
), fav AS (
    SELECT listener_id, name AS fav_artist FROM (
        SELECT *, row_number() OVER (PARTITION BY listener_id ORDER BY n DESC, name DESC NULLS LAST) AS rk
        FROM counted) WHERE rk = 1
), totals AS (
    SELECT pe.user_id, count(DISTINCT t.user_id) AS artists_played, sum(t.duration_seconds) AS total_seconds
    FROM play_events pe JOIN tracks t ON t.id = pe.track_id
    GROUP BY pe.user_id
)
SELECT u.id AS listener_id,
       NULLIF(u.display_name, '') AS listener_name,
       CAST(coalesce(x.artists_played, 0) AS BIGINT) AS artists_played,
       CAST(x.total_seconds AS BIGINT) AS total_seconds,
       f.fav_artist
FROM users u
JOIN roles r ON r.id = u.role_id AND r.name = 'Listener'
LEFT JOIN totals x ON x.user_id = u.id
LEFT JOIN fav f ON f.listener_id = u.id
