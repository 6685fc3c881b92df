-- Totals of every listener and artist over the 365 days up to 2025-01-01 00:00.
WITH subjects AS (
    SELECT u.id FROM users u JOIN roles r ON r.id = u.role_id AND r.name IN ('Listener', 'Artist')
), totals AS (
    SELECT pe.user_id, count(*) AS plays, count(DISTINCT pe.track_id) AS tracks_n, sum(t.duration_seconds) AS secs
    FROM play_events pe JOIN tracks t ON t.id = pe.track_id
    WHERE pe.played_at BETWEEN TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 365 DAY AND TIMESTAMP '2025-01-01 00:00:00'
    GROUP BY pe.user_id
)
SELECT s.id AS user_id,
       CAST(coalesce(x.plays, 0) AS BIGINT) AS total_plays,
       CAST(coalesce(x.tracks_n, 0) AS BIGINT) AS unique_tracks,
       CAST(coalesce(x.secs, 0) AS BIGINT) AS total_seconds,
       CAST(round(coalesce(x.secs, 0) / 60.0, 2) AS DOUBLE) AS total_minutes
FROM subjects s LEFT JOIN totals x ON x.user_id = s.id
