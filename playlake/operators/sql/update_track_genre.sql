-- Tracks of genre 1 moved to genre 2 at 2025-01-01 00:00 (genre 2 exists, so nothing blocks it).
SELECT id, user_id, album_id,
       CAST(CASE WHEN genre_id = 1 THEN 2 ELSE genre_id END AS BIGINT) AS genre_id,
       title, duration_seconds, explicit_flag, created_at,
       CASE WHEN genre_id = 1 THEN TIMESTAMP '2025-01-01 00:00:00' ELSE updated_at END AS updated_at,
       deleted_at
FROM tracks
