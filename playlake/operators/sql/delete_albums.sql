-- Tracks after deleting the albums flagged with deleted_at: their tracks lose the album.
WITH gone AS (SELECT id FROM albums WHERE deleted_at IS NOT NULL)
SELECT id, user_id,
       CAST(CASE WHEN album_id IN (SELECT id FROM gone) THEN NULL ELSE album_id END AS BIGINT) AS album_id,
       genre_id, title, duration_seconds, explicit_flag, created_at,
       CASE WHEN album_id IN (SELECT id FROM gone) THEN TIMESTAMP '2025-01-01 00:00:00' ELSE updated_at END AS updated_at,
       deleted_at
FROM tracks
