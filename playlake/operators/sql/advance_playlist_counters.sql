-- Playlist counters moved past their automatically numbered entries, stamped at 2025-01-01 00:00.
WITH k AS (SELECT playlist_id, count(*) AS n FROM playlist_tracks WHERE position IS NULL GROUP BY playlist_id)
SELECT p.id, p.user_id, p.name, p.is_private,
       CAST(p.last_position + coalesce(k.n, 0) AS BIGINT) AS last_position,
       p.created_at,
       CASE WHEN k.n > 0 THEN TIMESTAMP '2025-01-01 00:00:00' ELSE p.updated_at END AS updated_at,
       p.deleted_at
FROM playlists p LEFT JOIN k ON k.playlist_id = p.id
