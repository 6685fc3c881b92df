-- Tracks detached from the albums flagged with deleted_at.
SELECT id, CAST(NULL AS BIGINT) AS album_id, TIMESTAMP '2025-01-01 00:00:00' AS updated_at
FROM tracks WHERE album_id IN (SELECT id FROM albums WHERE deleted_at IS NOT NULL)
