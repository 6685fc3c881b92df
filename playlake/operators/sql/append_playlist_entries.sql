-- Pending entries appended at 2025-01-01 00:00 as one statement; any violation rejects them all.
WITH numbered AS (
    SELECT pt.playlist_id, pt.track_id,
           CAST(CASE WHEN pl.id IS NOT NULL THEN pl.last_position
                     + row_number() OVER (PARTITION BY pt.playlist_id ORDER BY pt.seq) END AS BIGINT) AS position,
           pt.added_at, TIMESTAMP '2025-01-01 00:00:00' AS created_at, TIMESTAMP '2025-01-01 00:00:00' AS updated_at, pt.seq
    FROM playlist_tracks pt LEFT JOIN playlists pl ON pl.id = pt.playlist_id
    WHERE pt.position IS NULL
), stored AS (
    SELECT playlist_id, track_id, position, added_at, created_at, updated_at, seq
    FROM playlist_tracks WHERE position IS NOT NULL
), bad_keys AS (
    SELECT playlist_id, track_id FROM numbered GROUP BY playlist_id, track_id HAVING count(*) > 1
    UNION SELECT n.playlist_id, n.track_id FROM numbered n JOIN stored s USING (playlist_id, track_id)
    UNION SELECT n.playlist_id, n.track_id FROM numbered n
          WHERE (n.playlist_id, n.position) IN (SELECT (playlist_id, position) FROM numbered
                WHERE position IS NOT NULL GROUP BY playlist_id, position HAVING count(*) > 1)
    UNION SELECT n.playlist_id, n.track_id FROM numbered n JOIN stored s USING (playlist_id, position)
    UNION SELECT playlist_id, track_id FROM numbered WHERE playlist_id NOT IN (SELECT id FROM playlists)
    UNION SELECT playlist_id, track_id FROM numbered WHERE track_id NOT IN (SELECT id FROM tracks)
    UNION SELECT playlist_id, track_id FROM numbered WHERE position < 1
)
SELECT * FROM stored
UNION ALL
SELECT * FROM numbered WHERE NOT EXISTS (SELECT 1 FROM bad_keys)
