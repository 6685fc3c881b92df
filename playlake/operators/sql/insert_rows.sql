-- The pending playlist entries (no position) inserted at 2025-01-01 00:00 through the
-- generic insert in quarantine mode, with every rule of the table: the batch size,
-- the rows stored afterwards, the rows set aside (every row whose key broke a rule)
-- and the number of distinct violations.
WITH numbered AS (
    SELECT pt.playlist_id, pt.track_id,
           CAST(CASE WHEN pl.id IS NOT NULL THEN pl.last_position
                     + row_number() OVER (PARTITION BY pt.playlist_id ORDER BY pt.seq) END AS BIGINT) AS position,
           pt.added_at
    FROM playlist_tracks pt LEFT JOIN playlists pl ON pl.id = pt.playlist_id
    WHERE pt.position IS NULL
), stored AS (
    SELECT playlist_id, track_id, position FROM playlist_tracks WHERE position IS NOT NULL
), keyed AS (
    SELECT n.*, coalesce(CAST(playlist_id AS VARCHAR), 'NULL') || ':'
                || coalesce(CAST(track_id AS VARCHAR), 'NULL') AS row_key
    FROM numbered n
), violations AS (
    SELECT 'primary_key' AS rule, row_key FROM keyed
    WHERE (playlist_id, track_id) IN (SELECT (playlist_id, track_id) FROM numbered
          WHERE playlist_id IS NOT NULL AND track_id IS NOT NULL GROUP BY playlist_id, track_id HAVING count(*) > 1)
    UNION SELECT 'primary_key', k.row_key FROM keyed k JOIN stored s USING (playlist_id, track_id)
    UNION SELECT 'unique:playlist_id+position', row_key FROM keyed
    WHERE (playlist_id, position) IN (SELECT (playlist_id, position) FROM numbered
          WHERE playlist_id IS NOT NULL AND position IS NOT NULL GROUP BY playlist_id, position HAVING count(*) > 1)
    UNION SELECT 'unique:playlist_id+position', k.row_key FROM keyed k JOIN stored s USING (playlist_id, position)
    UNION SELECT 'fk:playlist_id', row_key FROM keyed
    WHERE playlist_id IS NOT NULL AND playlist_id NOT IN (SELECT id FROM playlists WHERE id IS NOT NULL)
    UNION SELECT 'fk:track_id', row_key FROM keyed
    WHERE track_id IS NOT NULL AND track_id NOT IN (SELECT id FROM tracks WHERE id IS NOT NULL)
    UNION SELECT 'check:position', row_key FROM keyed WHERE position < 1
    UNION SELECT 'not_null:playlist_id', row_key FROM keyed WHERE playlist_id IS NULL
    UNION SELECT 'not_null:track_id', row_key FROM keyed WHERE track_id IS NULL
    UNION SELECT 'not_null:position', row_key FROM keyed WHERE position IS NULL
    UNION SELECT 'not_null:added_at', row_key FROM keyed WHERE added_at IS NULL
    UNION SELECT 'bounds:playlist_id', row_key FROM keyed WHERE abs(playlist_id) >= 10000000000
    UNION SELECT 'bounds:track_id', row_key FROM keyed WHERE abs(track_id) >= 10000000000
    UNION SELECT 'bounds:position', row_key FROM keyed WHERE abs(position) >= 10000000000
), aside AS (
    SELECT * FROM keyed WHERE row_key IN (SELECT row_key FROM violations)
)
SELECT 'playlist_tracks' AS table_name,
       CAST((SELECT count(*) FROM numbered) AS BIGINT) AS batch_rows,
       CAST((SELECT count(*) FROM stored) + (SELECT count(*) FROM keyed) - (SELECT count(*) FROM aside) AS BIGINT)
           AS stored_rows,
       CAST((SELECT count(*) FROM aside) AS BIGINT) AS set_aside_rows,
       CAST((SELECT count(*) FROM violations) AS BIGINT) AS violations
