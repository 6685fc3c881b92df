-- Rows removed per table when tracks shorter than 60 seconds are deleted.
WITH gone AS (SELECT id FROM tracks WHERE duration_seconds < 60)
SELECT 'tracks' AS table_name, CAST(count(*) AS BIGINT) AS removed FROM tracks WHERE id IN (SELECT id FROM gone)
UNION ALL SELECT 'playlist_tracks', count(*) FROM playlist_tracks WHERE track_id IN (SELECT id FROM gone)
UNION ALL SELECT 'play_events', count(*) FROM play_events WHERE track_id IN (SELECT id FROM gone)
UNION ALL SELECT 'likes', count(*) FROM likes WHERE track_id IN (SELECT id FROM gone)
