-- Rows failing the five value checks; a NULL value passes.
SELECT DISTINCT table_name, rule, row_key FROM (
SELECT 'tracks' AS table_name, 'check:duration_seconds' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM tracks WHERE duration_seconds <= 0
UNION ALL
SELECT 'tracks' AS table_name, 'check:explicit_flag' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM tracks WHERE explicit_flag NOT IN (0, 1)
UNION ALL
SELECT 'playlists' AS table_name, 'check:is_private' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM playlists WHERE is_private NOT IN (0, 1)
UNION ALL
SELECT 'playlist_tracks' AS table_name, 'check:position' AS rule, coalesce(CAST(playlist_id AS VARCHAR), 'NULL') || ':' || coalesce(CAST(track_id AS VARCHAR), 'NULL') AS row_key FROM playlist_tracks WHERE position < 1
UNION ALL
SELECT 'follows' AS table_name, 'check:self_follow' AS rule, coalesce(CAST(follower_id AS VARCHAR), 'NULL') || ':' || coalesce(CAST(followed_id AS VARCHAR), 'NULL') AS row_key FROM follows WHERE follower_id = followed_id
) v
