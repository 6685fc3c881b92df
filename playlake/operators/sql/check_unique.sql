-- Rows sharing a unique value with another row, by their own key.
SELECT DISTINCT table_name, rule, row_key FROM (
SELECT 'roles' AS table_name, 'unique:name' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM roles WHERE NULLIF(name, '') IS NOT NULL AND (NULLIF(name, '')) IN (SELECT (NULLIF(name, '')) FROM roles WHERE NULLIF(name, '') IS NOT NULL GROUP BY NULLIF(name, '') HAVING count(*) > 1)
UNION ALL
SELECT 'genres' AS table_name, 'unique:name' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM genres WHERE NULLIF(name, '') IS NOT NULL AND (NULLIF(name, '')) IN (SELECT (NULLIF(name, '')) FROM genres WHERE NULLIF(name, '') IS NOT NULL GROUP BY NULLIF(name, '') HAVING count(*) > 1)
UNION ALL
SELECT 'users' AS table_name, 'unique:email' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM users WHERE NULLIF(email, '') IS NOT NULL AND (NULLIF(email, '')) IN (SELECT (NULLIF(email, '')) FROM users WHERE NULLIF(email, '') IS NOT NULL GROUP BY NULLIF(email, '') HAVING count(*) > 1)
UNION ALL
SELECT 'playlists' AS table_name, 'unique:user_id+name' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM playlists WHERE user_id IS NOT NULL AND NULLIF(name, '') IS NOT NULL AND (user_id, NULLIF(name, '')) IN (SELECT (user_id, NULLIF(name, '')) FROM playlists WHERE user_id IS NOT NULL AND NULLIF(name, '') IS NOT NULL GROUP BY user_id, NULLIF(name, '') HAVING count(*) > 1)
UNION ALL
SELECT 'playlist_tracks' AS table_name, 'unique:playlist_id+position' AS rule, coalesce(CAST(playlist_id AS VARCHAR), 'NULL') || ':' || coalesce(CAST(track_id AS VARCHAR), 'NULL') AS row_key FROM playlist_tracks WHERE playlist_id IS NOT NULL AND position IS NOT NULL AND (playlist_id, position) IN (SELECT (playlist_id, position) FROM playlist_tracks WHERE playlist_id IS NOT NULL AND position IS NOT NULL GROUP BY playlist_id, position HAVING count(*) > 1)
) v
