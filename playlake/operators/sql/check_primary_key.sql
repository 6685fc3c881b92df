-- Primary key values held by more than one row.
SELECT DISTINCT table_name, rule, row_key FROM (
SELECT 'roles' AS table_name, 'primary_key' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM roles WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'genres' AS table_name, 'primary_key' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM genres WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'users' AS table_name, 'primary_key' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM users WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'albums' AS table_name, 'primary_key' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM albums WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'tracks' AS table_name, 'primary_key' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM tracks WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'playlists' AS table_name, 'primary_key' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM playlists WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'playlist_tracks' AS table_name, 'primary_key' AS rule, coalesce(CAST(playlist_id AS VARCHAR), 'NULL') || ':' || coalesce(CAST(track_id AS VARCHAR), 'NULL') AS row_key FROM playlist_tracks WHERE playlist_id IS NOT NULL AND track_id IS NOT NULL GROUP BY playlist_id, track_id HAVING count(*) > 1
UNION ALL
SELECT 'play_events' AS table_name, 'primary_key' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM play_events WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'likes' AS table_name, 'primary_key' AS rule, coalesce(CAST(user_id AS VARCHAR), 'NULL') || ':' || coalesce(CAST(track_id AS VARCHAR), 'NULL') AS row_key FROM likes WHERE user_id IS NOT NULL AND track_id IS NOT NULL GROUP BY user_id, track_id HAVING count(*) > 1
UNION ALL
SELECT 'follows' AS table_name, 'primary_key' AS rule, coalesce(CAST(follower_id AS VARCHAR), 'NULL') || ':' || coalesce(CAST(followed_id AS VARCHAR), 'NULL') AS row_key FROM follows WHERE follower_id IS NOT NULL AND followed_id IS NOT NULL GROUP BY follower_id, followed_id HAVING count(*) > 1
) v
