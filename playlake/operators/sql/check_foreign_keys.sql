-- References with no parent row, over the fourteen edges.
SELECT DISTINCT table_name, rule, row_key FROM (
SELECT 'users' AS table_name, 'fk:role_id' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM users WHERE role_id IS NOT NULL AND role_id NOT IN (SELECT id FROM roles WHERE id IS NOT NULL)
UNION ALL
SELECT 'albums' AS table_name, 'fk:user_id' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM albums WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
UNION ALL
SELECT 'tracks' AS table_name, 'fk:user_id' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM tracks WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
UNION ALL
SELECT 'tracks' AS table_name, 'fk:album_id' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM tracks WHERE album_id IS NOT NULL AND album_id NOT IN (SELECT id FROM albums WHERE id IS NOT NULL)
UNION ALL
SELECT 'tracks' AS table_name, 'fk:genre_id' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM tracks WHERE genre_id IS NOT NULL AND genre_id NOT IN (SELECT id FROM genres WHERE id IS NOT NULL)
UNION ALL
SELECT 'playlists' AS table_name, 'fk:user_id' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM playlists WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
UNION ALL
SELECT 'playlist_tracks' AS table_name, 'fk:playlist_id' AS rule, coalesce(CAST(playlist_id AS VARCHAR), 'NULL') || ':' || coalesce(CAST(track_id AS VARCHAR), 'NULL') AS row_key FROM playlist_tracks WHERE playlist_id IS NOT NULL AND playlist_id NOT IN (SELECT id FROM playlists WHERE id IS NOT NULL)
UNION ALL
SELECT 'playlist_tracks' AS table_name, 'fk:track_id' AS rule, coalesce(CAST(playlist_id AS VARCHAR), 'NULL') || ':' || coalesce(CAST(track_id AS VARCHAR), 'NULL') AS row_key FROM playlist_tracks WHERE track_id IS NOT NULL AND track_id NOT IN (SELECT id FROM tracks WHERE id IS NOT NULL)
UNION ALL
SELECT 'play_events' AS table_name, 'fk:user_id' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM play_events WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
UNION ALL
SELECT 'play_events' AS table_name, 'fk:track_id' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM play_events WHERE track_id IS NOT NULL AND track_id NOT IN (SELECT id FROM tracks WHERE id IS NOT NULL)
UNION ALL
SELECT 'likes' AS table_name, 'fk:user_id' AS rule, coalesce(CAST(user_id AS VARCHAR), 'NULL') || ':' || coalesce(CAST(track_id AS VARCHAR), 'NULL') AS row_key FROM likes WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
UNION ALL
SELECT 'likes' AS table_name, 'fk:track_id' AS rule, coalesce(CAST(user_id AS VARCHAR), 'NULL') || ':' || coalesce(CAST(track_id AS VARCHAR), 'NULL') AS row_key FROM likes WHERE track_id IS NOT NULL AND track_id NOT IN (SELECT id FROM tracks WHERE id IS NOT NULL)
UNION ALL
SELECT 'follows' AS table_name, 'fk:follower_id' AS rule, coalesce(CAST(follower_id AS VARCHAR), 'NULL') || ':' || coalesce(CAST(followed_id AS VARCHAR), 'NULL') AS row_key FROM follows WHERE follower_id IS NOT NULL AND follower_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
UNION ALL
SELECT 'follows' AS table_name, 'fk:followed_id' AS rule, coalesce(CAST(follower_id AS VARCHAR), 'NULL') || ':' || coalesce(CAST(followed_id AS VARCHAR), 'NULL') AS row_key FROM follows WHERE followed_id IS NOT NULL AND followed_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
) v
