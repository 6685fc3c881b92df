-- Required values left empty (an empty text counts as empty).
SELECT DISTINCT table_name, rule, row_key FROM (
SELECT 'roles' AS table_name, 'not_null:id' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM roles WHERE id IS NULL
UNION ALL
SELECT 'roles' AS table_name, 'not_null:name' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM roles WHERE NULLIF(name, '') IS NULL
UNION ALL
SELECT 'roles' AS table_name, 'not_null:created_at' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM roles WHERE created_at IS NULL
UNION ALL
SELECT 'roles' AS table_name, 'not_null:updated_at' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM roles WHERE updated_at IS NULL
UNION ALL
SELECT 'genres' AS table_name, 'not_null:id' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM genres WHERE id IS NULL
UNION ALL
SELECT 'genres' AS table_name, 'not_null:name' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM genres WHERE NULLIF(name, '') IS NULL
UNION ALL
SELECT 'genres' AS table_name, 'not_null:created_at' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM genres WHERE created_at IS NULL
UNION ALL
SELECT 'genres' AS table_name, 'not_null:updated_at' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM genres WHERE updated_at IS NULL
UNION ALL
SELECT 'users' AS table_name, 'not_null:id' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM users WHERE id IS NULL
UNION ALL
SELECT 'users' AS table_name, 'not_null:role_id' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM users WHERE role_id IS NULL
UNION ALL
SELECT 'users' AS table_name, 'not_null:password_hash' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM users WHERE NULLIF(password_hash, '') IS NULL
UNION ALL
SELECT 'users' AS table_name, 'not_null:email' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM users WHERE NULLIF(email, '') IS NULL
UNION ALL
SELECT 'users' AS table_name, 'not_null:created_at' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM users WHERE created_at IS NULL
UNION ALL
SELECT 'users' AS table_name, 'not_null:updated_at' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM users WHERE updated_at IS NULL
UNION ALL
SELECT 'albums' AS table_name, 'not_null:id' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM albums WHERE id IS NULL
UNION ALL
SELECT 'albums' AS table_name, 'not_null:user_id' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM albums WHERE user_id IS NULL
UNION ALL
SELECT 'albums' AS table_name, 'not_null:title' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM albums WHERE NULLIF(title, '') IS NULL
UNION ALL
SELECT 'albums' AS table_name, 'not_null:release_date' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM albums WHERE release_date IS NULL
UNION ALL
SELECT 'albums' AS table_name, 'not_null:created_at' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM albums WHERE created_at IS NULL
UNION ALL
SELECT 'albums' AS table_name, 'not_null:updated_at' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM albums WHERE updated_at IS NULL
UNION ALL
SELECT 'tracks' AS table_name, 'not_null:id' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM tracks WHERE id IS NULL
UNION ALL
SELECT 'tracks' AS table_name, 'not_null:user_id' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM tracks WHERE user_id IS NULL
UNION ALL
SELECT 'tracks' AS table_name, 'not_null:genre_id' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM tracks WHERE genre_id IS NULL
UNION ALL
SELECT 'tracks' AS table_name, 'not_null:title' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM tracks WHERE NULLIF(title, '') IS NULL
UNION ALL
SELECT 'tracks' AS table_name, 'not_null:duration_seconds' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM tracks WHERE duration_seconds IS NULL
UNION ALL
SELECT 'tracks' AS table_name, 'not_null:explicit_flag' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM tracks WHERE explicit_flag IS NULL
UNION ALL
SELECT 'tracks' AS table_name, 'not_null:created_at' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM tracks WHERE created_at IS NULL
UNION ALL
SELECT 'tracks' AS table_name, 'not_null:updated_at' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM tracks WHERE updated_at IS NULL
UNION ALL
SELECT 'playlists' AS table_name, 'not_null:id' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM playlists WHERE id IS NULL
UNION ALL
SELECT 'playlists' AS table_name, 'not_null:user_id' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM playlists WHERE user_id IS NULL
UNION ALL
SELECT 'playlists' AS table_name, 'not_null:name' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM playlists WHERE NULLIF(name, '') IS NULL
UNION ALL
SELECT 'playlists' AS table_name, 'not_null:is_private' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM playlists WHERE is_private IS NULL
UNION ALL
SELECT 'playlists' AS table_name, 'not_null:last_position' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM playlists WHERE last_position IS NULL
UNION ALL
SELECT 'playlists' AS table_name, 'not_null:created_at' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM playlists WHERE created_at IS NULL
UNION ALL
SELECT 'playlists' AS table_name, 'not_null:updated_at' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM playlists WHERE updated_at IS NULL
UNION ALL
SELECT 'playlist_tracks' AS table_name, 'not_null:playlist_id' AS rule, coalesce(CAST(playlist_id AS VARCHAR), 'NULL') || ':' || coalesce(CAST(track_id AS VARCHAR), 'NULL') AS row_key FROM playlist_tracks WHERE playlist_id IS NULL
UNION ALL
SELECT 'playlist_tracks' AS table_name, 'not_null:track_id' AS rule, coalesce(CAST(playlist_id AS VARCHAR), 'NULL') || ':' || coalesce(CAST(track_id AS VARCHAR), 'NULL') AS row_key FROM playlist_tracks WHERE track_id IS NULL
UNION ALL
SELECT 'playlist_tracks' AS table_name, 'not_null:position' AS rule, coalesce(CAST(playlist_id AS VARCHAR), 'NULL') || ':' || coalesce(CAST(track_id AS VARCHAR), 'NULL') AS row_key FROM playlist_tracks WHERE position IS NULL
UNION ALL
SELECT 'playlist_tracks' AS table_name, 'not_null:added_at' AS rule, coalesce(CAST(playlist_id AS VARCHAR), 'NULL') || ':' || coalesce(CAST(track_id AS VARCHAR), 'NULL') AS row_key FROM playlist_tracks WHERE added_at IS NULL
UNION ALL
SELECT 'playlist_tracks' AS table_name, 'not_null:created_at' AS rule, coalesce(CAST(playlist_id AS VARCHAR), 'NULL') || ':' || coalesce(CAST(track_id AS VARCHAR), 'NULL') AS row_key FROM playlist_tracks WHERE created_at IS NULL
UNION ALL
SELECT 'playlist_tracks' AS table_name, 'not_null:updated_at' AS rule, coalesce(CAST(playlist_id AS VARCHAR), 'NULL') || ':' || coalesce(CAST(track_id AS VARCHAR), 'NULL') AS row_key FROM playlist_tracks WHERE updated_at IS NULL
UNION ALL
SELECT 'play_events' AS table_name, 'not_null:id' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM play_events WHERE id IS NULL
UNION ALL
SELECT 'play_events' AS table_name, 'not_null:user_id' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM play_events WHERE user_id IS NULL
UNION ALL
SELECT 'play_events' AS table_name, 'not_null:track_id' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM play_events WHERE track_id IS NULL
UNION ALL
SELECT 'play_events' AS table_name, 'not_null:played_at' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM play_events WHERE played_at IS NULL
UNION ALL
SELECT 'play_events' AS table_name, 'not_null:created_at' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM play_events WHERE created_at IS NULL
UNION ALL
SELECT 'play_events' AS table_name, 'not_null:updated_at' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM play_events WHERE updated_at IS NULL
UNION ALL
SELECT 'likes' AS table_name, 'not_null:user_id' AS rule, coalesce(CAST(user_id AS VARCHAR), 'NULL') || ':' || coalesce(CAST(track_id AS VARCHAR), 'NULL') AS row_key FROM likes WHERE user_id IS NULL
UNION ALL
SELECT 'likes' AS table_name, 'not_null:track_id' AS rule, coalesce(CAST(user_id AS VARCHAR), 'NULL') || ':' || coalesce(CAST(track_id AS VARCHAR), 'NULL') AS row_key FROM likes WHERE track_id IS NULL
UNION ALL
SELECT 'likes' AS table_name, 'not_null:liked_at' AS rule, coalesce(CAST(user_id AS VARCHAR), 'NULL') || ':' || coalesce(CAST(track_id AS VARCHAR), 'NULL') AS row_key FROM likes WHERE liked_at IS NULL
UNION ALL
SELECT 'follows' AS table_name, 'not_null:follower_id' AS rule, coalesce(CAST(follower_id AS VARCHAR), 'NULL') || ':' || coalesce(CAST(followed_id AS VARCHAR), 'NULL') AS row_key FROM follows WHERE follower_id IS NULL
UNION ALL
SELECT 'follows' AS table_name, 'not_null:followed_id' AS rule, coalesce(CAST(follower_id AS VARCHAR), 'NULL') || ':' || coalesce(CAST(followed_id AS VARCHAR), 'NULL') AS row_key FROM follows WHERE followed_id IS NULL
UNION ALL
SELECT 'follows' AS table_name, 'not_null:created_at' AS rule, coalesce(CAST(follower_id AS VARCHAR), 'NULL') || ':' || coalesce(CAST(followed_id AS VARCHAR), 'NULL') AS row_key FROM follows WHERE created_at IS NULL
) v
