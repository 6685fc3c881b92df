-- Text over its declared byte size and numbers over their declared digits.
SELECT DISTINCT table_name, rule, row_key FROM (
SELECT 'roles' AS table_name, 'bounds:name' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM roles WHERE strlen(name) > 50
UNION ALL
SELECT 'genres' AS table_name, 'bounds:name' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM genres WHERE strlen(name) > 50
UNION ALL
SELECT 'users' AS table_name, 'bounds:display_name' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM users WHERE strlen(display_name) > 100
UNION ALL
SELECT 'users' AS table_name, 'bounds:password_hash' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM users WHERE strlen(password_hash) > 255
UNION ALL
SELECT 'users' AS table_name, 'bounds:email' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM users WHERE strlen(email) > 255
UNION ALL
SELECT 'albums' AS table_name, 'bounds:title' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM albums WHERE strlen(title) > 255
UNION ALL
SELECT 'albums' AS table_name, 'bounds:cover_art_url' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM albums WHERE strlen(cover_art_url) > 255
UNION ALL
SELECT 'tracks' AS table_name, 'bounds:title' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM tracks WHERE strlen(title) > 255
UNION ALL
SELECT 'playlists' AS table_name, 'bounds:name' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM playlists WHERE strlen(name) > 150
UNION ALL
SELECT 'roles' AS table_name, 'bounds:id' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM roles WHERE id >= 10000000000 OR id <= -10000000000
UNION ALL
SELECT 'genres' AS table_name, 'bounds:id' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM genres WHERE id >= 10000000000 OR id <= -10000000000
UNION ALL
SELECT 'users' AS table_name, 'bounds:id' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM users WHERE id >= 10000000000 OR id <= -10000000000
UNION ALL
SELECT 'users' AS table_name, 'bounds:role_id' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM users WHERE role_id >= 10000000000 OR role_id <= -10000000000
UNION ALL
SELECT 'albums' AS table_name, 'bounds:id' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM albums WHERE id >= 10000000000 OR id <= -10000000000
UNION ALL
SELECT 'albums' AS table_name, 'bounds:user_id' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM albums WHERE user_id >= 10000000000 OR user_id <= -10000000000
UNION ALL
SELECT 'tracks' AS table_name, 'bounds:id' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM tracks WHERE id >= 10000000000 OR id <= -10000000000
UNION ALL
SELECT 'tracks' AS table_name, 'bounds:user_id' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM tracks WHERE user_id >= 10000000000 OR user_id <= -10000000000
UNION ALL
SELECT 'tracks' AS table_name, 'bounds:album_id' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM tracks WHERE album_id >= 10000000000 OR album_id <= -10000000000
UNION ALL
SELECT 'tracks' AS table_name, 'bounds:genre_id' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM tracks WHERE genre_id >= 10000000000 OR genre_id <= -10000000000
UNION ALL
SELECT 'tracks' AS table_name, 'bounds:duration_seconds' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM tracks WHERE duration_seconds >= 10000000000 OR duration_seconds <= -10000000000
UNION ALL
SELECT 'playlists' AS table_name, 'bounds:id' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM playlists WHERE id >= 10000000000 OR id <= -10000000000
UNION ALL
SELECT 'playlists' AS table_name, 'bounds:user_id' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM playlists WHERE user_id >= 10000000000 OR user_id <= -10000000000
UNION ALL
SELECT 'playlists' AS table_name, 'bounds:last_position' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM playlists WHERE last_position >= 10000000000 OR last_position <= -10000000000
UNION ALL
SELECT 'playlist_tracks' AS table_name, 'bounds:playlist_id' AS rule, coalesce(CAST(playlist_id AS VARCHAR), 'NULL') || ':' || coalesce(CAST(track_id AS VARCHAR), 'NULL') AS row_key FROM playlist_tracks WHERE playlist_id >= 10000000000 OR playlist_id <= -10000000000
UNION ALL
SELECT 'playlist_tracks' AS table_name, 'bounds:track_id' AS rule, coalesce(CAST(playlist_id AS VARCHAR), 'NULL') || ':' || coalesce(CAST(track_id AS VARCHAR), 'NULL') AS row_key FROM playlist_tracks WHERE track_id >= 10000000000 OR track_id <= -10000000000
UNION ALL
SELECT 'playlist_tracks' AS table_name, 'bounds:position' AS rule, coalesce(CAST(playlist_id AS VARCHAR), 'NULL') || ':' || coalesce(CAST(track_id AS VARCHAR), 'NULL') AS row_key FROM playlist_tracks WHERE position >= 10000000000 OR position <= -10000000000
UNION ALL
SELECT 'play_events' AS table_name, 'bounds:id' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM play_events WHERE id >= 10000000000 OR id <= -10000000000
UNION ALL
SELECT 'play_events' AS table_name, 'bounds:user_id' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM play_events WHERE user_id >= 10000000000 OR user_id <= -10000000000
UNION ALL
SELECT 'play_events' AS table_name, 'bounds:track_id' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM play_events WHERE track_id >= 10000000000 OR track_id <= -10000000000
UNION ALL
SELECT 'likes' AS table_name, 'bounds:user_id' AS rule, coalesce(CAST(user_id AS VARCHAR), 'NULL') || ':' || coalesce(CAST(track_id AS VARCHAR), 'NULL') AS row_key FROM likes WHERE user_id >= 10000000000 OR user_id <= -10000000000
UNION ALL
SELECT 'likes' AS table_name, 'bounds:track_id' AS rule, coalesce(CAST(user_id AS VARCHAR), 'NULL') || ':' || coalesce(CAST(track_id AS VARCHAR), 'NULL') AS row_key FROM likes WHERE track_id >= 10000000000 OR track_id <= -10000000000
UNION ALL
SELECT 'follows' AS table_name, 'bounds:follower_id' AS rule, coalesce(CAST(follower_id AS VARCHAR), 'NULL') || ':' || coalesce(CAST(followed_id AS VARCHAR), 'NULL') AS row_key FROM follows WHERE follower_id >= 10000000000 OR follower_id <= -10000000000
UNION ALL
SELECT 'follows' AS table_name, 'bounds:followed_id' AS rule, coalesce(CAST(follower_id AS VARCHAR), 'NULL') || ':' || coalesce(CAST(followed_id AS VARCHAR), 'NULL') AS row_key FROM follows WHERE followed_id >= 10000000000 OR followed_id <= -10000000000
UNION ALL
SELECT 'tracks' AS table_name, 'bounds:explicit_flag' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM tracks WHERE explicit_flag >= 10 OR explicit_flag <= -10
UNION ALL
SELECT 'playlists' AS table_name, 'bounds:is_private' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM playlists WHERE is_private >= 10 OR is_private <= -10
) v
