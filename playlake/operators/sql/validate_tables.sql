-- Every rule over the ten tables, with future plays after 2025-01-01 00:00.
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
UNION ALL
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
UNION ALL
SELECT 'tracks' AS table_name, 'check:duration_seconds' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM tracks WHERE duration_seconds <= 0
UNION ALL
SELECT 'tracks' AS table_name, 'check:explicit_flag' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM tracks WHERE explicit_flag NOT IN (0, 1)
UNION ALL
SELECT 'playlists' AS table_name, 'check:is_private' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM playlists WHERE is_private NOT IN (0, 1)
UNION ALL
SELECT 'playlist_tracks' AS table_name, 'check:position' AS rule, coalesce(CAST(playlist_id AS VARCHAR), 'NULL') || ':' || coalesce(CAST(track_id AS VARCHAR), 'NULL') AS row_key FROM playlist_tracks WHERE position < 1
UNION ALL
SELECT 'follows' AS table_name, 'check:self_follow' AS rule, coalesce(CAST(follower_id AS VARCHAR), 'NULL') || ':' || coalesce(CAST(followed_id AS VARCHAR), 'NULL') AS row_key FROM follows WHERE follower_id = followed_id
UNION ALL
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
UNION ALL
SELECT 'roles' AS table_name, 'unique:name' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM roles WHERE NULLIF(name, '') IS NOT NULL AND (NULLIF(name, '')) IN (SELECT (NULLIF(name, '')) FROM roles WHERE NULLIF(name, '') IS NOT NULL GROUP BY NULLIF(name, '') HAVING count(*) > 1)
UNION ALL
SELECT 'genres' AS table_name, 'unique:name' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM genres WHERE NULLIF(name, '') IS NOT NULL AND (NULLIF(name, '')) IN (SELECT (NULLIF(name, '')) FROM genres WHERE NULLIF(name, '') IS NOT NULL GROUP BY NULLIF(name, '') HAVING count(*) > 1)
UNION ALL
SELECT 'users' AS table_name, 'unique:email' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM users WHERE NULLIF(email, '') IS NOT NULL AND (NULLIF(email, '')) IN (SELECT (NULLIF(email, '')) FROM users WHERE NULLIF(email, '') IS NOT NULL GROUP BY NULLIF(email, '') HAVING count(*) > 1)
UNION ALL
SELECT 'playlists' AS table_name, 'unique:user_id+name' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM playlists WHERE user_id IS NOT NULL AND NULLIF(name, '') IS NOT NULL AND (user_id, NULLIF(name, '')) IN (SELECT (user_id, NULLIF(name, '')) FROM playlists WHERE user_id IS NOT NULL AND NULLIF(name, '') IS NOT NULL GROUP BY user_id, NULLIF(name, '') HAVING count(*) > 1)
UNION ALL
SELECT 'playlist_tracks' AS table_name, 'unique:playlist_id+position' AS rule, coalesce(CAST(playlist_id AS VARCHAR), 'NULL') || ':' || coalesce(CAST(track_id AS VARCHAR), 'NULL') AS row_key FROM playlist_tracks WHERE playlist_id IS NOT NULL AND position IS NOT NULL AND (playlist_id, position) IN (SELECT (playlist_id, position) FROM playlist_tracks WHERE playlist_id IS NOT NULL AND position IS NOT NULL GROUP BY playlist_id, position HAVING count(*) > 1)
UNION ALL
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
UNION ALL
SELECT 'play_events' AS table_name, 'future_play' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key FROM play_events WHERE played_at > TIMESTAMP '2025-01-01 00:00:00'
) v
