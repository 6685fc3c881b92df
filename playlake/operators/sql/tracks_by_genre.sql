-- Tracks of genre 3 with explicit flag 1.
SELECT id, user_id, album_id, genre_id, title, duration_seconds, explicit_flag,
       created_at, updated_at, deleted_at
FROM tracks
WHERE genre_id = 3 AND explicit_flag = 1
