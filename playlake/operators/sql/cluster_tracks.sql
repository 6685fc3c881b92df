-- Every track, as stored.
SELECT id, user_id, album_id, genre_id, title, duration_seconds, explicit_flag,
       created_at, updated_at, deleted_at
FROM tracks
