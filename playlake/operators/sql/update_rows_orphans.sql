-- UPDATE users SET id = id + 1000000 WHERE deleted_at IS NOT NULL: the child rows
-- left referencing a user id that the update makes disappear, by their own key.
WITH hit AS (
    SELECT id FROM users WHERE deleted_at IS NOT NULL
), new_ids AS (
    SELECT id FROM users WHERE deleted_at IS NULL AND id IS NOT NULL
    UNION
    SELECT id + 1000000 FROM hit WHERE id IS NOT NULL
), gone AS (
    SELECT DISTINCT id FROM hit WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM new_ids)
)
SELECT 'albums' AS table_name, 'orphan:user_id' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS row_key
FROM albums WHERE user_id IN (SELECT id FROM gone)
UNION
SELECT 'tracks', 'orphan:user_id', coalesce(CAST(id AS VARCHAR), 'NULL')
FROM tracks WHERE user_id IN (SELECT id FROM gone)
UNION
SELECT 'playlists', 'orphan:user_id', coalesce(CAST(id AS VARCHAR), 'NULL')
FROM playlists WHERE user_id IN (SELECT id FROM gone)
UNION
SELECT 'play_events', 'orphan:user_id', coalesce(CAST(id AS VARCHAR), 'NULL')
FROM play_events WHERE user_id IN (SELECT id FROM gone)
UNION
SELECT 'likes', 'orphan:user_id',
       coalesce(CAST(user_id AS VARCHAR), 'NULL') || ':' || coalesce(CAST(track_id AS VARCHAR), 'NULL')
FROM likes WHERE user_id IN (SELECT id FROM gone)
UNION
SELECT 'follows', 'orphan:follower_id',
       coalesce(CAST(follower_id AS VARCHAR), 'NULL') || ':' || coalesce(CAST(followed_id AS VARCHAR), 'NULL')
FROM follows WHERE follower_id IN (SELECT id FROM gone)
UNION
SELECT 'follows', 'orphan:followed_id',
       coalesce(CAST(follower_id AS VARCHAR), 'NULL') || ':' || coalesce(CAST(followed_id AS VARCHAR), 'NULL')
FROM follows WHERE followed_id IN (SELECT id FROM gone)
