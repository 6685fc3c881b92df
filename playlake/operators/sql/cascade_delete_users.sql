-- Rows removed and detached per table when the users flagged with deleted_at are deleted.
WITH du AS (SELECT id FROM users WHERE deleted_at IS NOT NULL),
ra AS (SELECT id FROM albums WHERE user_id IN (SELECT id FROM du)),
rt AS (SELECT id FROM tracks WHERE user_id IN (SELECT id FROM du)),
rp AS (SELECT id FROM playlists WHERE user_id IN (SELECT id FROM du))
SELECT 'users' AS table_name, CAST(count(*) AS BIGINT) AS removed, CAST(0 AS BIGINT) AS detached
  FROM users WHERE id IN (SELECT id FROM du)
UNION ALL SELECT 'albums', count(*), 0 FROM albums WHERE id IN (SELECT id FROM ra)
UNION ALL SELECT 'tracks', count(*) FILTER (WHERE id IN (SELECT id FROM rt)),
                 count(*) FILTER (WHERE id NOT IN (SELECT id FROM rt) AND album_id IN (SELECT id FROM ra))
  FROM tracks
UNION ALL SELECT 'playlists', count(*), 0 FROM playlists WHERE id IN (SELECT id FROM rp)
UNION ALL SELECT 'playlist_tracks', count(*), 0 FROM playlist_tracks
  WHERE playlist_id IN (SELECT id FROM rp) OR track_id IN (SELECT id FROM rt)
UNION ALL SELECT 'play_events', count(*), 0 FROM play_events
  WHERE user_id IN (SELECT id FROM du) OR track_id IN (SELECT id FROM rt)
UNION ALL SELECT 'likes', count(*), 0 FROM likes
  WHERE user_id IN (SELECT id FROM du) OR track_id IN (SELECT id FROM rt)
UNION ALL SELECT 'follows', count(*), 0 FROM follows
  WHERE follower_id IN (SELECT id FROM du) OR followed_id IN (SELECT id FROM du)
