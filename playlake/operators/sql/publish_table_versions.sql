-- Row counts of the eight tables as given (version 1) and after the purge of the
-- users flagged with deleted_at, with everything that cascades from them (version 2).
WITH du AS (SELECT id FROM users WHERE deleted_at IS NOT NULL),
ra AS (SELECT id FROM albums WHERE user_id IN (SELECT id FROM du)),
rt AS (SELECT id FROM tracks WHERE user_id IN (SELECT id FROM du)),
rp AS (SELECT id FROM playlists WHERE user_id IN (SELECT id FROM du)),
given AS (
    SELECT 'users' AS table_name, count(*) AS n FROM users
    UNION ALL SELECT 'albums', count(*) FROM albums
    UNION ALL SELECT 'tracks', count(*) FROM tracks
    UNION ALL SELECT 'playlists', count(*) FROM playlists
    UNION ALL SELECT 'playlist_tracks', count(*) FROM playlist_tracks
    UNION ALL SELECT 'play_events', count(*) FROM play_events
    UNION ALL SELECT 'likes', count(*) FROM likes
    UNION ALL SELECT 'follows', count(*) FROM follows
), removed AS (
    SELECT 'users' AS table_name, count(*) AS n FROM users WHERE id IN (SELECT id FROM du)
    UNION ALL SELECT 'albums', count(*) FROM albums WHERE id IN (SELECT id FROM ra)
    UNION ALL SELECT 'tracks', count(*) FROM tracks WHERE id IN (SELECT id FROM rt)
    UNION ALL SELECT 'playlists', count(*) FROM playlists WHERE id IN (SELECT id FROM rp)
    UNION ALL SELECT 'playlist_tracks', count(*) FROM playlist_tracks
      WHERE playlist_id IN (SELECT id FROM rp) OR track_id IN (SELECT id FROM rt)
    UNION ALL SELECT 'play_events', count(*) FROM play_events
      WHERE user_id IN (SELECT id FROM du) OR track_id IN (SELECT id FROM rt)
    UNION ALL SELECT 'likes', count(*) FROM likes
      WHERE user_id IN (SELECT id FROM du) OR track_id IN (SELECT id FROM rt)
    UNION ALL SELECT 'follows', count(*) FROM follows
      WHERE follower_id IN (SELECT id FROM du) OR followed_id IN (SELECT id FROM du)
)
SELECT table_name, CAST(1 AS INTEGER) AS version, CAST(n AS BIGINT) AS rows FROM given
UNION ALL
SELECT g.table_name, CAST(2 AS INTEGER), CAST(g.n - r.n AS BIGINT)
FROM given g JOIN removed r ON r.table_name = g.table_name
