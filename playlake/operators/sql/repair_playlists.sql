-- Every track of a playlist once, numbered from 1 without gaps.
WITH firsts AS (
    SELECT * FROM playlist_tracks
    WHERE playlist_id IN (SELECT id FROM playlists) AND track_id IN (SELECT id FROM tracks)
    QUALIFY row_number() OVER (PARTITION BY playlist_id, track_id ORDER BY position NULLS LAST, seq) = 1
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY playlist_id ORDER BY position NULLS LAST, seq) AS number FROM firsts
)
SELECT playlist_id, track_id, number AS position, added_at, created_at,
       CASE WHEN position IS NOT DISTINCT FROM number THEN updated_at ELSE TIMESTAMP '2025-01-01' END AS updated_at, seq
FROM numbered
