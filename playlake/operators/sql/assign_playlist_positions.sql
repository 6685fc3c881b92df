-- Entries without a position numbered from their playlist's stored counter, in ascending seq.
SELECT pt.playlist_id, pt.track_id,
       CAST(CASE WHEN pt.position IS NULL AND pl.id IS NOT NULL
                 THEN pl.last_position + row_number() OVER (
                      PARTITION BY pt.playlist_id, pt.position IS NULL ORDER BY pt.seq)
                 ELSE pt.position END AS BIGINT) AS position,
       pt.added_at, pt.created_at, pt.updated_at, pt.seq
FROM playlist_tracks pt LEFT JOIN playlists pl ON pl.id = pt.playlist_id
