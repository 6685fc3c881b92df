-- Every play with its calendar date.
SELECT id, user_id, track_id, played_at, created_at, updated_at, seq, CAST(played_at AS DATE) AS play_date
FROM play_events
