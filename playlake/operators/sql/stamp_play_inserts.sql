-- Plays with both audit columns set to the insert time 2025-01-01 00:00.
SELECT id, user_id, track_id, played_at, TIMESTAMP '2025-01-01 00:00:00' AS created_at, TIMESTAMP '2025-01-01 00:00:00' AS updated_at, seq FROM play_events
