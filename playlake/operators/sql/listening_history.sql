-- Plays of user 11 from 2024-01-01 to 2024-07-01 (midnight), both ends included.
SELECT id, user_id, track_id, played_at, created_at, updated_at, seq
FROM play_events
WHERE user_id = 11
  AND played_at BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-07-01 00:00:00'
