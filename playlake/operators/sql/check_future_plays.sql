-- Plays dated after 2025-01-01 00:00, one row per seq.
SELECT DISTINCT seq, id, played_at, CAST(-20010 AS INTEGER) AS error_code
FROM play_events WHERE played_at > TIMESTAMP '2025-01-01 00:00:00'
