-- Totals of user 11 from 2024-01-01 to 2025-01-01 (midnight), both ends included.
SELECT CAST(count(*) AS BIGINT) AS total_plays,
       CAST(count(DISTINCT pe.track_id) AS BIGINT) AS unique_tracks,
       CAST(coalesce(sum(t.duration_seconds), 0) AS BIGINT) AS total_seconds,
       CAST(round(coalesce(sum(t.duration_seconds), 0) / 60.0, 2) AS DOUBLE) AS total_minutes
FROM play_events pe JOIN tracks t ON t.id = pe.track_id
WHERE pe.user_id = 11
  AND pe.played_at BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2025-01-01 00:00:00'
