WITH numbered AS (
  SELECT * FROM play_events WHERE id IS NOT NULL
  UNION ALL
  SELECT * REPLACE (row_number() OVER (ORDER BY seq) AS id) FROM play_events WHERE id IS NULL
)
SELECT id, user_id, track_id, played_at,
       TIMESTAMP '2025-01-01' AS created_at, TIMESTAMP '2025-01-01' AS updated_at, seq
FROM (SELECT *, count(*) OVER (PARTITION BY id) AS sharing FROM numbered)
WHERE sharing = 1 AND played_at <= TIMESTAMP '2025-01-01'
  AND user_id IN (SELECT id FROM users) AND track_id IN (SELECT id FROM tracks)
  AND greatest(abs(id), abs(user_id), abs(track_id)) < 10000000000
