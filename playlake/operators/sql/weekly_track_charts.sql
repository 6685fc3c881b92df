WITH counted AS (
  SELECT CAST(date_trunc('week', played_at) AS DATE) AS week_start, track_id,
         count(DISTINCT seq) AS plays, count(DISTINCT user_id) AS listeners
  FROM play_events
  WHERE played_at <= TIMESTAMP '2025-01-01' AND track_id IN (SELECT id FROM tracks)
  GROUP BY ALL
), chart AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, listeners DESC, track_id) AS INT) AS rank
  FROM counted
  QUALIFY rank <= 100
)
SELECT c.week_start, c.rank, c.track_id, c.plays, c.listeners, p.rank AS previous_rank
FROM chart c LEFT JOIN chart p ON p.track_id = c.track_id AND p.week_start = c.week_start - 7
