-- A pool of 100,000,000 cents a month, shared by plays; largest remainders get the cents left.
WITH counted AS (
  SELECT CAST(date_trunc('month', p.created_at) AS DATE) AS month, t.user_id AS artist_id, count(DISTINCT p.seq) AS plays
  FROM play_events p JOIN tracks t ON t.id = p.track_id
  WHERE p.played_at <= TIMESTAMP '2025-01-01' GROUP BY ALL
), owed AS (
  SELECT *, CAST(100000000 AS HUGEINT) * plays AS part, CAST(sum(plays) OVER (PARTITION BY month) AS HUGEINT) AS total FROM counted
), rounded AS (
  SELECT *, part // total AS cents, row_number() OVER (PARTITION BY month ORDER BY part % total DESC, artist_id) AS place FROM owed
)
SELECT month, artist_id, plays,
       CAST(cents + CASE WHEN place <= 100000000 - sum(cents) OVER (PARTITION BY month) THEN 1 ELSE 0 END AS BIGINT) AS amount
FROM rounded
