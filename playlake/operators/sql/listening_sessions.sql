-- Plays of one user at most 30 minutes apart form a session.
WITH counted AS (
  SELECT DISTINCT user_id, track_id, played_at, seq
  FROM play_events WHERE played_at <= TIMESTAMP '2025-01-01'
), marked AS (
  SELECT c.*, t.duration_seconds,
         CASE WHEN played_at <= lag(played_at) OVER (PARTITION BY c.user_id ORDER BY played_at, seq) + INTERVAL 30 MINUTE
              THEN 0 ELSE 1 END AS opens
  FROM counted c JOIN tracks t ON t.id = c.track_id
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY played_at, seq ROWS UNBOUNDED PRECEDING) AS session FROM marked
)
SELECT user_id, min(played_at) AS started_at, max(played_at) AS last_played_at, count(*) AS plays,
       count(DISTINCT track_id) AS unique_tracks, CAST(coalesce(sum(duration_seconds), 0) AS BIGINT) AS total_seconds
FROM numbered GROUP BY user_id, session
