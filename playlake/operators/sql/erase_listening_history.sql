WITH judged AS (
  SELECT CAST(played_at AS DATE) AS play_date, EXISTS (
    SELECT 1 FROM stats_requests r
    WHERE r.user_id = p.user_id AND p.played_at BETWEEN r.start_at AND r.end_at) AS erased
  FROM play_events p
)
SELECT play_date, count(*) FILTER (erased) AS removed, count(*) FILTER (NOT erased) AS kept
FROM judged
GROUP BY play_date
HAVING count(*) FILTER (erased) > 0
