WITH played AS (
  SELECT DISTINCT p.seq, p.user_id, t.id AS track, t.user_id AS artist, t.genre_id AS genre
  FROM play_events p JOIN tracks t ON t.id = p.track_id
  WHERE year(p.played_at) = 2024 AND p.user_id IN (
    SELECT u.id FROM users u JOIN roles r ON r.id = u.role_id WHERE r.name IN ('Listener', 'Artist'))
), counted AS (
  SELECT user_id, 'track' AS kind, track AS item_id, count(*) AS plays FROM played GROUP BY ALL
  UNION ALL SELECT user_id, 'artist', artist, count(*) FROM played GROUP BY ALL
  UNION ALL SELECT user_id, 'genre', genre, count(*) FROM played GROUP BY ALL
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id, kind ORDER BY plays DESC, item_id) AS INT) AS rank
  FROM counted
  QUALIFY rank <= 5
)
SELECT user_id, kind, rank, item_id,
       nullif(CASE kind WHEN 'track' THEN (SELECT title FROM tracks WHERE id = item_id)
                        WHEN 'artist' THEN (SELECT display_name FROM users WHERE id = item_id)
                        ELSE (SELECT name FROM genres WHERE id = item_id) END, '') AS item_name,
       plays
FROM ranked
