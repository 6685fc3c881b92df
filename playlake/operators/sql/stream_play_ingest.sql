-- Plays accepted by ingest at 2025-01-01 00:00, ids continuing the highest stored id.
WITH fresh AS (
    SELECT DISTINCT id, user_id, track_id, played_at, created_at, updated_at, seq FROM play_events
), judged AS (
    SELECT f.*,
           CASE WHEN user_id IS NULL OR track_id IS NULL OR played_at IS NULL THEN 'not_null'
                WHEN user_id NOT IN (SELECT id FROM users) THEN 'fk:user_id'
                WHEN track_id NOT IN (SELECT id FROM tracks) THEN 'fk:track_id'
                WHEN played_at > TIMESTAMP '2025-01-01 00:00:00' THEN 'future_play'
           END AS rule
    FROM fresh f
), passing AS (
    SELECT * FROM judged WHERE rule IS NULL
), assigned AS (
    SELECT *, (SELECT coalesce(max(id), 0) FROM play_events) + row_number() OVER (ORDER BY seq) AS new_id
    FROM passing WHERE id IS NULL
), claims AS (
    SELECT id, seq FROM passing WHERE id IS NOT NULL
    UNION ALL SELECT new_id, seq FROM assigned
), firsts AS (
    SELECT id, min(seq) AS first_seq FROM claims GROUP BY id
)
SELECT p.id, p.user_id, p.track_id, p.played_at, TIMESTAMP '2025-01-01 00:00:00' AS created_at, TIMESTAMP '2025-01-01 00:00:00' AS updated_at, p.seq
FROM passing p JOIN firsts f ON f.id = p.id AND f.first_seq = p.seq
UNION ALL
SELECT CAST(new_id AS BIGINT), user_id, track_id, played_at, TIMESTAMP '2025-01-01 00:00:00', TIMESTAMP '2025-01-01 00:00:00', seq FROM assigned
