-- As the batch totals, without the user-count check.
WITH subject AS (
    SELECT u.id AS uid, r.name AS role_name FROM users u JOIN roles r ON r.id = u.role_id
), coded AS (
    SELECT q.request_id, q.user_id, q.start_at, q.end_at, s.role_name,
           CASE WHEN q.start_at IS NULL OR q.end_at IS NULL THEN -20009
                WHEN q.user_id IS NULL OR q.user_id <= 0 THEN -20001
                WHEN s.role_name IS NULL THEN NULL
                WHEN s.role_name NOT IN ('Listener', 'Artist') THEN -20013
                WHEN q.start_at > q.end_at THEN -20012
           END AS code
    FROM stats_requests q LEFT JOIN subject s ON s.uid = q.user_id
), checked AS (
    SELECT request_id, user_id, start_at, end_at,
           CASE WHEN code IS NOT NULL THEN 'error' WHEN role_name IS NULL THEN 'no_data' ELSE 'ok' END AS status,
           CAST(code AS INTEGER) AS error_code
    FROM coded
), totals AS (
    SELECT c.request_id, count(*) AS plays, count(DISTINCT pe.track_id) AS tracks_n,
           sum(t.duration_seconds) AS secs
    FROM checked c
    JOIN play_events pe ON pe.user_id = c.user_id AND pe.played_at BETWEEN c.start_at AND c.end_at
    JOIN tracks t ON t.id = pe.track_id
    WHERE c.status = 'ok'
    GROUP BY c.request_id
)
SELECT c.request_id, c.status, c.error_code,
       CASE WHEN c.status = 'ok' THEN CAST(coalesce(x.plays, 0) AS BIGINT) END AS total_plays,
       CASE WHEN c.status = 'ok' THEN CAST(coalesce(x.tracks_n, 0) AS BIGINT) END AS unique_tracks,
       CASE WHEN c.status = 'ok' THEN CAST(coalesce(x.secs, 0) AS BIGINT) END AS total_seconds,
       CASE WHEN c.status = 'ok' THEN CAST(round(coalesce(x.secs, 0) / 60.0, 2) AS DOUBLE) END AS total_minutes
FROM checked c LEFT JOIN totals x ON x.request_id = c.request_id
