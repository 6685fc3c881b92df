-- Status and error code per listening-stats request, first failing check wins.
WITH subject AS (
    SELECT u.id AS uid, r.name AS role_name FROM users u JOIN roles r ON r.id = u.role_id
), coded AS (
    SELECT q.request_id, q.user_id, q.start_at, q.end_at, s.role_name,
           CASE WHEN q.start_at IS NULL OR q.end_at IS NULL THEN -20009
                WHEN q.user_id IS NULL OR q.user_id <= 0 THEN -20001
                WHEN q.user_id > (SELECT count(*) FROM users) THEN -20002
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
)
SELECT request_id, status, error_code FROM checked
