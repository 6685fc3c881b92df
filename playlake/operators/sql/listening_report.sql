-- Printable listening-stats text for requests that passed the checks.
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
), totals AS (
    SELECT c.request_id, count(*) AS plays, count(DISTINCT pe.track_id) AS tracks_n,
           sum(t.duration_seconds) AS secs
    FROM checked c
    JOIN play_events pe ON pe.user_id = c.user_id AND pe.played_at BETWEEN c.start_at AND c.end_at
    JOIN tracks t ON t.id = pe.track_id
    WHERE c.status = 'ok'
    GROUP BY c.request_id
), shown AS (
    SELECT c.*, coalesce(x.plays, 0) AS plays, coalesce(x.tracks_n, 0) AS tracks_n, coalesce(x.secs, 0) AS secs,
           CAST(CAST(round(coalesce(x.secs, 0) / 60.0, 2) AS DECIMAL(38, 2)) AS VARCHAR) AS minutes_text
    FROM checked c LEFT JOIN totals x ON x.request_id = c.request_id
    WHERE c.status IN ('ok', 'no_data')
)
SELECT request_id,
       CASE WHEN status = 'ok' THEN
           '===== Listening stats =====' || chr(10) ||
           'User ID        : ' || CAST(user_id AS VARCHAR) || chr(10) ||
           'From           : ' || strftime(start_at, '%Y-%m-%d') || chr(10) ||
           'To             : ' || strftime(end_at, '%Y-%m-%d') || chr(10) ||
           'Total plays    : ' || CAST(plays AS VARCHAR) || chr(10) ||
           'Unique tracks  : ' || CAST(tracks_n AS VARCHAR) || chr(10) ||
           'Total seconds  : ' || CAST(CAST(secs AS BIGINT) AS VARCHAR) || chr(10) ||
           'Total minutes  : ' || regexp_replace(regexp_replace(minutes_text, '\.?0+$', ''), '^(-?)0\.', '\1.')
       ELSE 'No listening data found for user ' || coalesce(CAST(user_id AS VARCHAR), '') || ' in this period.'
       END AS report
FROM shown
