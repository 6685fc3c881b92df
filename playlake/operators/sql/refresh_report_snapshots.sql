-- Rows stored by a refresh of the listener and artist snapshots.
SELECT 'listener_summary' AS report, CAST(count(*) AS BIGINT) AS rows
FROM users u JOIN roles r ON r.id = u.role_id AND r.name = 'Listener'
UNION ALL
SELECT 'artist_performance', count(*)
FROM users u JOIN roles r ON r.id = u.role_id AND r.name = 'Artist'
