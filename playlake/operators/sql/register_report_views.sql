-- Rows a SQL read of each registered report returns.
SELECT 'track_play_stats' AS view_name, CAST(count(*) AS BIGINT) AS rows
FROM tracks t JOIN users u ON u.id = t.user_id JOIN genres g ON g.id = t.genre_id
UNION ALL
SELECT 'listener_summary', count(*) FROM users u JOIN roles r ON r.id = u.role_id AND r.name = 'Listener'
UNION ALL
SELECT 'favourite_artist', count(DISTINCT pe.user_id)
FROM play_events pe JOIN tracks t ON t.id = pe.track_id JOIN users a ON a.id = t.user_id
UNION ALL
SELECT 'artist_performance', count(*) FROM users u JOIN roles r ON r.id = u.role_id AND r.name = 'Artist'
