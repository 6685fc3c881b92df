-- Catalogue tracks with no play that carries an id.
SELECT t.id AS track_id,
       NULLIF(t.title, '') AS track_title,
       NULLIF(u.display_name, '') AS artist_name,
       NULLIF(g.name, '') AS genre_name
FROM tracks t
JOIN users u ON u.id = t.user_id
JOIN genres g ON g.id = t.genre_id
WHERE NOT EXISTS (SELECT 1 FROM play_events pe WHERE pe.track_id = t.id AND pe.id IS NOT NULL)
