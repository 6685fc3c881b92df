-- Genres still used by tracks, with the number of tracks using each.
SELECT genre_id AS key, 'tracks' AS child_table, CAST(count(*) AS BIGINT) AS child_rows
FROM tracks WHERE genre_id IN (SELECT id FROM genres)
GROUP BY genre_id
