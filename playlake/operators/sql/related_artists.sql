-- The ten artists who share the largest part of each artist's audience.
WITH audience AS (
    SELECT DISTINCT p.user_id, t.user_id AS artist_id
    FROM play_events p JOIN tracks t ON t.id = p.track_id
    WHERE p.user_id IS NOT NULL AND t.user_id IN (
        SELECT u.id FROM users u JOIN roles r ON r.id = u.role_id WHERE r.name = 'Artist')
), sizes AS (
    SELECT artist_id, count(*) AS listeners FROM audience GROUP BY artist_id
), shared AS (
    SELECT x.artist_id, y.artist_id AS related_id, count(*) AS shared_listeners
    FROM audience x JOIN audience y ON x.user_id = y.user_id AND x.artist_id <> y.artist_id
    GROUP BY x.artist_id, y.artist_id
), scored AS (
    SELECT s.*, CAST(shared_listeners AS DOUBLE) / (a.listeners + b.listeners - shared_listeners) AS similarity
    FROM shared s JOIN sizes a ON a.artist_id = s.artist_id JOIN sizes b ON b.artist_id = s.related_id
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY similarity DESC, related_id) AS place FROM scored
)
SELECT artist_id, CAST(place AS INTEGER) AS rank, related_id, CAST(shared_listeners AS BIGINT) AS shared_listeners, similarity
FROM ranked WHERE place <= 10
