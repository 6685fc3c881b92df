-- Favourite artist name per player, ranked with row_number.
WITH counted AS (
    SELECT pe.user_id AS listener_id, NULLIF(a.display_name, '') AS name, count(*) AS n
    FROM play_events pe
    JOIN tracks t ON t.id = pe.track_id
    JOIN users a ON a.id = t.user_id
    GROUP BY 1, 2
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY listener_id ORDER BY n DESC, name DESC NULLS LAST) AS rk
    FROM counted
)
SELECT CAST(listener_id AS BIGINT) AS listener_id, name AS fav_artist FROM ranked WHERE rk = 1
