-- Accounts merged into one of smaller id with the same role and email, and what they had.
WITH named AS (
    SELECT id, role_id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS mail FROM users
), grouped AS (
    SELECT id AS user_id, min(id) OVER (PARTITION BY role_id, mail) AS kept_id FROM named WHERE mail <> ''
)
SELECT user_id, kept_id,
       (SELECT count(*) FROM albums x WHERE x.user_id = g.user_id) AS albums,
       (SELECT count(*) FROM tracks x WHERE x.user_id = g.user_id) AS tracks,
       (SELECT count(*) FROM playlists x WHERE x.user_id = g.user_id) AS playlists,
       (SELECT count(*) FROM play_events x WHERE x.user_id = g.user_id) AS play_events,
       (SELECT count(*) FROM likes x WHERE x.user_id = g.user_id) AS likes,
       (SELECT count(*) FROM (SELECT follower_id AS id FROM follows UNION ALL
                              SELECT followed_id FROM follows WHERE followed_id <> follower_id) x WHERE x.id = g.user_id) AS follows
FROM grouped g WHERE user_id > kept_id
