-- Verdicts on requested albums changes.
WITH resolved AS (
    SELECT c.*, CAST(CASE WHEN u.id IS NULL THEN 3 ELSE u.role_id END AS BIGINT) AS role_id,
           u.id IS NULL AS role_defaulted
    FROM change_requests c LEFT JOIN users u ON u.id = c.actor_id
), coded AS (
    SELECT *,
           CASE WHEN op NOT IN ('insert', 'update') THEN NULL
                WHEN table_name = 'albums' AND role_id = 1 THEN -20020
                WHEN table_name = 'albums' AND role_id = 2
                     AND (CASE WHEN op = 'insert' THEN new_owner_id ELSE old_owner_id END) <> actor_id THEN -20025
                WHEN table_name = 'tracks' AND role_id = 1 THEN -20021
                WHEN table_name = 'tracks' AND role_id = 2
                     AND (CASE WHEN op = 'insert' THEN new_owner_id ELSE old_owner_id END) <> actor_id THEN -20026
                WHEN table_name = 'users' AND role_id <> 3 THEN -20023
                WHEN table_name = 'playlists' AND role_id = 2 THEN -20027
                WHEN table_name = 'genres' AND role_id <> 3 THEN -20028
           END AS code
    FROM resolved
)
SELECT change_id, role_id, code IS NULL AS allowed, CAST(code AS INTEGER) AS error_code
FROM coded WHERE table_name = 'albums'
