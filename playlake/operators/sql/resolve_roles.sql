-- The acting user's role per change; unknown or NULL actors are admins.
WITH resolved AS (
    SELECT c.*, CAST(CASE WHEN u.id IS NULL THEN 3 ELSE u.role_id END AS BIGINT) AS role_id,
           u.id IS NULL AS role_defaulted
    FROM change_requests c LEFT JOIN users u ON u.id = c.actor_id
)
SELECT change_id, role_id, role_defaulted FROM resolved
