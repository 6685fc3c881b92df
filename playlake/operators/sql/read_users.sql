-- Users under the declared schema, empty text as NULL.
SELECT id, role_id, NULLIF(password_hash, '') AS password_hash, NULLIF(display_name, '') AS display_name,
       NULLIF(email, '') AS email, created_at, updated_at, deleted_at
FROM users
