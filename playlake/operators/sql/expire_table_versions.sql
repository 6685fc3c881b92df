SELECT v.version, v.as_of, (SELECT count(*) FROM play_events WHERE created_at < v.as_of) AS play_rows
FROM (VALUES (CAST(3 AS BIGINT), TIMESTAMP '2024-10-01'), (4, TIMESTAMP '2025-01-01')) v(version, as_of)
