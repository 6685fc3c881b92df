-- UPDATE tracks SET explicit_flag = 0 WHERE the flag is missing or not 0/1: the rows
-- it changes. Setting a valid flag breaks no rule, so the statement always publishes.
SELECT 'tracks' AS table_name,
       CAST(count(*) FILTER (WHERE explicit_flag IS NULL OR explicit_flag NOT IN (0, 1)) AS BIGINT) AS changed_rows,
       CAST(0 AS BIGINT) AS violations,
       true AS published
FROM tracks
