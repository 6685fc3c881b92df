-- Plays without an id numbered from the highest stored id, in ascending seq.
WITH counter AS (SELECT coalesce(max(id), 0) AS last_id FROM play_events)
SELECT CAST(CASE WHEN p.id IS NULL
                 THEN c.last_id + row_number() OVER (PARTITION BY p.id IS NULL ORDER BY p.seq)
                 ELSE p.id END AS BIGINT) AS id,
       p.user_id, p.track_id, p.played_at, p.created_at, p.updated_at, p.seq
FROM play_events p, counter c
