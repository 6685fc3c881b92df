-- Every stats request with its user's plays inside its inclusive range, as stored.
SELECT q.request_id, pe.id, pe.user_id, pe.track_id, pe.played_at, pe.created_at, pe.updated_at, pe.seq
FROM stats_requests q
JOIN play_events pe ON pe.user_id = q.user_id AND pe.played_at BETWEEN q.start_at AND q.end_at
