-- Entries of playlist 11 (order is checked separately).
SELECT track_id, position FROM playlist_tracks WHERE playlist_id = 11
