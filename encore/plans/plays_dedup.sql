-- One row per distinct play id.
SELECT DISTINCT play_id, listener_id, track_id, played_at, logged_at FROM plays
