-- Distinct plays and listeners per UTC day of play.
WITH dedup AS (SELECT DISTINCT play_id, listener_id, track_id, played_at, logged_at FROM plays)
SELECT CAST(timezone('UTC', played_at) AS DATE) AS play_date,
  count(*) AS n_plays, count(DISTINCT listener_id) AS n_listeners
FROM dedup
GROUP BY 1
