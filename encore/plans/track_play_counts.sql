-- Plays and listeners per played track, with catalog title and artist.
WITH dedup AS (SELECT DISTINCT play_id, listener_id, track_id, played_at, logged_at FROM plays),
counts AS (
  SELECT track_id, count(*) AS n_plays, count(DISTINCT listener_id) AS n_listeners
  FROM dedup WHERE track_id IS NOT NULL GROUP BY track_id
)
SELECT k.track_id, k.n_plays, k.n_listeners, c.track_name, c.artist_name, c.track_id IS NOT NULL AS in_catalog
FROM counts k LEFT JOIN track_catalog c ON k.track_id = c.track_id
