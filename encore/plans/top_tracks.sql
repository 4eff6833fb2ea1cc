-- Each listener's 20 most played tracks.
WITH dedup AS (SELECT DISTINCT play_id, listener_id, track_id, played_at, logged_at FROM plays),
counts AS (
  SELECT listener_id, track_id, count(*) AS n_plays FROM dedup WHERE track_id IS NOT NULL GROUP BY listener_id, track_id
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY listener_id ORDER BY n_plays DESC, track_id ASC) AS rank FROM counts
)
SELECT listener_id, CAST(rank AS INTEGER) AS rank, track_id, n_plays FROM ranked WHERE rank <= 20
