-- Each listener's 20 most recent plays.
WITH dedup AS (SELECT DISTINCT play_id, listener_id, track_id, played_at, logged_at FROM plays),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY listener_id ORDER BY played_at DESC, play_id DESC) AS rank FROM dedup
)
SELECT listener_id, CAST(rank AS INTEGER) AS rank, play_id, track_id, played_at FROM ranked WHERE rank <= 20
