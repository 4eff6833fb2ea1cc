-- Each listener's 20 most played artists.
WITH dedup AS (SELECT DISTINCT play_id, listener_id, track_id, played_at, logged_at FROM plays),
counts AS (
  SELECT d.listener_id, c.artist_name, count(*) AS n_plays
  FROM dedup d JOIN track_catalog c ON d.track_id = c.track_id
  WHERE c.artist_name IS NOT NULL
  GROUP BY d.listener_id, c.artist_name
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY listener_id ORDER BY n_plays DESC, artist_name ASC) AS rank FROM counts
)
SELECT listener_id, CAST(rank AS INTEGER) AS rank, artist_name, n_plays FROM ranked WHERE rank <= 20
