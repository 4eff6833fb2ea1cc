-- Each listener's 2025 plays by catalog genre, with the share of genred plays and a rank.
WITH dedup AS (SELECT DISTINCT play_id, listener_id, track_id, played_at, logged_at FROM plays),
y AS (
  SELECT * FROM dedup
  WHERE epoch_us(played_at) >= 1735689600000000 AND epoch_us(played_at) < 1767225600000000
),
per_genre AS (
  SELECT y.listener_id, c.genre, count(*) AS n_plays
  FROM y JOIN track_catalog c ON y.track_id = c.track_id
  WHERE c.genre IS NOT NULL
  GROUP BY y.listener_id, c.genre
)
SELECT listener_id, genre, n_plays,
  n_plays / sum(n_plays) OVER (PARTITION BY listener_id) AS share,
  CAST(row_number() OVER (PARTITION BY listener_id ORDER BY n_plays DESC, genre ASC) AS INTEGER) AS rank
FROM per_genre
