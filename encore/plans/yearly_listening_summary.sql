-- Per listener figures for plays in calendar year 2025 (UTC).
WITH dedup AS (SELECT DISTINCT play_id, listener_id, track_id, played_at, logged_at FROM plays),
y AS (
  SELECT * FROM dedup
  WHERE epoch_us(played_at) >= 1735689600000000 AND epoch_us(played_at) < 1767225600000000
),
base AS (
  SELECT listener_id, count(*) AS n_plays, count(DISTINCT track_id) AS n_tracks,
    count(DISTINCT CAST(timezone('UTC', played_at) AS DATE)) AS active_days,
    min(played_at) AS first_played_at, max(played_at) AS last_played_at
  FROM y GROUP BY listener_id
),
tracks AS (
  SELECT listener_id, track_id, count(*) AS n FROM y WHERE track_id IS NOT NULL GROUP BY ALL
),
top_track AS (
  SELECT listener_id, arg_min(track_id, (-n, track_id)) AS top_track_id FROM tracks GROUP BY listener_id
),
artists AS (
  SELECT y.listener_id, c.artist_name, count(*) AS n
  FROM y JOIN track_catalog c ON y.track_id = c.track_id
  WHERE c.artist_name IS NOT NULL GROUP BY ALL
),
top_artist AS (
  SELECT listener_id, count(*) AS n_artists, arg_min(artist_name, (-n, artist_name)) AS top_artist
  FROM artists GROUP BY listener_id
)
SELECT b.listener_id, b.n_plays, b.n_tracks, coalesce(a.n_artists, 0) AS n_artists, b.active_days,
  b.first_played_at, b.last_played_at, t.top_track_id, a.top_artist
FROM base b LEFT JOIN top_track t USING (listener_id) LEFT JOIN top_artist a USING (listener_id)
