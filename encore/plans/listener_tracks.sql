-- Ranked, stripped top-track names; blank or missing names are dropped.
WITH positions AS (
  SELECT listener_id, email, top_tracks, unnest(generate_series(1, len(top_tracks))) AS i FROM listener_docs
),
tracks AS (
  SELECT listener_id, coalesce(email, 'Email bulunamadı') AS email, CAST(i AS INTEGER) AS rank,
    regexp_replace(top_tracks[i].name, '^[\p{Z}\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}]+|[\p{Z}\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS name
  FROM positions
)
SELECT listener_id, email, rank, name FROM tracks WHERE name IS NOT NULL AND name <> ''
