-- Title keys: brackets, then punctuation removed, Unicode white space stripped, full lower-casing.
WITH keyed AS (
  SELECT track_id, track_name, lower(replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(coalesce(track_name, ''), '\([^)]*\)', '', 'g'), '\[[^\]]*\]', '', 'g'), '[^\p{L}\p{N}_\p{Z}\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}]', '', 'g'), '^[\p{Z}\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}]+|[\p{Z}\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}]+$', '', 'g'), 'İ', 'i' || chr(775))) AS title_key
  FROM track_catalog
  WHERE track_name IS NOT NULL AND track_name <> ''
),
dict AS (SELECT DISTINCT title_key FROM keyed WHERE title_key <> ''),
positions AS (
  SELECT listener_id, email, top_tracks, unnest(generate_series(1, len(top_tracks))) AS i FROM listener_docs
),
tracks AS (
  SELECT listener_id, coalesce(email, 'Email bulunamadı') AS email, CAST(i AS INTEGER) AS rank,
    regexp_replace(top_tracks[i].name, '^[\p{Z}\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}]+|[\p{Z}\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS name
  FROM positions
),
named AS (
  SELECT listener_id, rank, name, lower(replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(coalesce(name, ''), '\([^)]*\)', '', 'g'), '\[[^\]]*\]', '', 'g'), '[^\p{L}\p{N}_\p{Z}\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}]', '', 'g'), '^[\p{Z}\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}]+|[\p{Z}\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}]+$', '', 'g'), 'İ', 'i' || chr(775))) AS title_key
  FROM tracks WHERE name IS NOT NULL AND name <> ''
)
SELECT n.listener_id, n.rank, n.name, n.title_key AS matched_key
FROM named n JOIN dict d ON n.title_key = d.title_key
