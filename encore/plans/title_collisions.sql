-- Title keys: brackets, then punctuation removed, Unicode white space stripped, full lower-casing.
WITH keyed AS (
  SELECT track_id, track_name, lower(replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(coalesce(track_name, ''), '\([^)]*\)', '', 'g'), '\[[^\]]*\]', '', 'g'), '[^\p{L}\p{N}_\p{Z}\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}]', '', 'g'), '^[\p{Z}\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}]+|[\p{Z}\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}]+$', '', 'g'), 'İ', 'i' || chr(775))) AS title_key
  FROM track_catalog
  WHERE track_name IS NOT NULL AND track_name <> ''
),
dict AS (
  SELECT title_key, arg_max(track_name, track_id) AS kept_title, count(DISTINCT track_name) AS n_titles,
    list_sort(list(DISTINCT track_name)) AS titles
  FROM keyed WHERE title_key <> ''
  GROUP BY title_key
)
SELECT title_key, kept_title, list_filter(titles, lambda t: t <> kept_title) AS lost_titles, n_titles
FROM dict WHERE n_titles >= 2
