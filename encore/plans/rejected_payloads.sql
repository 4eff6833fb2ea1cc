-- Deliveries that cannot be ingested, one per snapshot id, with the first failing check.
WITH deliveries AS (
  SELECT DISTINCT ON (snapshot_id) * FROM listener_payloads ORDER BY snapshot_id
),
parsed AS (
  SELECT snapshot_id, fetched_at, received_at, top_artists, top_tracks, recently_played,
    CASE WHEN json_valid(profile) THEN CAST(profile AS JSON) END AS p,
    CASE WHEN json_valid(top_artists) THEN CAST(top_artists AS JSON) END AS a,
    CASE WHEN json_valid(top_tracks) THEN CAST(top_tracks AS JSON) END AS t,
    CASE WHEN json_valid(recently_played) THEN CAST(recently_played AS JSON) END AS r
  FROM deliveries
),
checked AS (
  SELECT snapshot_id, fetched_at, received_at,
    coalesce(json_type(p) = 'OBJECT', false) AS profile_ok,
    coalesce(CASE WHEN json_type(p) = 'OBJECT' THEN json_type(p, '$.id') = 'VARCHAR'
      AND regexp_replace(p ->> '$.id', '^[\p{Z}\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}]+|[\p{Z}\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}]+$', '', 'g') <> '' END, false) AS key_ok,
    top_artists IS NULL OR top_tracks IS NULL OR recently_played IS NULL AS list_missing,
    NOT (coalesce(CASE WHEN json_type(a) = 'OBJECT' THEN json_type(a, '$.items') = 'ARRAY' END, false)
     AND coalesce(CASE WHEN json_type(t) = 'OBJECT' THEN json_type(t, '$.items') = 'ARRAY' END, false)
     AND coalesce(CASE WHEN json_type(r) = 'OBJECT' THEN json_type(r, '$.items') = 'ARRAY' END, false)) AS list_bad
  FROM parsed
)
SELECT snapshot_id, fetched_at, received_at,
  CASE WHEN NOT profile_ok THEN 'bad_profile'
       WHEN NOT key_ok THEN 'missing_key'
       WHEN list_missing THEN 'missing_list'
       WHEN list_bad THEN 'bad_list' END AS reason
FROM checked
WHERE NOT profile_ok OR NOT key_ok OR list_missing OR list_bad
