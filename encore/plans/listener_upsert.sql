-- Stored documents merged with accepted snapshots: identity from the document or the
-- earliest snapshot, lists from the latest event by (time, id), a null id lowest.
WITH snapshots AS (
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
  SELECT snapshot_id, fetched_at, received_at, p, a, t, r,
    coalesce(json_type(p) = 'OBJECT', false) AS profile_ok,
    coalesce(CASE WHEN json_type(p) = 'OBJECT' THEN json_type(p, '$.id') = 'VARCHAR'
      AND regexp_replace(p ->> '$.id', '^[\p{Z}\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}]+|[\p{Z}\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}]+$', '', 'g') <> '' END, false) AS key_ok,
    top_artists IS NULL OR top_tracks IS NULL OR recently_played IS NULL AS list_missing,
    NOT (coalesce(CASE WHEN json_type(a) = 'OBJECT' THEN json_type(a, '$.items') = 'ARRAY' END, false)
     AND coalesce(CASE WHEN json_type(t) = 'OBJECT' THEN json_type(t, '$.items') = 'ARRAY' END, false)
     AND coalesce(CASE WHEN json_type(r) = 'OBJECT' THEN json_type(r, '$.items') = 'ARRAY' END, false)) AS list_bad
  FROM parsed
),
accepted AS (
  SELECT * FROM checked WHERE profile_ok AND key_ok AND NOT list_missing AND NOT list_bad
)
SELECT snapshot_id, fetched_at,
  p ->> '$.id' AS listener_id,
  p ->> '$.email' AS email,
  p ->> '$.display_name' AS display_name,
  list_slice(json_transform(a, '{"items": [{"name": "VARCHAR", "images": [{"url": "VARCHAR"}], "genres": ["VARCHAR"]}]}').items, 1, 20) AS top_artists,
  list_slice(json_transform(t, '{"items": [{"name": "VARCHAR", "album": {"images": [{"url": "VARCHAR"}]}, "artists": [{"name": "VARCHAR"}]}]}').items, 1, 20) AS top_tracks,
  list_transform(
    list_slice(json_transform(r, '{"items": [{"track": {"name": "VARCHAR", "album": {"images": [{"url": "VARCHAR"}]}, "artists": [{"name": "VARCHAR"}]}, "played_at": "VARCHAR"}]}').items, 1, 20),
    lambda x: CASE WHEN x IS NOT NULL THEN {'track': x.track,
      'played_at': CASE WHEN regexp_matches(x.played_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})$')
        THEN TRY_CAST(x.played_at AS TIMESTAMPTZ) END} END
  ) AS recently_played
FROM accepted
),
events AS (
  SELECT listener_id,
    0 AS priority, created_at AS i_ts, first_snapshot_id IS NOT NULL AS i_has, first_snapshot_id AS i_id,
    {'email': email, 'display_name': display_name, 'created_at': created_at, 'first_snapshot_id': first_snapshot_id} AS identity,
    updated_at AS l_ts, last_snapshot_id IS NOT NULL AS l_has, last_snapshot_id AS l_id,
    {'top_artists': top_artists, 'top_tracks': top_tracks, 'recently_played': recently_played,
     'updated_at': updated_at, 'last_snapshot_id': last_snapshot_id} AS lists
  FROM listener_docs
  UNION ALL
  SELECT listener_id,
    1, fetched_at, true, snapshot_id,
    {'email': email, 'display_name': display_name, 'created_at': fetched_at, 'first_snapshot_id': snapshot_id},
    fetched_at, true, snapshot_id,
    {'top_artists': top_artists, 'top_tracks': top_tracks, 'recently_played': recently_played,
     'updated_at': fetched_at, 'last_snapshot_id': snapshot_id}
  FROM snapshots
),
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY listener_id ORDER BY priority, i_ts, i_has, i_id) AS i_rank,
    row_number() OVER (PARTITION BY listener_id ORDER BY l_ts DESC, l_has DESC, l_id DESC) AS l_rank
  FROM events
),
merged AS (
  SELECT i.listener_id, i.identity, l.lists
  FROM (SELECT listener_id, identity FROM ranked WHERE i_rank = 1) i
  JOIN (SELECT listener_id, lists FROM ranked WHERE l_rank = 1) l USING (listener_id)
)
SELECT listener_id, identity.email AS email, identity.display_name AS display_name,
  lists.top_artists AS top_artists, lists.top_tracks AS top_tracks, lists.recently_played AS recently_played,
  identity.created_at AS created_at, lists.updated_at AS updated_at,
  identity.first_snapshot_id AS first_snapshot_id, lists.last_snapshot_id AS last_snapshot_id
FROM merged
