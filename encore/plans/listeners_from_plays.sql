-- One document per listener: play count and the three ranked lists.
WITH dedup AS (SELECT DISTINCT play_id, listener_id, track_id, played_at, logged_at FROM plays),
counts AS (SELECT listener_id, count(*) AS play_count FROM dedup GROUP BY listener_id),
tc AS (
  SELECT listener_id, track_id, count(*) AS n FROM dedup WHERE track_id IS NOT NULL GROUP BY ALL
),
tr AS (
  SELECT *, row_number() OVER (PARTITION BY listener_id ORDER BY n DESC, track_id) AS rank FROM tc
),
ac AS (
  SELECT d.listener_id, c.artist_name, count(*) AS n
  FROM dedup d JOIN track_catalog c ON d.track_id = c.track_id
  WHERE c.artist_name IS NOT NULL GROUP BY ALL
),
ar AS (
  SELECT *, row_number() OVER (PARTITION BY listener_id ORDER BY n DESC, artist_name) AS rank FROM ac
),
lr AS (
  SELECT *, row_number() OVER (PARTITION BY listener_id ORDER BY played_at DESC, play_id DESC) AS rank FROM dedup
),
t AS (SELECT listener_id, list(track_id ORDER BY rank) AS l FROM tr WHERE rank <= 20 GROUP BY listener_id),
a AS (SELECT listener_id, list(artist_name ORDER BY rank) AS l FROM ar WHERE rank <= 20 GROUP BY listener_id),
p AS (SELECT listener_id, list(play_id ORDER BY rank) AS l FROM lr WHERE rank <= 20 GROUP BY listener_id)
SELECT c.listener_id, c.play_count,
  coalesce(t.l, CAST([] AS BIGINT[])) AS top_track_ids,
  coalesce(a.l, CAST([] AS VARCHAR[])) AS top_artist_names,
  coalesce(p.l, CAST([] AS BIGINT[])) AS latest_play_ids
FROM counts c LEFT JOIN t USING (listener_id) LEFT JOIN a USING (listener_id) LEFT JOIN p USING (listener_id)
