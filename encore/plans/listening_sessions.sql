-- Sessions split at pauses of 30 minutes or more: how many, how long on average, and the longest.
WITH dedup AS (SELECT DISTINCT play_id, listener_id, played_at FROM plays),
marked AS (
  SELECT *, CASE WHEN epoch_us(played_at) - lag(epoch_us(played_at)) OVER w < 1800000000 THEN 0 ELSE 1 END AS opens
  FROM dedup WINDOW w AS (PARTITION BY listener_id ORDER BY played_at, play_id)
),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY listener_id ORDER BY played_at, play_id ROWS UNBOUNDED PRECEDING) AS session FROM marked
),
sessions AS (
  SELECT listener_id, min(played_at) AS started_at, epoch_us(max(played_at)) - epoch_us(min(played_at)) AS micros, count(*) AS n
  FROM numbered GROUP BY listener_id, session
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY listener_id ORDER BY micros DESC, started_at) AS place FROM sessions
)
SELECT listener_id, count(*) AS n_sessions, avg(micros) / 1e6 AS mean_seconds,
  max(micros) / 1e6 AS longest_seconds,
  max(started_at) FILTER (place = 1) AS longest_started_at,
  max(n) FILTER (place = 1) AS longest_plays
FROM ranked GROUP BY listener_id
