-- Late plays and duplicate deliveries per UTC day of play.
WITH per_play AS (
  SELECT play_id, any_value(played_at) AS played_at, any_value(logged_at) AS logged_at, count(*) AS copies
  FROM plays GROUP BY play_id
)
SELECT CAST(timezone('UTC', played_at) AS DATE) AS play_date,
  count(*) AS n_plays,
  count(*) FILTER (WHERE epoch_us(logged_at) - epoch_us(played_at) > 3600000000) AS n_late,
  max(CAST(floor((epoch_us(logged_at) - epoch_us(played_at)) / 1000000.0) AS BIGINT)) AS max_delay_seconds,
  CAST(sum(copies - 1) AS BIGINT) AS n_duplicates
FROM per_play
GROUP BY 1
