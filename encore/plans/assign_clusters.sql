-- Every catalog track's most similar stored centre (ties to the lowest id).
WITH parsed AS (
  SELECT track_id, track_name, artist_name, genre,
  CASE WHEN lower(regexp_replace(acousticness, '^[ \t]+|[ \t]+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE
       WHEN regexp_matches(regexp_replace(acousticness, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(acousticness, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END AS acousticness,
  CASE WHEN lower(regexp_replace(danceability, '^[ \t]+|[ \t]+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE
       WHEN regexp_matches(regexp_replace(danceability, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(danceability, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END AS danceability,
  CASE WHEN lower(regexp_replace(duration_ms, '^[ \t]+|[ \t]+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE
       WHEN regexp_matches(regexp_replace(duration_ms, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(duration_ms, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END AS duration_ms,
  CASE WHEN lower(regexp_replace(energy, '^[ \t]+|[ \t]+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE
       WHEN regexp_matches(regexp_replace(energy, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(energy, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END AS energy,
  CASE WHEN lower(regexp_replace(instrumentalness, '^[ \t]+|[ \t]+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE
       WHEN regexp_matches(regexp_replace(instrumentalness, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(instrumentalness, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END AS instrumentalness,
  CASE WHEN lower(regexp_replace(liveness, '^[ \t]+|[ \t]+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE
       WHEN regexp_matches(regexp_replace(liveness, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(liveness, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END AS liveness,
  CASE WHEN lower(regexp_replace(loudness, '^[ \t]+|[ \t]+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE
       WHEN regexp_matches(regexp_replace(loudness, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(loudness, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END AS loudness,
  CASE WHEN lower(regexp_replace(speechiness, '^[ \t]+|[ \t]+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE
       WHEN regexp_matches(regexp_replace(speechiness, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(speechiness, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END AS speechiness,
  CASE WHEN lower(regexp_replace(tempo, '^[ \t]+|[ \t]+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE
       WHEN regexp_matches(regexp_replace(tempo, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(tempo, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END AS tempo,
  CASE WHEN lower(regexp_replace(valence, '^[ \t]+|[ \t]+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE
       WHEN regexp_matches(regexp_replace(valence, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(valence, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END AS valence
  FROM track_catalog
),
raw_means AS (
  SELECT
  coalesce(avg(CASE WHEN NOT isnan(acousticness) THEN acousticness END), 0) AS acousticness,
  coalesce(avg(CASE WHEN NOT isnan(danceability) THEN danceability END), 0) AS danceability,
  coalesce(avg(CASE WHEN NOT isnan(duration_ms) THEN duration_ms END), 30000) AS duration_ms,
  coalesce(avg(CASE WHEN NOT isnan(energy) THEN energy END), 0) AS energy,
  coalesce(avg(CASE WHEN NOT isnan(instrumentalness) THEN instrumentalness END), 0) AS instrumentalness,
  coalesce(avg(CASE WHEN NOT isnan(liveness) THEN liveness END), 0) AS liveness,
  coalesce(avg(CASE WHEN NOT isnan(loudness) THEN loudness END), -40) AS loudness,
  coalesce(avg(CASE WHEN NOT isnan(speechiness) THEN speechiness END), 0) AS speechiness,
  coalesce(avg(CASE WHEN NOT isnan(tempo) THEN tempo END), 40) AS tempo,
  coalesce(avg(CASE WHEN NOT isnan(valence) THEN valence END), 0) AS valence
  FROM parsed
),
imputed AS (
  SELECT p.track_id, p.track_name, p.artist_name, p.genre,
  CASE WHEN p.acousticness IS NULL OR isnan(p.acousticness) OR p.acousticness < 0 OR p.acousticness > 1 THEN m.acousticness ELSE p.acousticness END AS acousticness,
  CASE WHEN p.danceability IS NULL OR isnan(p.danceability) OR p.danceability < 0 OR p.danceability > 1 THEN m.danceability ELSE p.danceability END AS danceability,
  CASE WHEN p.duration_ms IS NULL OR isnan(p.duration_ms) OR p.duration_ms < 30000 OR p.duration_ms > 600000 THEN m.duration_ms ELSE p.duration_ms END AS duration_ms,
  CASE WHEN p.energy IS NULL OR isnan(p.energy) OR p.energy < 0 OR p.energy > 1 THEN m.energy ELSE p.energy END AS energy,
  CASE WHEN p.instrumentalness IS NULL OR isnan(p.instrumentalness) OR p.instrumentalness < 0 OR p.instrumentalness > 1 THEN m.instrumentalness ELSE p.instrumentalness END AS instrumentalness,
  CASE WHEN p.liveness IS NULL OR isnan(p.liveness) OR p.liveness < 0 OR p.liveness > 1 THEN m.liveness ELSE p.liveness END AS liveness,
  CASE WHEN p.loudness IS NULL OR isnan(p.loudness) OR p.loudness < -40 OR p.loudness > 5 THEN m.loudness ELSE p.loudness END AS loudness,
  CASE WHEN p.speechiness IS NULL OR isnan(p.speechiness) OR p.speechiness < 0 OR p.speechiness > 1 THEN m.speechiness ELSE p.speechiness END AS speechiness,
  CASE WHEN p.tempo IS NULL OR isnan(p.tempo) OR p.tempo < 40 OR p.tempo > 220 THEN m.tempo ELSE p.tempo END AS tempo,
  CASE WHEN p.valence IS NULL OR isnan(p.valence) OR p.valence < 0 OR p.valence > 1 THEN m.valence ELSE p.valence END AS valence
  FROM parsed p CROSS JOIN raw_means m
),
stats AS (
  SELECT
  count(*) AS n_rows,
  avg(acousticness) AS acousticness_mean,
  stddev_samp(acousticness) AS acousticness_sd,
  avg(danceability) AS danceability_mean,
  stddev_samp(danceability) AS danceability_sd,
  avg(duration_ms) AS duration_ms_mean,
  stddev_samp(duration_ms) AS duration_ms_sd,
  avg(energy) AS energy_mean,
  stddev_samp(energy) AS energy_sd,
  avg(instrumentalness) AS instrumentalness_mean,
  stddev_samp(instrumentalness) AS instrumentalness_sd,
  avg(liveness) AS liveness_mean,
  stddev_samp(liveness) AS liveness_sd,
  avg(loudness) AS loudness_mean,
  stddev_samp(loudness) AS loudness_sd,
  avg(speechiness) AS speechiness_mean,
  stddev_samp(speechiness) AS speechiness_sd,
  avg(tempo) AS tempo_mean,
  stddev_samp(tempo) AS tempo_sd,
  avg(valence) AS valence_mean,
  stddev_samp(valence) AS valence_sd
  FROM imputed
),
z AS (
  SELECT i.track_id, i.track_name, [(i.acousticness - s.acousticness_mean) / (CASE WHEN s.acousticness_sd IS NULL OR s.acousticness_sd = 0 THEN 1.0 ELSE s.acousticness_sd END), (i.danceability - s.danceability_mean) / (CASE WHEN s.danceability_sd IS NULL OR s.danceability_sd = 0 THEN 1.0 ELSE s.danceability_sd END), (i.duration_ms - s.duration_ms_mean) / (CASE WHEN s.duration_ms_sd IS NULL OR s.duration_ms_sd = 0 THEN 1.0 ELSE s.duration_ms_sd END), (i.energy - s.energy_mean) / (CASE WHEN s.energy_sd IS NULL OR s.energy_sd = 0 THEN 1.0 ELSE s.energy_sd END), (i.instrumentalness - s.instrumentalness_mean) / (CASE WHEN s.instrumentalness_sd IS NULL OR s.instrumentalness_sd = 0 THEN 1.0 ELSE s.instrumentalness_sd END), (i.liveness - s.liveness_mean) / (CASE WHEN s.liveness_sd IS NULL OR s.liveness_sd = 0 THEN 1.0 ELSE s.liveness_sd END), (i.loudness - s.loudness_mean) / (CASE WHEN s.loudness_sd IS NULL OR s.loudness_sd = 0 THEN 1.0 ELSE s.loudness_sd END), (i.speechiness - s.speechiness_mean) / (CASE WHEN s.speechiness_sd IS NULL OR s.speechiness_sd = 0 THEN 1.0 ELSE s.speechiness_sd END), (i.tempo - s.tempo_mean) / (CASE WHEN s.tempo_sd IS NULL OR s.tempo_sd = 0 THEN 1.0 ELSE s.tempo_sd END), (i.valence - s.valence_mean) / (CASE WHEN s.valence_sd IS NULL OR s.valence_sd = 0 THEN 1.0 ELSE s.valence_sd END)] AS v
  FROM imputed i CROSS JOIN stats s
),
cos AS (
  SELECT z.track_id, c.cluster,
    CASE WHEN list_dot_product(z.v, z.v) > 0
      THEN list_dot_product(z.v, c.center) / (sqrt(list_dot_product(z.v, z.v)) * sqrt(list_dot_product(c.center, c.center)))
    END AS cosine
  FROM z CROSS JOIN centroids c
),
best AS (
  SELECT track_id, cluster, cosine FROM (
    SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY cosine DESC NULLS LAST, cluster ASC) AS r FROM cos
  ) WHERE r = 1
),
assigned AS (
  SELECT z.track_id, z.track_name,
    CASE WHEN b.cosine IS NOT NULL THEN b.cluster END AS cluster, b.cosine
  FROM z JOIN best b USING (track_id)
)
SELECT track_id, cluster, cosine FROM assigned
