-- Cells per feature that were missing, NaN, unreadable or out of range.
SELECT feature, n_rows, n_missing, n_nan, n_unreadable, n_out_of_range,
  n_missing + n_nan + n_unreadable + n_out_of_range AS n_repaired, raw_mean
FROM (
SELECT 'acousticness' AS feature, count(*) AS n_rows,
  count(*) FILTER (WHERE (acousticness IS NULL OR regexp_matches(acousticness, '^\s*$'))) AS n_missing,
  count(*) FILTER (WHERE NOT (acousticness IS NULL OR regexp_matches(acousticness, '^\s*$')) AND isnan((CASE WHEN lower(regexp_replace(acousticness, '^[ \t]+|[ \t]+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_matches(regexp_replace(acousticness, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(acousticness, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END))) AS n_nan,
  count(*) FILTER (WHERE NOT (acousticness IS NULL OR regexp_matches(acousticness, '^\s*$')) AND (CASE WHEN lower(regexp_replace(acousticness, '^[ \t]+|[ \t]+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_matches(regexp_replace(acousticness, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(acousticness, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END) IS NULL) AS n_unreadable,
  count(*) FILTER (WHERE NOT (acousticness IS NULL OR regexp_matches(acousticness, '^\s*$')) AND NOT isnan((CASE WHEN lower(regexp_replace(acousticness, '^[ \t]+|[ \t]+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_matches(regexp_replace(acousticness, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(acousticness, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END)) AND ((CASE WHEN lower(regexp_replace(acousticness, '^[ \t]+|[ \t]+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_matches(regexp_replace(acousticness, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(acousticness, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END) < 0 OR (CASE WHEN lower(regexp_replace(acousticness, '^[ \t]+|[ \t]+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_matches(regexp_replace(acousticness, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(acousticness, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END) > 1)) AS n_out_of_range,
  0 AS n_repaired,
  coalesce(avg(CASE WHEN NOT (acousticness IS NULL OR regexp_matches(acousticness, '^\s*$')) AND NOT isnan((CASE WHEN lower(regexp_replace(acousticness, '^[ \t]+|[ \t]+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_matches(regexp_replace(acousticness, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(acousticness, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END)) THEN (CASE WHEN lower(regexp_replace(acousticness, '^[ \t]+|[ \t]+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_matches(regexp_replace(acousticness, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(acousticness, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END) END), 0) AS raw_mean
FROM track_catalog
UNION ALL
SELECT 'danceability' AS feature, count(*) AS n_rows,
  count(*) FILTER (WHERE (danceability IS NULL OR regexp_matches(danceability, '^\s*$'))) AS n_missing,
  count(*) FILTER (WHERE NOT (danceability IS NULL OR regexp_matches(danceability, '^\s*$')) AND isnan((CASE WHEN lower(regexp_replace(danceability, '^[ \t]+|[ \t]+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_matches(regexp_replace(danceability, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(danceability, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END))) AS n_nan,
  count(*) FILTER (WHERE NOT (danceability IS NULL OR regexp_matches(danceability, '^\s*$')) AND (CASE WHEN lower(regexp_replace(danceability, '^[ \t]+|[ \t]+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_matches(regexp_replace(danceability, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(danceability, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END) IS NULL) AS n_unreadable,
  count(*) FILTER (WHERE NOT (danceability IS NULL OR regexp_matches(danceability, '^\s*$')) AND NOT isnan((CASE WHEN lower(regexp_replace(danceability, '^[ \t]+|[ \t]+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_matches(regexp_replace(danceability, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(danceability, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END)) AND ((CASE WHEN lower(regexp_replace(danceability, '^[ \t]+|[ \t]+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_matches(regexp_replace(danceability, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(danceability, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END) < 0 OR (CASE WHEN lower(regexp_replace(danceability, '^[ \t]+|[ \t]+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_matches(regexp_replace(danceability, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(danceability, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END) > 1)) AS n_out_of_range,
  0 AS n_repaired,
  coalesce(avg(CASE WHEN NOT (danceability IS NULL OR regexp_matches(danceability, '^\s*$')) AND NOT isnan((CASE WHEN lower(regexp_replace(danceability, '^[ \t]+|[ \t]+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_matches(regexp_replace(danceability, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(danceability, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END)) THEN (CASE WHEN lower(regexp_replace(danceability, '^[ \t]+|[ \t]+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_matches(regexp_replace(danceability, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(danceability, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END) END), 0) AS raw_mean
FROM track_catalog
UNION ALL
SELECT 'duration_ms' AS feature, count(*) AS n_rows,
  count(*) FILTER (WHERE (duration_ms IS NULL OR regexp_matches(duration_ms, '^\s*$'))) AS n_missing,
  count(*) FILTER (WHERE NOT (duration_ms IS NULL OR regexp_matches(duration_ms, '^\s*$')) AND isnan((CASE WHEN lower(regexp_replace(duration_ms, '^[ \t]+|[ \t]+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_matches(regexp_replace(duration_ms, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(duration_ms, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END))) AS n_nan,
  count(*) FILTER (WHERE NOT (duration_ms IS NULL OR regexp_matches(duration_ms, '^\s*$')) AND (CASE WHEN lower(regexp_replace(duration_ms, '^[ \t]+|[ \t]+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_matches(regexp_replace(duration_ms, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(duration_ms, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END) IS NULL) AS n_unreadable,
  count(*) FILTER (WHERE NOT (duration_ms IS NULL OR regexp_matches(duration_ms, '^\s*$')) AND NOT isnan((CASE WHEN lower(regexp_replace(duration_ms, '^[ \t]+|[ \t]+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_matches(regexp_replace(duration_ms, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(duration_ms, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END)) AND ((CASE WHEN lower(regexp_replace(duration_ms, '^[ \t]+|[ \t]+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_matches(regexp_replace(duration_ms, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(duration_ms, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END) < 30000 OR (CASE WHEN lower(regexp_replace(duration_ms, '^[ \t]+|[ \t]+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_matches(regexp_replace(duration_ms, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(duration_ms, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END) > 600000)) AS n_out_of_range,
  0 AS n_repaired,
  coalesce(avg(CASE WHEN NOT (duration_ms IS NULL OR regexp_matches(duration_ms, '^\s*$')) AND NOT isnan((CASE WHEN lower(regexp_replace(duration_ms, '^[ \t]+|[ \t]+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_matches(regexp_replace(duration_ms, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(duration_ms, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END)) THEN (CASE WHEN lower(regexp_replace(duration_ms, '^[ \t]+|[ \t]+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_matches(regexp_replace(duration_ms, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(duration_ms, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END) END), 30000) AS raw_mean
FROM track_catalog
UNION ALL
SELECT 'energy' AS feature, count(*) AS n_rows,
  count(*) FILTER (WHERE (energy IS NULL OR regexp_matches(energy, '^\s*$'))) AS n_missing,
  count(*) FILTER (WHERE NOT (energy IS NULL OR regexp_matches(energy, '^\s*$')) AND isnan((CASE WHEN lower(regexp_replace(energy, '^[ \t]+|[ \t]+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_matches(regexp_replace(energy, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(energy, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END))) AS n_nan,
  count(*) FILTER (WHERE NOT (energy IS NULL OR regexp_matches(energy, '^\s*$')) AND (CASE WHEN lower(regexp_replace(energy, '^[ \t]+|[ \t]+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_matches(regexp_replace(energy, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(energy, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END) IS NULL) AS n_unreadable,
  count(*) FILTER (WHERE NOT (energy IS NULL OR regexp_matches(energy, '^\s*$')) AND NOT isnan((CASE WHEN lower(regexp_replace(energy, '^[ \t]+|[ \t]+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_matches(regexp_replace(energy, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(energy, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END)) AND ((CASE WHEN lower(regexp_replace(energy, '^[ \t]+|[ \t]+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_matches(regexp_replace(energy, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(energy, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END) < 0 OR (CASE WHEN lower(regexp_replace(energy, '^[ \t]+|[ \t]+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_matches(regexp_replace(energy, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(energy, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END) > 1)) AS n_out_of_range,
  0 AS n_repaired,
  coalesce(avg(CASE WHEN NOT (energy IS NULL OR regexp_matches(energy, '^\s*$')) AND NOT isnan((CASE WHEN lower(regexp_replace(energy, '^[ \t]+|[ \t]+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_matches(regexp_replace(energy, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(energy, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END)) THEN (CASE WHEN lower(regexp_replace(energy, '^[ \t]+|[ \t]+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_matches(regexp_replace(energy, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(energy, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END) END), 0) AS raw_mean
FROM track_catalog
UNION ALL
SELECT 'instrumentalness' AS feature, count(*) AS n_rows,
  count(*) FILTER (WHERE (instrumentalness IS NULL OR regexp_matches(instrumentalness, '^\s*$'))) AS n_missing,
  count(*) FILTER (WHERE NOT (instrumentalness IS NULL OR regexp_matches(instrumentalness, '^\s*$')) AND isnan((CASE WHEN lower(regexp_replace(instrumentalness, '^[ \t]+|[ \t]+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_matches(regexp_replace(instrumentalness, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(instrumentalness, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END))) AS n_nan,
  count(*) FILTER (WHERE NOT (instrumentalness IS NULL OR regexp_matches(instrumentalness, '^\s*$')) AND (CASE WHEN lower(regexp_replace(instrumentalness, '^[ \t]+|[ \t]+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_matches(regexp_replace(instrumentalness, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(instrumentalness, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END) IS NULL) AS n_unreadable,
  count(*) FILTER (WHERE NOT (instrumentalness IS NULL OR regexp_matches(instrumentalness, '^\s*$')) AND NOT isnan((CASE WHEN lower(regexp_replace(instrumentalness, '^[ \t]+|[ \t]+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_matches(regexp_replace(instrumentalness, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(instrumentalness, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END)) AND ((CASE WHEN lower(regexp_replace(instrumentalness, '^[ \t]+|[ \t]+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_matches(regexp_replace(instrumentalness, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(instrumentalness, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END) < 0 OR (CASE WHEN lower(regexp_replace(instrumentalness, '^[ \t]+|[ \t]+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_matches(regexp_replace(instrumentalness, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(instrumentalness, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END) > 1)) AS n_out_of_range,
  0 AS n_repaired,
  coalesce(avg(CASE WHEN NOT (instrumentalness IS NULL OR regexp_matches(instrumentalness, '^\s*$')) AND NOT isnan((CASE WHEN lower(regexp_replace(instrumentalness, '^[ \t]+|[ \t]+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_matches(regexp_replace(instrumentalness, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(instrumentalness, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END)) THEN (CASE WHEN lower(regexp_replace(instrumentalness, '^[ \t]+|[ \t]+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_matches(regexp_replace(instrumentalness, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(instrumentalness, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END) END), 0) AS raw_mean
FROM track_catalog
UNION ALL
SELECT 'liveness' AS feature, count(*) AS n_rows,
  count(*) FILTER (WHERE (liveness IS NULL OR regexp_matches(liveness, '^\s*$'))) AS n_missing,
  count(*) FILTER (WHERE NOT (liveness IS NULL OR regexp_matches(liveness, '^\s*$')) AND isnan((CASE WHEN lower(regexp_replace(liveness, '^[ \t]+|[ \t]+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_matches(regexp_replace(liveness, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(liveness, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END))) AS n_nan,
  count(*) FILTER (WHERE NOT (liveness IS NULL OR regexp_matches(liveness, '^\s*$')) AND (CASE WHEN lower(regexp_replace(liveness, '^[ \t]+|[ \t]+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_matches(regexp_replace(liveness, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(liveness, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END) IS NULL) AS n_unreadable,
  count(*) FILTER (WHERE NOT (liveness IS NULL OR regexp_matches(liveness, '^\s*$')) AND NOT isnan((CASE WHEN lower(regexp_replace(liveness, '^[ \t]+|[ \t]+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_matches(regexp_replace(liveness, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(liveness, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END)) AND ((CASE WHEN lower(regexp_replace(liveness, '^[ \t]+|[ \t]+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_matches(regexp_replace(liveness, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(liveness, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END) < 0 OR (CASE WHEN lower(regexp_replace(liveness, '^[ \t]+|[ \t]+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_matches(regexp_replace(liveness, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(liveness, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END) > 1)) AS n_out_of_range,
  0 AS n_repaired,
  coalesce(avg(CASE WHEN NOT (liveness IS NULL OR regexp_matches(liveness, '^\s*$')) AND NOT isnan((CASE WHEN lower(regexp_replace(liveness, '^[ \t]+|[ \t]+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_matches(regexp_replace(liveness, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(liveness, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END)) THEN (CASE WHEN lower(regexp_replace(liveness, '^[ \t]+|[ \t]+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_matches(regexp_replace(liveness, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(liveness, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END) END), 0) AS raw_mean
FROM track_catalog
UNION ALL
SELECT 'loudness' AS feature, count(*) AS n_rows,
  count(*) FILTER (WHERE (loudness IS NULL OR regexp_matches(loudness, '^\s*$'))) AS n_missing,
  count(*) FILTER (WHERE NOT (loudness IS NULL OR regexp_matches(loudness, '^\s*$')) AND isnan((CASE WHEN lower(regexp_replace(loudness, '^[ \t]+|[ \t]+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_matches(regexp_replace(loudness, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(loudness, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END))) AS n_nan,
  count(*) FILTER (WHERE NOT (loudness IS NULL OR regexp_matches(loudness, '^\s*$')) AND (CASE WHEN lower(regexp_replace(loudness, '^[ \t]+|[ \t]+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_matches(regexp_replace(loudness, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(loudness, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END) IS NULL) AS n_unreadable,
  count(*) FILTER (WHERE NOT (loudness IS NULL OR regexp_matches(loudness, '^\s*$')) AND NOT isnan((CASE WHEN lower(regexp_replace(loudness, '^[ \t]+|[ \t]+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_matches(regexp_replace(loudness, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(loudness, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END)) AND ((CASE WHEN lower(regexp_replace(loudness, '^[ \t]+|[ \t]+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_matches(regexp_replace(loudness, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(loudness, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END) < -40 OR (CASE WHEN lower(regexp_replace(loudness, '^[ \t]+|[ \t]+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_matches(regexp_replace(loudness, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(loudness, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END) > 5)) AS n_out_of_range,
  0 AS n_repaired,
  coalesce(avg(CASE WHEN NOT (loudness IS NULL OR regexp_matches(loudness, '^\s*$')) AND NOT isnan((CASE WHEN lower(regexp_replace(loudness, '^[ \t]+|[ \t]+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_matches(regexp_replace(loudness, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(loudness, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END)) THEN (CASE WHEN lower(regexp_replace(loudness, '^[ \t]+|[ \t]+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_matches(regexp_replace(loudness, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(loudness, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END) END), -40) AS raw_mean
FROM track_catalog
UNION ALL
SELECT 'speechiness' AS feature, count(*) AS n_rows,
  count(*) FILTER (WHERE (speechiness IS NULL OR regexp_matches(speechiness, '^\s*$'))) AS n_missing,
  count(*) FILTER (WHERE NOT (speechiness IS NULL OR regexp_matches(speechiness, '^\s*$')) AND isnan((CASE WHEN lower(regexp_replace(speechiness, '^[ \t]+|[ \t]+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_matches(regexp_replace(speechiness, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(speechiness, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END))) AS n_nan,
  count(*) FILTER (WHERE NOT (speechiness IS NULL OR regexp_matches(speechiness, '^\s*$')) AND (CASE WHEN lower(regexp_replace(speechiness, '^[ \t]+|[ \t]+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_matches(regexp_replace(speechiness, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(speechiness, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END) IS NULL) AS n_unreadable,
  count(*) FILTER (WHERE NOT (speechiness IS NULL OR regexp_matches(speechiness, '^\s*$')) AND NOT isnan((CASE WHEN lower(regexp_replace(speechiness, '^[ \t]+|[ \t]+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_matches(regexp_replace(speechiness, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(speechiness, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END)) AND ((CASE WHEN lower(regexp_replace(speechiness, '^[ \t]+|[ \t]+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_matches(regexp_replace(speechiness, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(speechiness, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END) < 0 OR (CASE WHEN lower(regexp_replace(speechiness, '^[ \t]+|[ \t]+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_matches(regexp_replace(speechiness, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(speechiness, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END) > 1)) AS n_out_of_range,
  0 AS n_repaired,
  coalesce(avg(CASE WHEN NOT (speechiness IS NULL OR regexp_matches(speechiness, '^\s*$')) AND NOT isnan((CASE WHEN lower(regexp_replace(speechiness, '^[ \t]+|[ \t]+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_matches(regexp_replace(speechiness, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(speechiness, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END)) THEN (CASE WHEN lower(regexp_replace(speechiness, '^[ \t]+|[ \t]+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_matches(regexp_replace(speechiness, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(speechiness, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END) END), 0) AS raw_mean
FROM track_catalog
UNION ALL
SELECT 'tempo' AS feature, count(*) AS n_rows,
  count(*) FILTER (WHERE (tempo IS NULL OR regexp_matches(tempo, '^\s*$'))) AS n_missing,
  count(*) FILTER (WHERE NOT (tempo IS NULL OR regexp_matches(tempo, '^\s*$')) AND isnan((CASE WHEN lower(regexp_replace(tempo, '^[ \t]+|[ \t]+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_matches(regexp_replace(tempo, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(tempo, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END))) AS n_nan,
  count(*) FILTER (WHERE NOT (tempo IS NULL OR regexp_matches(tempo, '^\s*$')) AND (CASE WHEN lower(regexp_replace(tempo, '^[ \t]+|[ \t]+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_matches(regexp_replace(tempo, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(tempo, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END) IS NULL) AS n_unreadable,
  count(*) FILTER (WHERE NOT (tempo IS NULL OR regexp_matches(tempo, '^\s*$')) AND NOT isnan((CASE WHEN lower(regexp_replace(tempo, '^[ \t]+|[ \t]+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_matches(regexp_replace(tempo, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(tempo, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END)) AND ((CASE WHEN lower(regexp_replace(tempo, '^[ \t]+|[ \t]+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_matches(regexp_replace(tempo, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(tempo, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END) < 40 OR (CASE WHEN lower(regexp_replace(tempo, '^[ \t]+|[ \t]+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_matches(regexp_replace(tempo, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(tempo, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END) > 220)) AS n_out_of_range,
  0 AS n_repaired,
  coalesce(avg(CASE WHEN NOT (tempo IS NULL OR regexp_matches(tempo, '^\s*$')) AND NOT isnan((CASE WHEN lower(regexp_replace(tempo, '^[ \t]+|[ \t]+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_matches(regexp_replace(tempo, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(tempo, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END)) THEN (CASE WHEN lower(regexp_replace(tempo, '^[ \t]+|[ \t]+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_matches(regexp_replace(tempo, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(tempo, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END) END), 40) AS raw_mean
FROM track_catalog
UNION ALL
SELECT 'valence' AS feature, count(*) AS n_rows,
  count(*) FILTER (WHERE (valence IS NULL OR regexp_matches(valence, '^\s*$'))) AS n_missing,
  count(*) FILTER (WHERE NOT (valence IS NULL OR regexp_matches(valence, '^\s*$')) AND isnan((CASE WHEN lower(regexp_replace(valence, '^[ \t]+|[ \t]+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_matches(regexp_replace(valence, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(valence, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END))) AS n_nan,
  count(*) FILTER (WHERE NOT (valence IS NULL OR regexp_matches(valence, '^\s*$')) AND (CASE WHEN lower(regexp_replace(valence, '^[ \t]+|[ \t]+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_matches(regexp_replace(valence, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(valence, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END) IS NULL) AS n_unreadable,
  count(*) FILTER (WHERE NOT (valence IS NULL OR regexp_matches(valence, '^\s*$')) AND NOT isnan((CASE WHEN lower(regexp_replace(valence, '^[ \t]+|[ \t]+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_matches(regexp_replace(valence, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(valence, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END)) AND ((CASE WHEN lower(regexp_replace(valence, '^[ \t]+|[ \t]+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_matches(regexp_replace(valence, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(valence, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END) < 0 OR (CASE WHEN lower(regexp_replace(valence, '^[ \t]+|[ \t]+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_matches(regexp_replace(valence, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(valence, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END) > 1)) AS n_out_of_range,
  0 AS n_repaired,
  coalesce(avg(CASE WHEN NOT (valence IS NULL OR regexp_matches(valence, '^\s*$')) AND NOT isnan((CASE WHEN lower(regexp_replace(valence, '^[ \t]+|[ \t]+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_matches(regexp_replace(valence, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(valence, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END)) THEN (CASE WHEN lower(regexp_replace(valence, '^[ \t]+|[ \t]+$', '', 'g')) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_matches(regexp_replace(valence, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(valence, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END) END), 0) AS raw_mean
FROM track_catalog
) t
