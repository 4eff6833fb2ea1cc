-- Feature text parsed to doubles: number text, NaN, else null.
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
)
SELECT track_id, acousticness, danceability, duration_ms, energy, instrumentalness, liveness, loudness, speechiness, tempo, valence FROM parsed
