-- Headline and caption of each listener's two cards.
SELECT listener_id, 1 AS position, 'topTrack' AS type,
  CASE WHEN top_tracks[1].name <> '' THEN top_tracks[1].name END AS headline,
  CASE WHEN top_tracks[1].name <> '' THEN
    array_to_string(list_transform(top_tracks[1].artists, lambda x: coalesce(x.name, '')), ', ') END AS caption
FROM listener_docs
UNION ALL
SELECT listener_id, 2 AS position, 'topArtist' AS type, top_artists[1].name AS headline, NULL AS caption
FROM listener_docs
