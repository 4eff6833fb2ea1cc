-- Each page request answered with the card fields of a known listener.
SELECT r.request_id, r.listener_id, d.listener_id IS NOT NULL AS found, d.display_name, d.email,
  d.top_tracks[1].name AS track_name,
  d.top_tracks[1].artists[1].name AS track_artist,
  d.top_artists[1].name AS artist_name,
  d.top_artists[1].genres AS genres
FROM story_requests r LEFT JOIN listener_docs d ON r.listener_id = d.listener_id
