-- The top-track card of each listener.
SELECT listener_id, 'topTrack' AS type, 'Bu Yıl En Çok Dinlediğin Şarkı' AS title,
  top_tracks[1].name AS track_name,
  top_tracks[1].artists[1].name AS artist,
  top_tracks[1].album.images[1].url AS image
FROM listener_docs
