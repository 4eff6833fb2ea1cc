-- The top-artist card of each listener.
SELECT listener_id, 'topArtist' AS type, 'Dinlemeye Doyamadığın Sanatçı' AS title,
  top_artists[1].name AS artist_name,
  top_artists[1].images[1].url AS image,
  top_artists[1].genres AS genres
FROM listener_docs
