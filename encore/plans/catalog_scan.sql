-- The raw catalog exactly as stored.
SELECT track_id, track_name, artist_name, genre, acousticness, danceability, duration_ms, energy, instrumentalness, liveness, loudness, speechiness, tempo, valence
FROM track_catalog
