-- Artist columns of every distinct catalog record.
SELECT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM (
  SELECT DISTINCT num_songs, artist_id, artist_latitude, artist_longitude, artist_location,
         artist_name, song_id, title, duration, year
  FROM song_catalog
)
