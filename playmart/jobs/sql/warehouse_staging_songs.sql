-- Every catalog record in the staging column types.
SELECT CAST(num_songs AS INTEGER) AS num_songs, artist_id, artist_latitude, artist_longitude,
       artist_location, artist_name, song_id, title, duration, CAST(year AS DECIMAL(4,0)) AS year
FROM song_catalog
