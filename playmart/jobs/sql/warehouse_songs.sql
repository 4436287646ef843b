-- Distinct song tuples with a song id.
SELECT DISTINCT song_id, title, artist_id, CAST(year AS DECIMAL(4,0)) AS year, duration
FROM song_catalog WHERE song_id IS NOT NULL
