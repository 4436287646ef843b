-- Artist ids repeated (or null) among distinct artist tuples.
SELECT artist_id, count(*) AS occurrences FROM (
  SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude
  FROM song_catalog WHERE artist_id IS NOT NULL
) GROUP BY artist_id HAVING count(*) > 1 OR artist_id IS NULL
