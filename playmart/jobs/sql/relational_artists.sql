-- First catalog record (by file path) of each artist id; coordinates rounded half away from zero.
SELECT artist_id, artist_name AS name, artist_location AS location,
       CAST(round(artist_latitude) AS INTEGER) AS latitude,
       CAST(round(artist_longitude) AS INTEGER) AS longitude
FROM (
  SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY src_path) AS rn
  FROM song_catalog
) WHERE rn = 1
