-- First catalog record (by file path) of each song id.
SELECT song_id, title, artist_id, CAST(year AS INTEGER) AS year, duration
FROM (
  SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY src_path) AS rn
  FROM song_catalog
) WHERE rn = 1
