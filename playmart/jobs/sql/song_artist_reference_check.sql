-- Loaded songs whose artist id is not a loaded artist.
WITH songs AS (
  SELECT song_id, artist_id FROM (
    SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY src_path) AS rn FROM song_catalog
  ) WHERE rn = 1
)
SELECT song_id, artist_id FROM songs
WHERE artist_id IS NOT NULL
  AND artist_id NOT IN (SELECT artist_id FROM song_catalog WHERE artist_id IS NOT NULL)
