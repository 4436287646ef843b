-- Distinct (duration, year) of each song id that has several, numbered by their first file path.
WITH versions AS (
  SELECT song_id, duration, year, min(src_path) AS src_path FROM song_catalog WHERE song_id IS NOT NULL GROUP BY ALL
)
SELECT song_id, CAST(row_number() OVER (PARTITION BY song_id ORDER BY src_path) AS INT) AS version, duration, year, src_path
FROM versions QUALIFY count(*) OVER (PARTITION BY song_id) > 1
