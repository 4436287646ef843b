-- Every play once, numbered in file and line order, with the lowest matching song id
-- among loaded songs whose title, first-seen artist name and duration equal the play's.
WITH songs AS (
  SELECT song_id, title, artist_id, duration FROM (
    SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY src_path) AS rn FROM song_catalog
  ) WHERE rn = 1
), artists AS (
  SELECT artist_id, artist_name AS name FROM (
    SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY src_path) AS rn FROM song_catalog
  ) WHERE rn = 1
), lookup AS (
  SELECT s.title, a.name, s.duration, min(s.song_id) AS song_id
  FROM songs s JOIN artists a ON s.artist_id = a.artist_id
  GROUP BY s.title, a.name, s.duration
), keyed AS (
  SELECT l.title, l.name, l.duration, l.song_id, s.artist_id
  FROM lookup l JOIN songs s ON l.song_id = s.song_id
)
SELECT row_number() OVER (ORDER BY p.src_file, p.src_line) AS songplay_id,
       (p.ts + 500) // 1000 AS start_time,
       CAST(NULLIF(p.userId, '') AS BIGINT) AS user_id,
       p.level, k.song_id, k.artist_id,
       CAST(p.sessionId AS VARCHAR) AS session_id,
       p.location, p.userAgent AS user_agent
FROM play_log p
LEFT JOIN keyed k ON p.song = k.title AND p.artist = k.name AND p.length = k.duration
WHERE p.page = 'NextSong'
