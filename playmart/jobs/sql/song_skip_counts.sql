-- Plays of each song, and those after which a later play of the session starts before the song is over.
WITH plays AS (
  SELECT DISTINCT * EXCLUDE (src_file, src_line) FROM play_log WHERE page = 'NextSong'
), judged AS (
  SELECT artist, song, EXISTS (
    SELECT 1 FROM plays o
    WHERE o.sessionId = p.sessionId AND o.itemInSession > p.itemInSession AND (o.ts - p.ts) / 1000 < p.length
  ) AS skipped
  FROM plays p WHERE artist IS NOT NULL AND song IS NOT NULL
)
SELECT artist, song, count(*) AS plays, count(*) FILTER (WHERE skipped) AS skipped FROM judged GROUP BY artist, song
