-- The ten (artist, song) pairs with most distinct plays; ties by artist then song.
WITH plays AS (
  SELECT DISTINCT artist, auth, firstName, gender, itemInSession, lastName, length, level, location,
         method, page, registration, sessionId, song, status, ts, userAgent, userId
  FROM play_log
), counts AS (
  SELECT artist, song, count(*) AS plays FROM plays
  WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL
  GROUP BY artist, song
)
SELECT CAST(row_number() OVER (ORDER BY plays DESC, artist COLLATE "binary", song COLLATE "binary") AS INTEGER) AS rank,
       artist, song, plays
FROM counts
ORDER BY plays DESC, artist COLLATE "binary", song COLLATE "binary"
LIMIT 10
