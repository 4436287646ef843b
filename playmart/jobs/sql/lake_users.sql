-- User columns of every distinct play.
SELECT userId, firstName, lastName, gender, level FROM (
  SELECT DISTINCT artist, auth, firstName, gender, itemInSession, lastName, length, level, location,
         method, page, registration, sessionId, song, status, ts, userAgent, userId
  FROM play_log
) WHERE page = 'NextSong'
