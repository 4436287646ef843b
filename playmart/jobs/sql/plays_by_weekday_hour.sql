-- Distinct plays per weekday name and UTC hour.
SELECT strftime(t, '%a') AS weekday, CAST(hour(t) AS INTEGER) AS hour, count(*) AS plays
FROM (
  SELECT make_timestamp(ts * 1000) AS t FROM (
    SELECT DISTINCT artist, auth, firstName, gender, itemInSession, lastName, length, level, location,
           method, page, registration, sessionId, song, status, ts, userAgent, userId
    FROM play_log
  ) WHERE page = 'NextSong'
)
GROUP BY 1, 2
