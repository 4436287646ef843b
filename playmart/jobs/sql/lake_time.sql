-- Every distinct play: UTC instant as text cut to the second, calendar parts, weekday name.
SELECT strftime(t, '%Y-%m-%d %H:%M:%S') AS start_time,
       CAST(hour(t) AS INTEGER) AS hour, CAST(day(t) AS INTEGER) AS day,
       CAST(weekofyear(t) AS INTEGER) AS week, CAST(month(t) AS INTEGER) AS month,
       CAST(year(t) AS INTEGER) AS year, strftime(t, '%a') AS weekday
FROM (
  SELECT make_timestamp(ts * 1000) AS t FROM (
    SELECT DISTINCT artist, auth, firstName, gender, itemInSession, lastName, length, level, location,
           method, page, registration, sessionId, song, status, ts, userAgent, userId
    FROM play_log
  ) WHERE page = 'NextSong'
)
