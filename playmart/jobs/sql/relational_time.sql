-- One row per play: epoch seconds rounded half up, calendar parts of the exact UTC instant.
SELECT (ts + 500) // 1000 AS start_time,
       CAST(hour(t) AS INTEGER) AS hour, CAST(day(t) AS INTEGER) AS day,
       CAST(weekofyear(t) AS INTEGER) AS week, CAST(month(t) AS INTEGER) AS month,
       CAST(year(t) AS INTEGER) AS year,
       CAST(isodow(t) - 1 AS VARCHAR) AS weekday
FROM (
  SELECT ts, make_timestamp(ts * 1000) AS t FROM play_log WHERE page = 'NextSong'
)
