-- Every time form of each distinct play instant.
SELECT ts, (ts + 500) // 1000 AS epoch_seconds,
       strftime(t, '%Y-%m-%d %H:%M:%S') AS as_text,
       t AS as_timestamp,
       CAST(hour(t) AS INTEGER) AS hour, CAST(weekofyear(t) AS INTEGER) AS week,
       CAST(year(t) AS INTEGER) AS year,
       CAST(isodow(t) - 1 AS VARCHAR) AS weekday_monday0,
       CAST(dayofweek(t) AS VARCHAR) AS weekday_sunday0,
       strftime(t, '%a') AS weekday_name
FROM (SELECT DISTINCT ts, make_timestamp(ts * 1000) AS t FROM play_log WHERE page = 'NextSong')
