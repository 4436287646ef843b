-- Log lines whose event is of an earlier UTC day than the date in their file's name.
WITH lines AS (
  SELECT DISTINCT src_file, src_line, CAST(regexp_extract(src_file, '(\d{4}-\d{2}-\d{2})-events', 1) AS DATE) AS log_day,
         CAST(make_timestamp(ts * 1000) AS DATE) AS event_day
  FROM play_log
)
SELECT log_day, CAST(log_day - event_day AS INT) AS days_late, count(*) AS events
FROM lines WHERE event_day < log_day GROUP BY ALL
