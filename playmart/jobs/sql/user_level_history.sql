-- Unbroken runs of one level among each user's events in file and line order.
WITH events AS (
  SELECT DISTINCT CAST(userId AS BIGINT) AS user_id, level, ts, src_file, src_line FROM play_log WHERE userId <> ''
), marked AS (
  SELECT *, level IS DISTINCT FROM lag(level) OVER (PARTITION BY user_id ORDER BY src_file, src_line) AS opens FROM events
), numbered AS (
  SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY src_file, src_line) AS period FROM marked
)
SELECT user_id, CAST(period AS INT) AS period, level,
       make_timestamp(min(ts) * 1000) AS first_event, make_timestamp(max(ts) * 1000) AS last_event
FROM numbered GROUP BY user_id, period, level
