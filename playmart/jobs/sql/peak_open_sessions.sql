-- Sessions open at each moment when one starts or a day begins; per day the largest number and its first moment.
WITH sessions AS (
  SELECT min(ts) AS opened, max(ts) AS closed FROM play_log GROUP BY sessionId
), days AS (
  SELECT DISTINCT ts // 86400000 AS day FROM play_log
), moments AS (
  SELECT opened AS instant FROM sessions UNION SELECT day * 86400000 FROM days
), counted AS (
  SELECT instant, instant // 86400000 AS day, count(*) FILTER (WHERE opened IS NOT NULL) AS n
  FROM moments LEFT JOIN sessions ON instant BETWEEN opened AND closed GROUP BY instant
)
SELECT DATE '1970-01-01' + CAST(day AS INTEGER) AS day, max(n) AS peak_sessions, make_timestamp(arg_min(instant, (-n, instant)) * 1000) AS peak_at
FROM counted SEMI JOIN days USING (day) GROUP BY counted.day
