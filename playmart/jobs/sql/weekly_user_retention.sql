-- Users by the Monday of their first play, and how many of them play each later week.
WITH weeks AS (
  SELECT DISTINCT userId, CAST(date_trunc('week', make_timestamp(ts * 1000)) AS DATE) AS week
  FROM play_log WHERE page = 'NextSong' AND userId <> ''
), cohorts AS (
  SELECT userId, min(week) AS cohort_week FROM weeks GROUP BY userId
), sizes AS (
  SELECT cohort_week, count(*) AS cohort_users FROM cohorts GROUP BY cohort_week
)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INT) AS weeks_later, cohort_users, count(*) AS active_users
FROM weeks JOIN cohorts USING (userId) JOIN sizes USING (cohort_week) GROUP BY ALL
