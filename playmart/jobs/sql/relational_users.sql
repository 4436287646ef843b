-- Each user id among plays, as of its first play in file and line order.
SELECT user_id, first_name, last_name, gender, level
FROM (
  SELECT CAST(userId AS BIGINT) AS user_id, firstName AS first_name, lastName AS last_name,
         gender, level,
         row_number() OVER (PARTITION BY CAST(userId AS BIGINT) ORDER BY src_file, src_line) AS rn
  FROM play_log
  WHERE page = 'NextSong' AND userId <> ''
) WHERE rn = 1
