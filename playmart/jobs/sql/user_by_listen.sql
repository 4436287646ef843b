-- Last extract row (by file and line) of each (title, user).
SELECT song_name, user_id, user_first_name, user_last_name FROM (
  SELECT song AS song_name, CAST(NULLIF(userId, '') AS BIGINT) AS user_id,
         firstName AS user_first_name, lastName AS user_last_name,
         row_number() OVER (PARTITION BY song, CAST(NULLIF(userId, '') AS BIGINT)
                            ORDER BY src_file DESC, src_line DESC) AS rn
  FROM play_log_csv WHERE artist <> ''
) WHERE rn = 1
