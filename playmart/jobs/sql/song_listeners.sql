-- Listeners of the title of the first extract row, by user id.
WITH first_row AS (
  SELECT song FROM play_log_csv WHERE artist <> '' ORDER BY src_file, src_line LIMIT 1
), keyed AS (
  SELECT song_name, user_id, user_first_name, user_last_name FROM (
    SELECT song AS song_name, CAST(NULLIF(userId, '') AS BIGINT) AS user_id,
           firstName AS user_first_name, lastName AS user_last_name,
           row_number() OVER (PARTITION BY song, CAST(NULLIF(userId, '') AS BIGINT)
                              ORDER BY src_file DESC, src_line DESC) AS rn
    FROM play_log_csv WHERE artist <> ''
  ) WHERE rn = 1
)
SELECT k.user_first_name, k.user_last_name
FROM keyed k JOIN first_row f ON k.song_name = f.song
ORDER BY k.user_id
