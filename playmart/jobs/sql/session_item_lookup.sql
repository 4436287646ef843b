-- Artist, song and length at the session and item of the first extract row.
WITH first_row AS (
  SELECT sessionId, itemInSession FROM play_log_csv WHERE artist <> ''
  ORDER BY src_file, src_line LIMIT 1
), keyed AS (
  SELECT session_id, item_in_session, artist_name, song_name, song_length FROM (
    SELECT CAST(sessionId AS BIGINT) AS session_id, CAST(itemInSession AS BIGINT) AS item_in_session,
           artist AS artist_name, song AS song_name, CAST(NULLIF(length, '') AS FLOAT) AS song_length,
           row_number() OVER (PARTITION BY CAST(sessionId AS BIGINT), CAST(itemInSession AS BIGINT)
                              ORDER BY src_file DESC, src_line DESC) AS rn
    FROM play_log_csv WHERE artist <> ''
  ) WHERE rn = 1
)
SELECT k.artist_name, k.song_name, k.song_length
FROM keyed k JOIN first_row f
  ON k.session_id = CAST(f.sessionId AS BIGINT) AND k.item_in_session = CAST(f.itemInSession AS BIGINT)
