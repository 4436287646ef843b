-- Stored session items with incoming (last per key) rows replacing those with the same key.
WITH incoming AS (
  SELECT session_id, item_in_session, artist_name, song_name, song_length FROM (
    SELECT CAST(sessionId AS BIGINT) AS session_id, CAST(itemInSession AS BIGINT) AS item_in_session,
           artist AS artist_name, song AS song_name, CAST(NULLIF(length, '') AS FLOAT) AS song_length,
           row_number() OVER (PARTITION BY CAST(sessionId AS BIGINT), CAST(itemInSession AS BIGINT)
                              ORDER BY src_file DESC, src_line DESC) AS rn
    FROM play_log_csv WHERE artist <> ''
  ) WHERE rn = 1
), stored AS (
  SELECT DISTINCT session_id, item_in_session, artist_name, song_name, song_length FROM stored_session_items
)
SELECT s.* FROM stored s ANTI JOIN incoming i USING (session_id, item_in_session)
UNION ALL
SELECT * FROM incoming
