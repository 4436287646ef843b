-- Songs of user 26 in that user's lowest session id, last item first.
WITH keyed AS (
  SELECT user_id, session_id, item_in_session, artist_name, song_name, user_first_name, user_last_name FROM (
    SELECT CAST(NULLIF(userId, '') AS BIGINT) AS user_id, CAST(sessionId AS BIGINT) AS session_id,
           CAST(itemInSession AS BIGINT) AS item_in_session, artist AS artist_name, song AS song_name,
           firstName AS user_first_name, lastName AS user_last_name,
           row_number() OVER (PARTITION BY CAST(NULLIF(userId, '') AS BIGINT), CAST(sessionId AS BIGINT),
                              CAST(itemInSession AS BIGINT) ORDER BY src_file DESC, src_line DESC) AS rn
    FROM play_log_csv WHERE artist <> ''
  ) WHERE rn = 1
), chosen AS (
  SELECT min(CAST(sessionId AS BIGINT)) AS session_id FROM play_log_csv WHERE artist <> '' AND userId = '26'
)
SELECT k.artist_name, k.song_name, k.user_first_name, k.user_last_name
FROM keyed k JOIN chosen c ON k.session_id = c.session_id
WHERE k.user_id = 26
ORDER BY k.item_in_session DESC
