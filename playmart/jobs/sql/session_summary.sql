-- Plays, distinct named songs and first and last play of each user's session; repeated events count once.
WITH plays AS (
  SELECT DISTINCT * EXCLUDE (src_file, src_line) FROM play_log WHERE page = 'NextSong' AND userId <> ''
)
SELECT CAST(userId AS BIGINT) AS user_id, sessionId AS session_id, count(*) AS plays,
       count(DISTINCT CASE WHEN artist IS NOT NULL AND song IS NOT NULL THEN {'a': artist, 's': song} END) AS distinct_songs,
       make_timestamp(min(ts) * 1000) AS first_play, make_timestamp(max(ts) * 1000) AS last_play
FROM plays GROUP BY ALL
