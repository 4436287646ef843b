-- Partners of the songs that a user knows, without those they know, by the sessions they share with them.
WITH plays AS (
  SELECT DISTINCT sessionId, userId, artist, song FROM play_log WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL
), heard AS (
  SELECT DISTINCT sessionId, artist, song FROM plays
), pairs AS (
  SELECT a.artist, a.song, b.artist AS with_artist, b.song AS with_song, count(*) AS sessions
  FROM heard a JOIN heard b ON a.sessionId = b.sessionId AND (a.artist <> b.artist OR a.song <> b.song) GROUP BY ALL
), partners AS (
  SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY artist, song ORDER BY sessions DESC, with_artist, with_song) <= 10
), known AS (
  SELECT DISTINCT CAST(userId AS BIGINT) AS user_id, artist, song FROM plays WHERE userId <> ''
), scores AS (
  SELECT user_id, with_artist AS artist, with_song AS song, CAST(sum(sessions) AS BIGINT) AS score
  FROM known JOIN partners USING (artist, song) GROUP BY ALL
)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, artist, song) AS INTEGER) AS rank, artist, song, score
FROM scores ANTI JOIN known USING (user_id, artist, song) QUALIFY rank <= 10
