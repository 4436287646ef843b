-- Every pair of songs within a session, counted by session; the ten most frequent partners of each song.
WITH heard AS (
  SELECT DISTINCT sessionId, artist, song FROM play_log WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL
), pairs AS (
  SELECT a.artist, a.song, b.artist AS with_artist, b.song AS with_song, count(*) AS sessions
  FROM heard a JOIN heard b ON a.sessionId = b.sessionId AND (a.artist <> b.artist OR a.song <> b.song) GROUP BY ALL
)
SELECT artist, song, CAST(row_number() OVER (PARTITION BY artist, song ORDER BY sessions DESC, with_artist, with_song) AS INTEGER) AS rank,
       with_artist, with_song, sessions
FROM pairs QUALIFY rank <= 10
