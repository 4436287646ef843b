-- Plays, listeners and sessions of the facts for every subset of four attributes.
WITH songs AS (
  SELECT song_id, title, artist_id, duration FROM (
    SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY src_path) AS rn FROM song_catalog
  ) WHERE rn = 1
), artists AS (
  SELECT artist_id, artist_name AS name FROM (
    SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY src_path) AS rn FROM song_catalog
  ) WHERE rn = 1
), lookup AS (
  SELECT s.title, a.name, s.duration, min(s.song_id) AS song_id
  FROM songs s JOIN artists a ON s.artist_id = a.artist_id
  GROUP BY s.title, a.name, s.duration
), keyed AS (
  SELECT l.title, l.name, l.duration, l.song_id, s.artist_id
  FROM lookup l JOIN songs s ON l.song_id = s.song_id
), facts AS (
SELECT row_number() OVER (ORDER BY p.src_file, p.src_line) AS songplay_id,
       (p.ts + 500) // 1000 AS start_time,
       CAST(NULLIF(p.userId, '') AS BIGINT) AS user_id,
       p.level, k.song_id, k.artist_id,
       CAST(p.sessionId AS VARCHAR) AS session_id,
       p.location, p.userAgent AS user_agent
FROM play_log p
LEFT JOIN keyed k ON p.song = k.title AND p.artist = k.name AND p.length = k.duration
WHERE p.page = 'NextSong'
), users AS (
SELECT user_id, first_name, last_name, gender, level
FROM (
  SELECT CAST(userId AS BIGINT) AS user_id, firstName AS first_name, lastName AS last_name,
         gender, level,
         row_number() OVER (PARTITION BY CAST(userId AS BIGINT) ORDER BY src_file, src_line) AS rn
  FROM play_log
  WHERE page = 'NextSong' AND userId <> ''
) WHERE rn = 1
), described AS (
  SELECT CAST(date_trunc('month', make_timestamp(f.start_time * 1000000)) AS DATE) AS month, f.level, u.gender, f.artist_id, f.user_id, f.session_id
  FROM facts f LEFT JOIN users u ON f.user_id = u.user_id
)
SELECT concat_ws(',', CASE WHEN GROUPING(month) = 0 THEN 'month' END, CASE WHEN GROUPING(level) = 0 THEN 'level' END,
                 CASE WHEN GROUPING(gender) = 0 THEN 'gender' END, CASE WHEN GROUPING(artist_id) = 0 THEN 'artist_id' END) AS split_by,
       month, level, gender, artist_id, count(*) AS plays, count(DISTINCT user_id) AS listeners, count(DISTINCT session_id) AS sessions
FROM described
GROUP BY CUBE (month, level, gender, artist_id)
