-- Plays without a song of the same title, artist name and length, by artist and title, with the first cause that holds.
WITH songs AS (
  SELECT * FROM song_catalog QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY src_path) = 1
), artists AS (
  SELECT artist_id, artist_name AS name FROM song_catalog
  QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY src_path) = 1
), known AS (
  SELECT s.song_id, s.title, s.duration, a.name FROM songs s JOIN artists a USING (artist_id)
), missed AS (
  SELECT artist, song, count(*) AS plays FROM play_log p
  WHERE page = 'NextSong' AND NOT EXISTS (
    SELECT 1 FROM known k WHERE k.title = p.song AND k.name = p.artist AND k.duration = p.length)
  GROUP BY ALL
), near AS (
  SELECT *,
    (SELECT min(song_id) FROM known WHERE title = m.song AND name = m.artist) AS same_id,
    (SELECT min(song_id) FROM known WHERE lower(trim(title)) = lower(trim(m.song)) AND lower(trim(name)) = lower(trim(m.artist))) AS alike_id,
    EXISTS (SELECT 1 FROM artists WHERE lower(trim(name)) = lower(trim(m.artist))) AS artist_known
  FROM missed m
)
SELECT artist, song, plays,
       CASE WHEN artist IS NULL OR song IS NULL THEN 'unnamed' WHEN same_id IS NOT NULL THEN 'length'
            WHEN alike_id IS NOT NULL THEN 'spelling' WHEN artist_known THEN 'title' ELSE 'artist' END AS cause,
       coalesce(same_id, alike_id) AS near_song_id
FROM near
